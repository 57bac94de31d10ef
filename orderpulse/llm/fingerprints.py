"""Document fingerprints from closed syncmers.

A syncmer is a run of words whose smallest inner run, by hash, lies at its start or its end.
Whether a run is chosen depends on its own words only, never on its neighbours, so an edit
changes the anchors around it and leaves all others in place.  A sketch keeps all anchors of a
text in order, and two sketches tell how many anchors the texts share in the same order.  A
fingerprint is a short digest of the whole sketch.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 5
INNER_WORDS = 2
#: Most parts of a sketch that a fingerprint has a hash for.
FINGERPRINT_PARTS = 128
HEX_DIGITS = 8
#: Thai to Lao, Khmer, kana and Han letters.
UNSPACED = r"\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"


def word_hashes(text: Column) -> Column:
    """A hash per word of the lower-cased text, in order; letters written without spaces count singly."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"([{UNSPACED}])", " $1 ")
    words = F.split(F.translate(spaced, "\t\n\r\f\v", " " * 5), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.hash(w))


def anchors(hashes: Column, run: int = RUN_WORDS, inner: int = INNER_WORDS) -> Column:
    """Hashes of the closed syncmers of a text, by position; null where a run is not chosen."""
    within = F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (inner - 1)), lambda i: F.hash(*(F.get(hashes, i + (k - 1)) for k in range(inner)))
    )

    def chosen(inner_hashes: Column) -> Column:
        last = run - inner

        def anchor(i: Column) -> Column:
            at = [F.get(inner_hashes, i + (k - 1)) for k in range(last + 1)]
            smallest = F.least(*at)
            return F.when((at[0] == smallest) | (at[last] == smallest), F.hash(*at[::inner], at[last]))

        return F.transform(F.sequence(F.lit(1), F.size(inner_hashes) - last), anchor)

    return F.when(F.size(hashes) < run, F.array().cast("array<int>")).otherwise(_let(within, chosen))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column) -> Column:
    """The anchor hashes of a text in order; one that comes again counts where it stands first.

    A text too short to have an anchor is represented by the hash of all its words.
    """

    def ordered(hashes: Column) -> Column:
        return _let(F.array_distinct(F.array_compact(anchors(hashes))), lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(F.hash(hashes))))

    return _let(word_hashes(text), ordered)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each of up to ``FINGERPRINT_PARTS`` equal parts."""
    length = F.ceil(F.size(sketched) / FINGERPRINT_PARTS).cast("int")
    parts = F.transform(F.sequence(F.lit(1), F.size(sketched), length), lambda i: F.hash(F.slice(sketched, i, length)))
    return F.array_join(F.transform(parts, lambda h: F.lpad(F.lower(F.hex(h.cast("long") + F.lit(1 << 31))), HEX_DIGITS, "0")), "")


def _longest_in_order(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two arrays that hold the same distinct values.

    Values that follow each other in both arrays form a block, which is taken whole or not at all.
    """

    def by_value(values: Column) -> Column:
        return F.sort_array(F.transform(values, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def best(places: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(places) - 1), lambda i: (i == 0) | (F.get(places, i) != F.get(places, i - 1) + 1))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.struct(F.get(places, i).alias("at"), (F.coalesce(F.get(s, k + 1), F.size(places)) - i).alias("size"))),
            F.array().cast("array<struct<at:int,total:int>>"),
            lambda done, block: F.array_append(done, F.struct(
                block["at"].alias("at"),
                (block["size"] + F.coalesce(F.array_max(F.transform(F.filter(done, lambda d: d["at"] < block["at"]), lambda d: d["total"])), F.lit(0))).alias("total"),
            )),
            lambda done: F.array_max(F.transform(done, lambda d: d["total"])),
        ))

    pairs = _let(by_value(b), lambda other: F.transform(by_value(a), lambda x, k: F.struct(x["at"].alias("a"), F.get(other, k)["at"].alias("b"))))
    return _let(F.transform(F.sort_array(pairs), lambda p: p["b"]), best)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two sketched texts that both have in the same order, from 0 to 1."""

    def share(ours: Column, theirs: Column) -> Column:
        matched = F.when(ours == theirs, F.size(ours)).otherwise(_longest_in_order(ours, theirs))
        return matched / (F.size(a) + F.size(b) - F.size(ours))

    return _let(F.array_intersect(a, b), lambda ours: _let(F.array_intersect(b, a), lambda theirs: share(ours, theirs)))
