"""Language identification with labelled spans.

The script of a word narrows the languages it can belong to.  Among those, every language
scores the word by how often its training words hold the same letter sequences.  A Viterbi
path over the words of a text then picks a language for each word, paying a penalty for every
switch, so that one borrowed word does not start a new span but a foreign passage does.

Letter sequences are counted in a table of fixed size per language, whatever the size of the
corpus; all training texts are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.words import WordBatch, contexts, slices, split_words, text_slices

ORDER = 4
BINS = 1 << 16
SWITCH_PENALTY = 12.0
#: A word fits a language whose training words make its letter sequences likelier than chance by this much each, as a logarithm.
FIT_MARGIN = 1.5
UNDETERMINED = "und"
#: What most often stands before or after a word; trimming it first leaves few words to search for other marks.
COMMON_MARKS = ".,;:!?\"'()0123456789"
#: First code points of runs of scripts; letters of a run share the name before the next start.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0xFF66: "kana", 0xFFA0: "other", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
#: A script belongs to a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    """``scores[bin, language]`` of letter sequences and ``allowed[script, language]``."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def spelling(words: pa.Array) -> pa.Array:
    """The letters of each word, with one apostrophe for whatever stands between them.

    Quotes, dashes and digits are written the same way in every language, or differ by typesetting
    only, so they say nothing.  A word without letters becomes empty.
    """
    words = pc.utf8_trim(words, COMMON_MARKS)
    marked = pc.invert(pc.utf8_is_alpha(words))
    inner = pc.replace_substring_regex(words.filter(marked), r"^[^\p{L}\p{M}]+|[^\p{L}\p{M}]+$", "")
    return pc.replace_with_mask(words, marked, pc.replace_substring_regex(inner, r"[^\p{L}\p{M}]+", "'"))


def word_scripts(words: pa.Array) -> np.ndarray:
    """Index in ``SCRIPTS`` of the highest letter of each spelled word; an empty one counts as Latin."""
    if not len(words):
        return np.zeros(0, np.int64)
    points = np.frombuffer((" ".join(words.to_pylist()) + " ").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.flatnonzero(points == 0x20)[:-1] + 1])
    highest = np.maximum.reduceat(points, starts)
    run = np.searchsorted(np.fromiter(SCRIPT_STARTS, np.int64), highest, side="right") - 1
    return np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])[run]


def with_letters(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)


def _bins(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for rows in (part for batch in batches for part in slices(batch)):
        batch, langs = split_words(rows["text"]), rows["lang"].dictionary_encode()
        words = spelling(batch.distinct)
        letters, script = with_letters(words), word_scripts(words)
        word, keys = contexts(words, ORDER)
        bins, lang_of_word = _bins(keys), langs.indices.to_numpy()[batch.text_of_word()]
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            n = np.bincount(batch.codes[lang_of_word == code], minlength=len(letters)) * letters
            total = totals.setdefault(lang, np.zeros(BINS + len(SCRIPTS)))
            total[:BINS] += np.bincount(bins, n[word], minlength=BINS)
            total[BINS:] += np.bincount(script, n, minlength=len(SCRIPTS))
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at].astype(np.int64))], ["lang", "bin", "n"])


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row with a ``lang`` and a ``text``; rows without either are left out."""
    labelled = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = labelled.mapInArrow(_count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    names = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((BINS + len(SCRIPTS), len(names)))
    column = pc.index_in(table["lang"], pa.array(names, pa.string())).to_numpy()
    counts[table["bin"].to_numpy(), column] = table["n"].to_numpy()
    grams, scripts = counts[:BINS] + 0.1, counts[BINS:]
    return LanguageModel(
        names,
        np.log(grams / grams.sum(axis=0, keepdims=True)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0, keepdims=True), 1),
    )


def word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language, less that of its best language.

    Words without a letter, or in a script that no language uses, say nothing.
    """
    words = spelling(words)
    word, keys = contexts(words, ORDER)
    bins = _bins(keys)
    scores = np.column_stack([np.bincount(word, model.scores[bins, k], minlength=len(words)) for k in range(len(model.languages))])
    allowed = model.allowed[word_scripts(words)]
    scores = np.where(allowed, scores, -1e3)
    scores -= scores.max(axis=1, keepdims=True)
    scores[~(with_letters(words) & allowed.any(axis=1))] = 0
    return np.maximum(scores, -20.0)


def _may_switch(scores: np.ndarray, main: np.ndarray, batch: WordBatch) -> np.ndarray:
    """Texts with a run of words that another language fits better by more than the penalty."""
    text, may = batch.text_of_word(), np.zeros(len(main), bool)
    filled = np.diff(batch.starts) > 0
    base = scores[np.arange(len(text)), main[text]]
    for k in range(scores.shape[1]):
        gain = np.concatenate([[0.0], np.cumsum(scores[:, k] - base)])
        drop = text * (np.ptp(gain) + 1.0)  # keeps the lowest point of one text out of the next
        run = gain[1:] - drop - np.minimum.accumulate(gain[:-1] - drop)
        may[filled] |= np.maximum.reduceat(run, batch.starts[:-1][filled]) > SWITCH_PENALTY if filled.any() else False
    return may


def best_paths(scores: np.ndarray, starts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of every word on each text's best path.

    All texts advance together, word by word; the longest come first, so that those still
    running are always a leading slice.
    """
    order = np.argsort(-np.diff(starts), kind="stable")
    first, size = starts[:-1][order], np.diff(starts)[order]
    path = np.zeros(len(scores), np.int64)
    if not len(size) or size[0] == 0:
        return path
    best = np.zeros((len(size), scores.shape[1]))
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(size[0]):
        live = np.searchsorted(-size, -step, side="left")
        now = best[:live]
        top = now.argmax(axis=1)
        switched = now[np.arange(live), top][:, None] - penalty * (step > 0)
        came[first[:live] + step] = np.where(now >= switched, own, top[:, None])
        best[:live] = np.maximum(now, switched) + scores[first[:live] + step]
    state = best.argmax(axis=1)
    for step in range(size[0] - 1, -1, -1):
        live = np.searchsorted(-size, -step, side="left")
        at = first[:live] + step
        path[at] = state[:live]
        state[:live] = came[at, state[:live]]
    return path


def label_words(batch: WordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language index of every word of a batch, and the scores of every word."""
    scores = word_scores(batch.distinct, model)[batch.codes]
    totals = np.column_stack([batch.sums(column) for column in scores.T])
    main = totals.argmax(axis=1)
    path = main[batch.text_of_word()]
    mixed = np.flatnonzero(_may_switch(scores, main, batch))
    if len(mixed):
        size = np.diff(batch.starts)[mixed]
        starts = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(starts[-1]) + np.repeat(batch.starts[:-1][mixed] - starts[:-1], size)
        path[at] = best_paths(scores[at], starts)
    return path, scores


def _identify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    batch = split_words(texts)
    if not model.languages or not len(batch.codes):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
    path, scores = label_words(batch, model)
    letters = with_letters(batch.distinct)[batch.codes]
    kinds, text = len(model.languages), batch.text_of_word()
    words = np.bincount(text * kinds + path, letters, minlength=kinds * len(texts)).reshape(-1, kinds)
    main, total = words.argmax(axis=1), words.sum(axis=1)
    sums = np.column_stack([batch.sums(np.where(path == main[text], column, 0.0)) for column in scores.T])
    odds = np.exp(np.maximum(sums - sums[np.arange(len(main)), main][:, None], -50)).sum(axis=1)
    share = words[np.arange(len(main)), main] / np.maximum(total, 1)
    new = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for a, b in zip(new, np.append(new[1:], len(path))):
        if total[text[a]]:
            offset = batch.starts[text[a]]
            spans[text[a]].append({"lang": model.languages[path[a]], "first_word": int(a - offset), "words": int(b - a)})
    names = [model.languages[k] if n else UNDETERMINED for k, n in zip(main, total)]
    return names, np.where(total > 0, share / np.maximum(odds, 1), 0.0), spans


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score, spans`` for every row of ``docs``.

    ``lang_pred`` is the language with the most words on the best path, ``und`` for a text
    that is null or has no letter.  ``score`` is that language's share of the words times its
    probability against the other languages.  ``spans`` lists the runs of words in order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch)):
            names, scores, spans = _identify(rows["text"], sent.value)
            yield pa.RecordBatch.from_arrays([rows[0], pa.array(names, pa.string()), pa.array(scores), pa.array(spans, span)], [key, "lang_pred", "score", "spans"])

    return docs.select(key, "text").mapInArrow(
        identify, f"{key} {kind}, lang_pred string, score double, spans array<struct<lang:string,first_word:int,words:int>>"
    )


def fits_a_language(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Whether each word is spelled like the words of some language that uses its script."""
    words = spelling(words)
    word, keys = contexts(words, ORDER)
    bins, size = _bins(keys), np.bincount(word, minlength=len(words))
    chance = (FIT_MARGIN - np.log(BINS)) * size
    allowed, fits = model.allowed[word_scripts(words)], np.zeros(len(words), bool)
    for k in range(len(model.languages)):
        fits |= allowed[:, k] & (np.bincount(word, model.scores[bins, k], minlength=len(words)) > chance)
    return fits


def _known_shares(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    batch = split_words(texts)
    if not len(batch.codes):
        return np.zeros(len(texts))
    letters = with_letters(batch.distinct)
    known = batch.sums((letters & fits_a_language(batch.distinct, model))[batch.codes])
    return known / np.maximum(batch.sums(letters[batch.codes]), 1)


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text as in :func:`identify_languages`, and ``known``.

    ``known`` is the share of the words of all its spans that fit any known language, however many
    the text mixes; 0 without letters.
    """
    sent = spark.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        names, scores, known = [], [np.zeros(0)], [np.zeros(0)]
        for part in text_slices(texts):
            found, certainty, _ = _identify(part, sent.value)
            names += found
            scores.append(certainty)
            known.append(_known_shares(part, sent.value))
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(known))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "known"])

    return F.arrow_udf(identify, "lang_pred string, score double, known double")(text)
