"""URL filtering by rules and by path templates.

Rules name a host and the start of a path; the longest rule that fits a URL decides.  URLs that
no rule fits are judged by the company they keep.  The paths of each host form a tree, walked
from the root: a position that holds many different segments is a variable and becomes a
wildcard, so ``/item/17`` and ``/item/98`` share the template ``/item/*``.  Sibling branches are
merged when what lies below them looks statistically the same, labelled or not.  A template is
rejected when the smoothed share of blocked URLs in its merged branch is high; one whose own
labels differ clearly from the branch's is judged by its own.  A template without labels is only
judged by its branch if at least two templates there have some, since a single rule for one section
of a site says little about the others.

Everything here is a column expression, a grouping or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.llm.storage import stored

#: A position is variable when it holds more different segments than this, few of them repeated.
MOST_BRANCHES = 16
REPEATS = 4.0
PRIOR_URLS = 4.0
REJECT_SHARE = 0.8
#: Standard errors between two blocked shares that are still taken as equal.
SAME_WITHIN = 2.0
#: Labelled templates that a merged branch needs to speak for one without labels.
LEAST_WITNESSES = 2
#: Hoeffding's bound, at 5%, on the difference of two shares is this times the sum of 1 / sqrt(URLs).
SHAPE_BOUND = 1.36

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits, or nulls.

    A rule such as ``("example.com/de/", "block")`` fits the host and its subdomains where the
    path starts with the rule's path.
    """
    if not rules:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    parts = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        parts.append(F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(name).alias("host"), F.lit(f"/{start}").alias("path")))
    fits = F.filter(F.array(*parts), lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]))
    best = F.array_max(fits)
    return best["rule"], best["verdict"]


def _after(parts: str, depth: int) -> Column:
    return F.slice(parts, depth + 1, F.size(parts))


def _without_number(part: Column, other: Column) -> Column:
    """``*`` for a part that is a number, with or without a file ending."""
    return F.when(part.rlike(r"\A[0-9]+(\.[a-z]+)?\z"), F.lit("*")).otherwise(other)


def _shared(tree: DataFrame, parts: str, prefix: str, depth: int) -> bool:
    """Whether different rows with more than ``depth`` parts still share a prefix on their host."""
    return not tree.where(F.size(parts) > depth).groupBy("host", prefix).count().where("count > 1").isEmpty()


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template``, an array, to distinct ``host, path, urls`` rows.

    One level of the tree after the other is generalised below the templates found so far, as deep
    as different paths still share a template.  Below that, nothing is left to compare, and the rest
    of each path is added at once.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = stored(paths.withColumn("_parts", segments).withColumn("template", F.array().cast("array<string>")), "paths")
    depth = 0
    while _shared(tree, "_parts", "template", depth):
        part = F.get("_parts", F.lit(depth))
        branches = tree.where(part.isNotNull()).groupBy("host", "template", part.alias("_part")).agg(F.sum("urls").alias("_urls"))
        nodes = branches.groupBy("host", "template").agg(F.count(F.lit(1)).alias("_branches"), F.sum("_urls").alias("_urls"))
        variable = nodes.where((F.col("_branches") > MOST_BRANCHES) & (F.col("_urls") < REPEATS * F.col("_branches"))).select("host", "template", F.lit("*").alias("_any"))
        known = _without_number(part, F.coalesce("_any", part))
        longer = F.when(part.isNull(), F.col("template")).otherwise(F.array_append("template", known))
        tree = stored(tree.join(variable, ["host", "template"], "left").withColumn("template", longer).drop("_any"), "paths")
        depth += 1
    rest = F.transform(_after("_parts", depth), lambda part: _without_number(part, part))
    return tree.withColumn("template", F.concat("template", rest)).drop("_parts")


def merge_branches(templates: DataFrame) -> DataFrame:
    """Add ``branch``, an array that merged templates share, to distinct ``host, template, urls`` rows.

    From the root down, siblings merge if the same template below them is the most used one and
    has a share of their URLs that is within chance of its share in all of them.
    """
    tree = stored(templates.withColumn("branch", F.array().cast("array<string>")), "branches")
    depth = 0
    while _shared(tree, "template", "branch", depth):
        part, below = F.get("template", F.lit(depth)), _after("template", depth + 1)
        shapes = tree.where(part.isNotNull()).groupBy("host", "branch", part.alias("_part"), below.alias("_below")).agg(F.sum("urls").alias("_urls"))
        branches = shapes.groupBy("host", "branch", "_part").agg(F.sum("_urls").alias("_all"), F.max(F.struct("_urls", "_below")).alias("_main"))
        alike = Window.partitionBy("host", "branch", "_main._below")
        total, main = F.sum("_all").over(alike), F.sum("_main._urls").over(alike)
        near = F.abs(F.col("_main._urls") / F.col("_all") - main / total) <= SHAPE_BOUND * (1 / F.sqrt("_all") + 1 / F.sqrt(total))
        # no segment has a slash, so a shape is never taken for one
        shape = F.concat(F.lit("/"), F.array_join("_main._below", "/"))
        merged = branches.select("host", "branch", "_part", F.when(near, shape).otherwise(F.col("_part")).alias("_merged"))
        longer = F.when(F.col("_merged").isNull(), F.col("branch")).otherwise(F.array_append("branch", F.col("_merged")))
        tree = stored(tree.withColumn("_part", part).join(merged, ["host", "branch", "_part"], "left").withColumn("branch", longer).drop("_part", "_merged"), "branches")
        depth += 1
    return tree.withColumn("branch", F.concat("branch", _after("template", depth)))


def rejected_templates(templates: DataFrame, branch: str = "template") -> DataFrame:
    """``host, template`` of templates whose branch has mostly blocked URLs among its labelled ones.

    Takes ``host, template, labelled, blocked`` rows and the column that merged templates share.
    A template without labels, or one that differs from its branch by less than ``SAME_WITHIN``
    standard errors, uses the counts of the whole branch; one without labels is never rejected if fewer
    than ``LEAST_WITNESSES`` templates of its branch have labels.
    """
    counts = templates.groupBy("host", "template", F.col(branch).alias("_branch")).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    family = counts.groupBy("host", "_branch").agg(
        F.sum("n").alias("_n"), F.sum("k").alias("_k"), F.count_if(F.col("n") > 0).alias("_witnesses")
    ).where("_n > 0")
    overall = counts.agg(F.try_divide(F.sum("k"), F.sum("n")).alias("_share"))
    joined = counts.join(family, ["host", "_branch"]).join(F.broadcast(overall))
    pooled = F.col("_k") / F.col("_n")
    error = F.sqrt((pooled * (1 - pooled) + 1e-9) * (1 / F.greatest("n", F.lit(1))))
    same = (F.col("n") == 0) | (F.abs(F.col("k") / F.greatest("n", F.lit(1)) - pooled) <= SAME_WITHIN * error)
    n, k = F.when(same, F.col("_n")).otherwise(F.col("n")), F.when(same, F.col("_k")).otherwise(F.col("k"))
    smoothed = (k + PRIOR_URLS * F.col("_share")) / (n + PRIOR_URLS)
    heard = (F.col("n") > 0) | (F.col("_witnesses") >= LEAST_WITNESSES)
    return joined.where(heard & (smoothed >= REJECT_SHARE)).select("host", "template")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    URLs that a rule fits take its verdict and are the labels from which templates are judged;
    the rest are blocked if their template is rejected.  A URL that is null or has no ``://``
    has an empty host and path.
    """
    urls = pages.select(key, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = urls.withColumn("rule", rule).withColumn("_verdict", verdict)
    paths = ruled.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"), F.count("_verdict").alias("labelled"), F.count_if(F.col("_verdict") == "block").alias("blocked")
    )
    templates = path_templates(paths)
    unlabelled = templates.where("labelled = 0").select("host", "path", "template")
    counts = templates.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")))
    rejected = unlabelled.join(rejected_templates(merge_branches(counts), "branch"), ["host", "template"]).select("host", "path", F.lit("block").alias("_company"))
    return ruled.join(rejected, ["host", "path"], "left").select(
        key, "host", "path", "rule", F.coalesce("_verdict", "_company", F.lit("allow")).alias("verdict")
    )
