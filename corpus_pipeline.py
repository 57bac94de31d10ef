"""From raw documents to training tokens, in stages that each store their result.

``STAGES`` lists the stages in order.  Each takes a session, the documents that the stage before
it kept, and the folder with the other tables, and returns a DataFrame.  All but the last return
documents with the columns they came with; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import bpe, decontamination, language, near_duplicates, toxicity
from orderpulse.llm.jobs import read_vocabulary
from orderpulse.llm.storage import stored
from orderpulse.sources.tables import read_table

MAX_TOXICITY = 0.5
MIN_KNOWN_WORDS = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row, since ids may be null or repeated; and its column's name.

    The numbers depend on how a scan deals files to tasks, which can change with the cluster, so
    they are stored with the documents and every later step reads the same ones.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from the labelled ones.

    Documents without text stay.  Without labels nothing is dropped.
    """
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_of(spark, model, F.col("text")) <= MAX_TOXICITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Identify each document's language; drop those without any and those where most words fit no known language.

    A document may mix any number of known languages.  Languages are learned from the documents that name theirs; if none does, nothing is dropped.
    """
    model = language.train_languages(docs)
    if not model.languages:
        return docs
    found = language.language_of(spark, model, F.col("text"))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["known"] >= MIN_KNOWN_WORDS))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of equal and near-equal documents."""
    rows, row = _numbered(docs)
    kept = near_duplicates.near_duplicates(rows, key=row).where(F.col("class_id") == F.col(row)).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage that repeats a benchmark item, edited or not."""
    rows, row = _numbered(docs)
    leaks = decontamination.benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), key=row)
    return rows.join(leaks.select(row), row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids: ``doc_id, n_tokens, tokens``."""
    return bpe.encode_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
