"""Shared fixtures: a local Spark session and the hand-checked golden log."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderpulse.sources.feed import valid_feed_events

GOLDEN_CSV = Path(__file__).parent / "data" / "golden_events.csv"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderpulse-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def lines_frame(spark, text: str, file_name: str = "feed_20240101_000.csv"):
    """A feed-lines frame (file_name, line_no, line) from CSV text."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.fixture(scope="session")
def golden_events(spark):
    """The golden log: nine orders, six requestors, every tricky rule once."""
    lines = lines_frame(spark, GOLDEN_CSV.read_text())
    return valid_feed_events(lines).drop("file_name", "line_no").cache()


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


def rows_as_strings(df, order_by):
    """Rows as tuples of display strings ('NULL' for null), sorted."""
    out = []
    for row in df.orderBy(*order_by).collect():
        out.append(tuple("NULL" if v is None else (f"{v:.2f}" if hasattr(v, "quantize") else str(v)) for v in row))
    return out
