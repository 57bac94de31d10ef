"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderpulse.sources.tables import storage_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive lost executors, and an expensive step
    runs once however often its rows are read.
    """
    path = f"{storage_root(df.sparkSession)}/orderpulse/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
