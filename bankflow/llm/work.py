"""Intermediate tables on the shared work folder, and the partition count of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankflow.sources.tables import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not the
    work that led to it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, for exchanges that name a number."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
