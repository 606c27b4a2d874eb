"""Clustered tables that grow without being written anew.

Each file covers a narrow range of the cluster keys, and the commit record
names the range of every file.  New rows go into the ranges they belong to:
only files whose range they meet are written again, together with them.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankflow.schemas import FILE_COL
from bankflow.sources.layout import ROWS_PER_FILE, clustered
from bankflow.sources.staged import CommittedTable


class ClusteredTable(CommittedTable):
    """A table clustered by ``keys``: columns or SQL expressions that are texts or dates.

    ``partitions`` is the number of ranges that a change is written in; by
    default the session decides it by size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 partitions: int | None = None):
        super().__init__(spark, path, schema)
        self.keys, self.partitions = list(keys), partitions

    def _place(self) -> Column:
        """The keys of a row as one text that sorts as they do, nulls first."""
        return F.concat(*[F.concat(F.coalesce(F.expr(key).cast("string"), F.lit("")), F.lit("\x01")) for key in self.keys])

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self._read(self.state()["parts"])

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for name in names])

    def _met(self, rows: DataFrame, ranges: dict[str, list[str]]) -> set[str]:
        """The files whose range holds a key of ``rows``; only their numbers leave Spark."""
        names = sorted(ranges, key=ranges.get)
        lows = [ranges[name][0] for name in names]
        highs = [ranges[name][1] for name in names]
        reach = list(accumulate(highs, max))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            met = set()
            for batch in batches:
                for place in batch.column("place").to_pylist():
                    i = bisect_right(lows, place) - 1
                    while i >= 0 and reach[i] >= place:
                        if highs[i] >= place:
                            met.add(i)
                        i -= 1
            yield pa.RecordBatch.from_arrays([pa.array(sorted(met), pa.int64())], names=["file"])

        places = rows.select(self._place().alias("place")).distinct()
        return {names[row["file"]] for row in places.mapInArrow(find, "file long").distinct().collect()}

    def add_deliveries(self, raw: DataFrame) -> bool:
        """Add the rows of raw files that the table lacks, as one change; returns whether there were any."""
        pending = raw.join(self.files(), FILE_COL, "left_anti").select(*self.schema.names)
        if pending.isEmpty():
            return False
        state = self.state()
        met = self._met(pending, state["parts"])
        parts = {name: limits for name, limits in state["parts"].items() if name not in met}
        # No new file may reach across one that stays, so each gap between those is a part of its own.
        stay = sorted(low for low, _ in parts.values())

        @F.pandas_udf("int")
        def gap(places: pd.Series) -> pd.Series:
            return places.map(lambda place: bisect_right(stay, place)).astype("int32")

        rows = self._read(sorted(met)).unionByName(pending).withColumn("_gap", gap(self._place()))
        folder = f"rows/{uuid.uuid4().hex}"
        (clustered(rows, ["_gap", *self.keys], self.partitions).write.partitionBy("_gap")
         .option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{self.path}/{folder}"))
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
        limits = written.select(F.col("_metadata.file_path").alias("file"), self._place().alias("place")).groupBy(
            "file").agg(F.min("place"), F.max("place"))
        for file, low, high in limits.collect():
            parts["/".join([folder, *file.split("/")[-2:]])] = [low, high]
        self._commit(state, parts, pending)
        return True
