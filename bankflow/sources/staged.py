"""Staging tables whose rows and progress change together.

Rows lie in buckets by key.  A change writes new folders and then one commit
record, a small file that names the folders of every bucket, the lists of raw
files the table holds, and how far each stream has come.  Readers follow the
newest record, so they see a change whole or not at all, and a run that fails
before its record leaves nothing behind that the next one has to undo.
Buckets that a change doesn't touch keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankflow.schemas import FILE_COL

BUCKETS = 64


class CommittedTable:
    """Rows of ``schema`` under ``path``, as the newest commit record names them; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._new = {"version": 0, "parts": {}, "files": [], "progress": {}}

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def state(self, version: int | None = None) -> dict:
        """The newest commit record, or that of an earlier version."""
        files, found = self._path(f"commits/{'*' if version is None else f'{version:012d}'}.json")
        records = sorted(status.getPath().toString() for status in files.globStatus(found) or [])
        if not records:
            return self._new
        stream = files.open(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(records[-1]))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record(self, state: dict) -> None:
        files, hidden = self._path(f"commits/_{uuid.uuid4().hex}")
        final = self._path(f"commits/{state['version']:012d}.json")[1]
        out = files.create(hidden, False)
        out.write(json.dumps(state).encode())
        out.close()
        if files.exists(final) or not files.rename(hidden, final):
            raise OSError(f"{final} exists: another run has changed the table")

    def _commit(self, state: dict, parts: dict, files: DataFrame | None, progress: dict[str, int] | None = None) -> None:
        """Record new parts, the raw files that came with them, and the last batch of a stream."""
        lists = list(state["files"])
        if files is not None:
            lists.append(f"files/{uuid.uuid4().hex}")
            files.select(FILE_COL).distinct().write.parquet(f"{self.path}/{lists[-1]}")
        self._record(state | {"version": state["version"] + 1, "parts": parts, "files": lists,
                              "progress": state["progress"] | (progress or {})})

    def files(self) -> DataFrame:
        """Names of the raw files whose rows the table holds."""
        folders = [f"{self.path}/{folder}" for folder in self.state()["files"]]
        schema = f"{FILE_COL} string"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def truncate(self) -> None:
        """Empty the table; the raw files it held count as pending again."""
        state = self.state()
        self._record(state | {"version": state["version"] + 1, "parts": {}, "files": []})


class StagedTable(CommittedTable):
    """A table in buckets by ``key``.

    It keeps the number of buckets it began with.  About a hundred times
    as many rows fit well if ``buckets`` is a hundred times as large.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS):
        super().__init__(spark, path, schema)
        self.key = key
        self._new["buckets"] = buckets

    def bucket(self) -> F.Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.state()["buckets"])).cast("int")

    def folders(self, version: int | None = None, buckets: Iterable[int] | None = None) -> set[str]:
        """Folders that hold the rows of the table or of some buckets, now or in an earlier version."""
        parts = self.state(version)["parts"]
        wanted = parts if buckets is None else [str(b) for b in buckets if str(b) in parts]
        return {folder for b in wanted for folder in parts[b]}

    def read_folders(self, folders: set[str]) -> DataFrame:
        """The rows of some of the table's folders."""
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in sorted(folders)])

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        return self.read_folders(self.folders(buckets=buckets))

    def change(self, rows: DataFrame, replaced: Iterable[int] = (), files: DataFrame | None = None,
               progress: dict[str, int] | None = None) -> None:
        """Add rows to the table, in place of all rows of the buckets ``replaced``.

        ``files`` names the raw files that come with the rows, and ``progress``
        the last batch of a stream.  A bucket larger than others is written by
        several tasks.
        """
        state, folder = self.state(), uuid.uuid4().hex
        (rows.select(*self.schema.names).withColumn("_bucket", self.bucket()).hint("rebalance", "_bucket")
         .write.partitionBy("_bucket").parquet(f"{self.path}/rows/{folder}"))
        gone = {str(b) for b in replaced}
        parts = {b: list(folders) for b, folders in state["parts"].items() if b not in gone}
        store, written = self._path(f"rows/{folder}/_bucket=*")
        for name in sorted(status.getPath().getName() for status in store.globStatus(written) or []):
            parts.setdefault(name.split("=")[1], []).append(f"rows/{folder}/{name}")
        self._commit(state, parts, files, progress)
