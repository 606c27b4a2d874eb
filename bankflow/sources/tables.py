"""Table storage: the given Parquet tables and the pipeline's layered store.

Tables live in four layers (raw, staging, analytics, security).  In the
layered store each table is a catalog table ``<layer>_schema.<name>`` backed
by Parquet under one root folder.  Replacing a table writes a complete new
snapshot folder and then repoints the catalog entry, so readers see the old
or the new snapshot and never a mix; no file is rewritten in place.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.sources.layout import write_clustered

LAYERS = ("raw", "staging", "analytics", "security")

# How the given Parquet tables are named per layer: raw tables carry the
# prefix ``raw_``, staging tables ``staged_``.
LAYER_PREFIX = {"raw": "raw_", "staging": "staged_", "analytics": "", "security": ""}

_local_roots: dict[str, str] = {}


def table_path(data_dir: str, name: str) -> str:
    """Where a given table is stored: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the given tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, layer: str, name: str) -> DataFrame:
    """Full scan of a raw or staging table by layer and name (``raw``, ``accounts``)."""
    if layer not in LAYER_PREFIX:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(LAYER_PREFIX)}")
    return read_table(spark, data_dir, LAYER_PREFIX[layer] + name)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and landing areas of this session.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        _local_roots[app] = tempfile.mkdtemp(prefix="bankflow-")
        spark.sparkContext.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/bankflow/{purpose}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that a lost executor costs a read, not the work before."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write committed (they hold a ``_SUCCESS`` marker), sorted.

    Loads and micro-batches each write their own folder; a folder without the
    marker is a write that failed half-way and will be replayed, so readers
    skip it.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    statuses = glob.getFileSystem(conf).globStatus(glob) or []
    return sorted(s.getPath().getParent().toString() for s in statuses)


def write_once(df: DataFrame, parent: str, name: str) -> DataFrame:
    """Write ``df`` as the folder ``name`` of ``parent``, unless that is there already.

    The rows are written under a hidden name first; renaming makes them visible at once.
    """
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{parent.rstrip('/')}/{name}")
    files = final.getFileSystem(conf)
    if not files.exists(final):
        hidden = f"{parent.rstrip('/')}/_writing-{uuid.uuid4().hex}"
        df.write.parquet(hidden)
        if not files.rename(jvm.org.apache.hadoop.fs.Path(hidden), final):
            raise OSError(f"cannot rename {hidden} to {final}")
    return df


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Whether a path lies under a folder, whichever way their file systems are written."""
    def qualified(name: str) -> str:
        found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return files.makeQualified(found).toString().rstrip("/")

    return qualified(path).startswith(qualified(folder) + "/")


def table_location(spark: SparkSession, qualified_name: str) -> str:
    """Storage location of a catalog table, e.g. ``staging_schema.customers``."""
    rows = (spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}")
            .where(F.col("col_name") == "Location").collect())
    return rows[0]["data_type"]


class TableStore:
    """Layered tables under ``root``, registered as ``<layer>_schema.<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}_schema LOCATION '{self.root}/{layer}_schema'")

    @staticmethod
    def qualified(layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{layer}_schema.{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    def location(self, layer: str, name: str) -> str:
        return table_location(self.spark, self.qualified(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def publish(self, df: DataFrame, layer: str, name: str,
                cluster_by: Sequence | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and make it the table's contents.

        With ``cluster_by`` the snapshot is laid out by those columns or
        expressions (see :func:`bankflow.sources.layout.write_clustered`).
        """
        path = f"{self.root}/{layer}_schema/{name}/snapshot-{uuid.uuid4().hex}"
        if cluster_by:
            write_clustered(df, path, cluster_by)
        else:
            df.write.mode("errorifexists").parquet(path)
        table = self.qualified(layer, name)
        if self.exists(layer, name) and self.read(layer, name).schema == df.schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            # A new or reshaped table: the catalog entry is replaced; the
            # table is external, so dropping it leaves every snapshot in place.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
        return self.read(layer, name)

    def register(self, path: str, layer: str, name: str) -> DataFrame:
        """Make existing Parquet data at ``path`` the table's current snapshot, without copying.

        The store never writes into a registered location: appends and new
        snapshots of the table go to folders of their own under the root.
        """
        schema = self.spark.read.parquet(path).schema
        table = self.qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
        return self.read(layer, name)

    def materialize(self, df: DataFrame, layer: str, name: str, temporary: bool = False) -> DataFrame:
        """Create a table from a query: a published snapshot, or with ``temporary`` a
        session-scoped view named ``<layer>_<name>`` that is computed when read."""
        if temporary:
            view = f"{layer}_{name}"
            df.createOrReplaceTempView(view)
            return self.spark.table(view)
        return self.publish(df, layer, name)

    def create_table(self, layer: str, name: str, schema) -> DataFrame:
        """Create or replace a table as an empty snapshot with ``schema``."""
        empty = self.spark.createDataFrame([], schema)
        return self.publish(empty, layer, name)

    def append_rows(self, df: DataFrame, layer: str, name: str, columns: Sequence[str] | None = None) -> None:
        """``INSERT INTO table (columns) SELECT ...``: append by position, no deduplication.

        Values are cast to the table's column types; table columns not listed
        in ``columns`` are filled with NULL.
        """
        target = self.read(layer, name).schema
        names = list(columns) if columns is not None else [f.name for f in target.fields]
        if len(names) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(names)} columns")
        by_name = dict(zip(names, df.columns))
        aligned = df.select([
            (F.col(by_name[f.name]) if f.name in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields])
        if not is_within(self.spark, self.location(layer, name), self.root):
            # The current snapshot lies outside the store (registered data): publish a
            # snapshot of the existing rows first, so the append never writes there.
            self.publish(self.read(layer, name), layer, name)
        aligned.write.insertInto(self.qualified(layer, name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(layer, name)}")

    def insert_values(self, layer: str, name: str, rows: Iterable[tuple]) -> None:
        """Append literal rows, as ``INSERT INTO ... VALUES``."""
        schema = self.read(layer, name).schema
        self.append_rows(self.spark.createDataFrame(list(rows), schema), layer, name)

    def truncate_table(self, layer: str, name: str) -> DataFrame:
        """Empty a table and keep its schema, by publishing an empty snapshot."""
        return self.create_table(layer, name, self.read(layer, name).schema)
