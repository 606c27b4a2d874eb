"""Clustered table layout for data skipping.

Rows are range-partitioned on the cluster keys and sorted within each output
file, so each Parquet file covers a narrow, mostly disjoint key range and its
min/max statistics let filters on the leading keys skip most files.  A hot
key simply spans several adjacent files: range partitioning samples the key
distribution, so no single task receives all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cluster keys of the pipeline's tables: columns, or SQL expressions over them.
CLUSTER_KEYS: dict[str, list[str]] = {
    "transactions": ["customer_id", "to_date(transaction_date)"],
    "customers": ["income_bracket", "to_date(customer_since)"],
    "accounts": ["account_status", "credit_limit"],
    "credits": ["credit_score", "total_credit_used"],
    "watchlists": ["risk_category", "source"],
    "customers_accounts": ["customer_id", "account_type"],
}

# Target rows per output file.  Range partitions are sized so that files stay
# near this count whatever the table size.
ROWS_PER_FILE = 1_000_000


def _key(k: str | Column) -> Column:
    return F.expr(k) if isinstance(k, str) else k


def clustered(df: DataFrame, keys: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort rows within each partition.

    A hash of the whole row is the last range key, so rows that share all
    cluster keys (one hot customer, or every account with a zero limit) can
    still be cut into several partitions instead of filling one.
    """
    cols = [_key(k) for k in keys]
    spread = cols + [F.xxhash64(*[F.col(c) for c in df.columns])]
    parted = df.repartitionByRange(num_partitions, *spread) if num_partitions else df.repartitionByRange(*spread)
    return parted.sortWithinPartitions(*cols)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str | Column],
                    num_partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet files with near-disjoint ranges of ``keys``.

    The number of range partitions defaults to the session's shuffle
    partition count; adaptive execution may coalesce small ones.  Files are
    capped at ``ROWS_PER_FILE`` rows so a hot key spreads over several files.
    """
    (clustered(df, keys, num_partitions).write.mode(mode)
     .option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path))
