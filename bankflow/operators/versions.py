"""Versions of delivered rows: latest version per key and repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.schemas import FILE_COL, LOADED_AT, TRANSACTIONS, columns

# Bits that tell some hashes from others: 4 MB, however many there are.
KEY_BITS = 1 << 25


def latest_per_key(df: DataFrame, key: str, order: Sequence[str] = (LOADED_AT, FILE_COL),
                   output: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct non-NULL ``key``: the greatest by ``order``.

    The row is picked with ``max`` over a struct led by the ``order`` columns
    and followed by all other columns, so ties on ``order`` resolve to the same
    row on every run, and exact repeats count once.  The aggregate is partial
    on the map side: a key repeated many times reaches the shuffle once per
    map task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    out = list(output) if output is not None else df.columns
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in out])


def split_by_hash(df: DataFrame, hashed: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit hash is among the column ``_hash`` of ``wanted``, with some others, and the rest.

    Hashes are looked up in a small map of bits, so no row is shuffled.  All rows
    with the same hash are on the same side; those without one are in the rest.
    """
    def place(value: Column) -> tuple[Column, Column]:
        low = value.bitwiseAND(F.lit(KEY_BITS - 1))
        return F.shiftright(low, 6), low.bitwiseAND(F.lit(63)).cast("int")

    word, bit = place(F.col("_hash"))
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    word, bit = place(hashed)
    marked = df.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    among = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(among).select(*df.columns), marked.where(~among).select(*df.columns)


def latest_rows(df: DataFrame, key: str, order: Sequence[str] = (LOADED_AT, FILE_COL)) -> DataFrame:
    """The rows that :func:`latest_per_key` gives, and all rows whose ``key`` is NULL.

    Use it where most keys have a single row.  A first pass counts hashes of
    the keys; then only rows whose key may have more are shuffled, and
    all others stay where they are.
    """
    hashed = F.xxhash64(key)
    repeated = df.where(F.col(key).isNotNull()).groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    several, single = split_by_hash(df, F.when(F.col(key).isNotNull(), hashed), repeated)
    return single.unionByName(latest_per_key(several, key, order))


def repeated_keys(df: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row: ``row_count``, ``version_count`` (distinct rows over
    ``compared``, NULL equal to NULL) and ``file_count`` (distinct ``_file``).

    A first pass reads only the key to find repeated keys; the wide distinct
    counts then run on those rows alone.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(key))
    rows = df.join(repeated, key, "left_semi")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[F.col(c) for c in compared])).alias("version_count"),
        F.count_distinct(FILE_COL).alias("file_count"))


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered in more than one row.

    ``row_count`` counts rows, ``version_count`` distinct rows over the 12
    business columns (NULL equal to NULL), ``file_count`` distinct files.
    A first pass reads only the id column to find repeated ids; the wide
    distinct counts then run on those rows alone.
    """
    return repeated_keys(tx, "transaction_id", columns(TRANSACTIONS))
