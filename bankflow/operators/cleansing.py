"""Customer cleansing: names, birth dates, and planted missing values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bankflow.functions.rules import clean_dob, clean_first_name, clean_last_name


def preview_dob(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``customer_id``, both names and the cleansed birth date."""
    return customers.select("customer_id", "first_name", "last_name",
                            clean_dob("customer_since", "date_of_birth", as_of).alias("cleansed_dob"))


def preview_names(customers: DataFrame) -> DataFrame:
    """Cleaned names for review; the first-name rule is applied to both names."""
    return customers.select("customer_id",
                            clean_first_name("first_name").alias("first_name_cleaned"),
                            clean_first_name("last_name").alias("last_name_cleaned"))


def cleanse_customers(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Cleanse each row in place; every other column, lineage included, is kept.

    First names keep ASCII letters and digits, last names lose spaces, and
    implausible birth dates are repaired.  The rules are idempotent, so
    cleansing twice equals cleansing once.
    """
    return customers.withColumns({
        "first_name": clean_first_name("first_name"),
        "last_name": clean_last_name("last_name"),
        "date_of_birth": clean_dob("customer_since", "date_of_birth", as_of),
    })


def uniform_draw(seed: int, stream: str, row_columns: list[str]) -> Column:
    """A reproducible draw in [0, 1) from a hash of the seed, a stream name and the row.

    It depends only on the row's values, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[F.col(c) for c in row_columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


# Draws are binned into this many buckets to pick blanking thresholds; the
# histogram has at most this many rows whatever the table size.
THRESHOLD_BUCKETS = 1 << 20


def _thresholds(df: DataFrame, draw: str, rate: float, by: list[str]) -> dict[tuple, float]:
    """Per group of ``by``, the draw threshold below which the share of rows is closest to ``rate``.

    Counts per histogram bucket are exact and partition independent, so the
    thresholds are too.  One row per group reaches the driver.
    """
    bucket = F.floor(F.col(draw) * THRESHOLD_BUCKETS).cast("long")
    counts = df.groupBy(*by, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_count"))
    upto = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(*by, "_bucket", F.sum("_count").over(upto).alias("_cum"),
                        F.sum("_count").over(Window.partitionBy(*by)).alias("_n"))
    error = F.abs(F.col("_cum") - F.lit(rate) * F.col("_n"))
    best = (cum.groupBy(*by)
            .agg(F.min_by(F.struct(error.alias("e"), ((F.col("_bucket") + 1) / THRESHOLD_BUCKETS).alias("t")),
                          error).alias("_best"), F.first("_n").alias("_n"))
            .collect())
    out = {}
    for row in best:
        key = tuple(row[c] for c in by)
        # Blanking nothing is closer than any bucket end when rate * n < half the first bucket.
        out[key] = 0.0 if rate * row["_n"] < row["_best"]["e"] else row["_best"]["t"]
    return out


def inject_missing(df: DataFrame, columns: list[str], rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Blank ``rate`` of the non-NULL values of each of ``columns``, independently.

    Each value gets a draw from a hash of the seed, the column name and the
    whole row, so the output depends only on the seed and the rows.  Values
    whose draw falls below a threshold are blanked; the threshold is chosen
    so that the share blanked is as close to ``rate`` as the data allow.
    Thresholds of later columns are chosen separately within each blanking
    pattern of earlier columns, so the columns' blanks are independent in the
    output itself, not only in expectation.
    """
    row = df.columns
    out = df
    flags: list[str] = []
    for i, c in enumerate(columns):
        draw, flag = f"_draw{i}", f"_blank{i}"
        out = out.withColumn(draw, uniform_draw(seed, c, row))
        limits = _thresholds(out.where(F.col(c).isNotNull()), draw, rate, flags)
        limit = F.lit(0.0)
        for key, value in limits.items():
            match = F.lit(True)
            for f, v in zip(flags, key):
                match = match & (F.col(f) == F.lit(v))
            limit = F.when(match, F.lit(value)).otherwise(limit)
        out = out.withColumn(flag, F.col(c).isNotNull() & (F.col(draw) < limit))
        flags.append(flag)
    blanked = {c: F.when(F.col(f"_blank{i}"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
               for i, c in enumerate(columns)}
    return out.withColumns(blanked).select(*row)
