"""Column profile of a table: exact NULL counts and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Log2 of the number of HLL sketch buckets: 2^14 buckets give a relative
# standard error near 0.8%, and the sketches merge cheaply across tasks.
SKETCH_LG_K = 14
# Columns whose sketch estimate is below this are counted exactly: their
# distinct values are few, so an exact count is cheap after partial
# aggregation, and small counts carry no sketch error.
EXACT_BELOW = 1000


def sketch_value(df: DataFrame, name: str) -> Column:
    """A column's values in a type the sketch accepts, equal exactly when the values are equal.

    Doubles compare by value (-0.0 counts as 0.0) and are sketched through
    their exact text; other non-integral types through their text too.
    """
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def approx_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``distinct_estimate``.

    A single scan computes every NULL count and an HLL sketch per column.
    Columns with a small estimate get a second, exact count over just those
    columns.  Only one summary row per pass reaches the driver.
    """
    names = df.columns
    aggs = []
    for i, n in enumerate(names):
        aggs.append(F.count_if(F.col(n).isNull()).alias(f"n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_value(df, n), SKETCH_LG_K)).alias(f"d{i}"))
    first = df.agg(*aggs).collect()[0]
    estimates = {n: float(first[f"d{i}"] or 0) for i, n in enumerate(names)}
    small = [n for n in names if estimates[n] < EXACT_BELOW]
    if small:
        exact = df.agg(*[F.count_distinct(sketch_value(df, n)).alias(n) for n in small]).collect()[0]
        for n in small:
            estimates[n] = float(exact[n])
    rows = [(n, int(first[f"n{i}"]), estimates[n]) for i, n in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_count bigint, distinct_estimate double")
