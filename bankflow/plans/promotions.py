"""Checks of the promotions of all feeds: what waits for the next one, what it would bring,
and whether past ones carried every row over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators.changes import pending_changes
from bankflow.schemas import FEED_SCHEMAS, FILE_COL, LOADED_AT, columns
from bankflow.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str, feed: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, f"raw_{feed}"), read_table(spark, data_dir, f"staged_{feed}")


def promotion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, how many raw files and rows wait for promotion, and since when.

    A feed with nothing pending has zero counts and no time.
    """
    parts = []
    for feed in FEED_SCHEMAS:
        raw, staged = _feed(spark, data_dir, feed)
        parts.append(pending_changes(raw.select(FILE_COL, LOADED_AT), staged).agg(
            F.count_distinct(FILE_COL).alias("pending_files"),
            F.count(F.lit(1)).alias("pending_rows"),
            F.min(LOADED_AT).alias("oldest_loaded_at"),
        ).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


PROMOTION_BACKLOG_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(DISTINCT _file) AS pending_files, count(*) AS pending_rows,
           min(_loaded_at) AS oldest_loaded_at
    FROM raw_{feed} r WHERE NOT EXISTS (SELECT 1 FROM staged_{feed} s WHERE s._file = r._file)"""
    for feed in FEED_SCHEMAS)


def _content(columns: list[str]) -> Column:
    """A hash of 128 bits over all values of a row, with null equal to null, NaN to NaN and -0.0 to 0.0."""
    # Nulls leave a hash as it is, so which columns are null is hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns), F.xxhash64(F.lit("again"), *reversed(columns), nulls))


def pending_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending raw row of all feeds, marked NEW, CHANGED or UNCHANGED against its staging table.

    The pending rows of each feed, with all raw columns, are also offered as
    the temporary view ``pending_<feed>``.  Looking consumes nothing.  Rows
    are compared by hashes of their values, so staging tables are not shuffled whole.
    """
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        raw, staged = _feed(spark, data_dir, feed)
        pending = pending_changes(raw, staged)
        pending.createOrReplaceTempView(f"pending_{feed}")
        business = columns(schema)
        key = F.col(business[0]).alias("record_id")
        known = staged.groupBy(key).agg(F.collect_set(_content(business)).alias("known"))
        change = (F.when(F.array_contains("known", F.col("content")), "UNCHANGED")
                  .when(F.col("known").isNull(), "NEW").otherwise("CHANGED"))
        parts.append(pending.select(key, _content(business).alias("content"), FILE_COL, LOADED_AT)
                     .join(known, "record_id", "left")
                     .select(F.lit(feed).alias("feed"), "record_id", change.alias("change"), FILE_COL, LOADED_AT))
    return reduce(DataFrame.unionByName, parts)


def _pending_changes_sql(feed: str, business: list[str]) -> str:
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in business)
    return f"""SELECT '{feed}' AS feed, {business[0]} AS record_id,
           CASE WHEN EXISTS (SELECT 1 FROM staged_{feed} s WHERE {same}) THEN 'UNCHANGED'
                WHEN EXISTS (SELECT 1 FROM staged_{feed} s WHERE s.{business[0]} = r.{business[0]}) THEN 'CHANGED'
                ELSE 'NEW' END AS change, _file, _loaded_at
    FROM raw_{feed} r WHERE NOT EXISTS (SELECT 1 FROM staged_{feed} s WHERE s._file = r._file)"""


PENDING_FEED_CHANGES_SQL = " UNION ALL ".join(
    _pending_changes_sql(feed, columns(schema)) for feed, schema in FEED_SCHEMAS.items())


def reconcile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file of all feeds, how many rows past promotions lost or added.

    Rows compare on all business columns, with NULL equal to NULL.  Each
    distinct row is counted on both sides before the shuffle, so a file
    promoted twice or a row repeated often crosses it as counts.
    """
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        raw, staged = _feed(spark, data_dir, feed)
        row = [FILE_COL, *columns(schema)]
        both = (raw.select(*row, F.lit(1).alias("in_raw"), F.lit(0).alias("in_staged"))
                .unionByName(staged.select(*row, F.lit(0).alias("in_raw"), F.lit(1).alias("in_staged"))))
        counted = both.groupBy(*row).agg(F.sum("in_raw").alias("in_raw"), F.sum("in_staged").alias("in_staged"))
        lost = F.col("in_raw") - F.col("in_staged")
        parts.append(counted.groupBy(FILE_COL).agg(
            F.sum("in_raw").alias("raw_rows"), F.sum("in_staged").alias("staged_rows"),
            F.sum(F.greatest(lost, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-lost, F.lit(0))).alias("extra_rows"),
        ).where("staged_rows > 0").select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _reconciled_sql(feed: str, business: str) -> str:
    return f"""SELECT '{feed}' AS feed, _file, sum(r)::BIGINT AS raw_rows, sum(s)::BIGINT AS staged_rows,
           sum(greatest(r - s, 0))::BIGINT AS missing_rows, sum(greatest(s - r, 0))::BIGINT AS extra_rows
    FROM (SELECT _file, {business}, count(*) FILTER (side = 'raw') AS r, count(*) FILTER (side = 'staged') AS s
          FROM (SELECT 'raw' AS side, _file, {business} FROM raw_{feed}
                UNION ALL SELECT 'staged', _file, {business} FROM staged_{feed}) GROUP BY _file, {business})
    GROUP BY _file HAVING sum(s) > 0"""


RECONCILED_STAGING_SQL = " UNION ALL ".join(
    _reconciled_sql(feed, ", ".join(columns(schema))) for feed, schema in FEED_SCHEMAS.items())
