"""What was known, or had happened, when a row happened.

Time is cut into days.  A row meets only rows of its own day and the day before,
and one row that sums up all earlier days.  So a key with very many rows is
shared by as many tasks as it has days, and work grows with the rows, not with
pairs of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def micros(at: str) -> Column:
    """A time without zone in microseconds since 1970, whatever the session's time zone."""
    time = F.col(at)
    minutes = (F.hour(time) * 60 + F.minute(time)).cast("long")
    seconds = F.extract(F.lit("SECOND"), time) * 1_000_000
    return F.unix_date(F.to_date(time)) * F.lit(DAY) + minutes * 60_000_000 + seconds.cast("long")


def known_at(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: Sequence[str]) -> DataFrame:
    """Each row with ``version``: the latest version of its key that existed at the row's time ``at``.

    A version exists from its time ``since`` on; of several from one time, the
    greatest by the columns ``order`` counts.  ``version`` is a struct of
    ``since`` and those columns, and NULL where no version existed yet or the
    row has no key or time.  Each row comes out once.
    """
    best = F.max(F.struct(*order)).alias("best")
    changes = (versions.where(F.col(key).isNotNull()).groupBy(key, since).agg(best)
               .select(F.col(key).alias("key"), F.to_date(since).alias("day"), F.struct(since, "best.*").alias("version")))
    kind = changes.schema["version"].dataType
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    dated = rows.where(timed).select(F.col(key).alias("key"), F.to_date(at).alias("day"), F.col(at).alias("time"),
                                     F.struct(*rows.columns).alias("row"), F.lit(None).cast(kind).alias("version"))
    days = changes.unionByName(dated.select("key", "day", "version")).groupBy("key", "day").agg(F.max("version").alias("last"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("key", "day", F.last("last", ignorenulls=True).over(before).alias("version"))
    known = (changes.unionByName(earlier.where("version IS NOT NULL"))
             .select("*", F.col(f"version.{since}").alias("time"), F.lit(None).cast(dated.schema["row"].dataType).alias("row")))
    so_far = (Window.partitionBy("key", "day").orderBy("time", F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (dated.unionByName(known).withColumn("version", F.last("version", ignorenulls=True).over(so_far))
             .where("row IS NOT NULL").select("row.*", "version"))
    return found.unionByName(rows.where(~timed).withColumn("version", F.lit(None).cast(kind)))


def past_activity(rows: DataFrame, key: str, at: str, amount: str) -> DataFrame:
    """Each row with what its key did strictly before it.

    ``count_24h`` and ``amount_24h`` cover the last 24 hours,
    ``seconds_since_last`` the time since the latest earlier row, and
    ``usual_amount`` is the mean amount of all earlier rows.  Rows without key
    or time have no past.

    The last 24 hours are the end of the day before plus the beginning of the
    row's own day.  Both are running sums, so nothing is summed anew for each row.
    """
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    own = rows.where(timed).select(F.col(key).alias("key"), F.unix_date(F.to_date(at)).alias("day"), micros(at).alias("time"),
                                   F.col(amount).alias("amount"), F.struct(*rows.columns).alias("row"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = own.groupBy("key", "day").agg(F.max("time").alias("last"), F.sum("amount").alias("total"),
                                         F.count("amount").alias("number"))
    earlier = days.select("key", "day", (F.col("day") * F.lit(DAY) - 1).alias("time"),
                          *[f(c).over(before).alias(c) for c, f in (("last", F.max), ("total", F.sum), ("number", F.sum))])
    today = own.select("*", F.col("time").alias("last"), F.col("amount").alias("total"),
                       F.col("amount").isNotNull().cast("long").alias("number"))
    # Rows of the day before, moved on by a day, are at most 24 hours old for all rows up to their new time.
    yesterday = own.select("key", (F.col("day") + 1).alias("day"), (F.col("time") + DAY).alias("time"),
                           F.col("amount").alias("recent"), F.lit(1).alias("is_recent"))
    events = (today.unionByName(earlier.where("last IS NOT NULL"), allowMissingColumns=True)
              .unionByName(yesterday, allowMissingColumns=True))
    day = Window.partitionBy("key", "day")
    until = day.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    onward = day.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_today = F.col("row").isNotNull()
    found = events.select(
        "row", "time",
        (F.count(F.when(is_today, 1)).over(until) + F.count("is_recent").over(onward)).alias("count_24h"),
        (F.coalesce(F.sum(F.when(is_today, F.col("amount"))).over(until), F.lit(0.0))
         + F.coalesce(F.sum("recent").over(onward), F.lit(0.0))).alias("amount_24h"),
        F.max("last").over(until).alias("last"),
        F.try_divide(F.sum("total").over(until), F.sum("number").over(until)).alias("usual_amount"))
    active = found.where("row IS NOT NULL").select(
        "row.*", "count_24h", "amount_24h", ((F.col("time") - F.col("last")) / 1e6).alias("seconds_since_last"), "usual_amount")
    none = F.lit(None).cast("double")
    return active.unionByName(rows.where(~timed).select(
        "*", F.lit(0).cast("long").alias("count_24h"), F.lit(0.0).alias("amount_24h"),
        none.alias("seconds_since_last"), none.alias("usual_amount")))
