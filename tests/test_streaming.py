"""Streams over test-built raw deliveries: exactly once across stops, restarts and idle runs."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from bankflow.operators import refresh, versions
from bankflow.plans.scoring import DAILY_RISK_TOTALS_SQL
from bankflow.schemas import raw_schema
from bankflow.streaming import promote, scoring, totals, upserts
from tests.compare import assert_same_rows


def _tx_rows(start: int, n: int, load: dt.datetime, file: str):
    # Made-up transactions for the test: ids repeat across loads to model corrections.
    rows = []
    for i in range(start, start + n):
        amount = None if i % 7 == 0 else float(i * 37 % 2000)
        rows.append((f"t{i % 15}", f"c{i % 3}", dt.datetime(2025, 1, 1, 0, 0, i % 60), amount, "USD", "purchase",
                     "online", "m", "cat", "US", "city", i % 2 == 0, file, load))
    return rows


def _deliver(spark, raw_dir, rows, load):
    spark.createDataFrame(rows, raw_schema("transactions")).write.mode("append").parquet(f"{raw_dir}/load={load}")


def test_promotion_appends_each_row_once(spark, tmp_path):
    raw, staging, ck = str(tmp_path / "raw"), str(tmp_path / "staging"), str(tmp_path / "ck")
    first = _tx_rows(0, 20, dt.datetime(2025, 1, 2), "f1") * 2
    _deliver(spark, raw, first, 1)
    promote.promote(spark, "transactions", raw, staging, ck)
    second = _tx_rows(20, 10, dt.datetime(2025, 1, 3), "f2")
    _deliver(spark, raw, second, 2)
    promote.promote(spark, "transactions", raw, staging, ck)
    promote.promote(spark, "transactions", raw, staging, ck)
    staged = promote.read_staging(spark, staging, "transactions")
    assert staged.count() == len(first) + len(second)
    expected = spark.createDataFrame(first + second, raw_schema("transactions")).drop("_loaded_at")
    assert staged.drop("_promoted_at").exceptAll(expected).count() == 0
    runs = promote.promotion_history(staged).collect()
    assert [r.rows_promoted for r in runs] == [len(first), len(second)]


def test_scoring_and_alert_streams(spark, tmp_path):
    raw = str(tmp_path / "raw")
    rows = _tx_rows(0, 30, dt.datetime(2025, 1, 2), "f1")
    _deliver(spark, raw, rows, 1)
    scoring.start_scoring(spark, raw, str(tmp_path / "scored"), str(tmp_path / "ck1")).awaitTermination()
    scoring.start_alerts(spark, raw, str(tmp_path / "alerts"), str(tmp_path / "ck2")).awaitTermination()
    _deliver(spark, raw, _tx_rows(30, 5, dt.datetime(2025, 1, 3), "f2"), 2)
    scoring.start_scoring(spark, raw, str(tmp_path / "scored"), str(tmp_path / "ck1")).awaitTermination()
    scoring.start_alerts(spark, raw, str(tmp_path / "alerts"), str(tmp_path / "ck2")).awaitTermination()
    scored = spark.read.parquet(str(tmp_path / "scored"))
    assert scored.count() == 35
    alerts = spark.read.parquet(str(tmp_path / "alerts"))
    assert alerts.count() == scored.where("amount > 1000").count()
    assert scored.where("amount > 1000 AND risk_level <> 'HIGH'").count() == 0


def test_current_versions_stream_equals_batch(spark, tmp_path):
    raw, table, ck = str(tmp_path / "raw"), str(tmp_path / "current"), str(tmp_path / "ck")
    all_rows = []
    for wave in range(4):
        rows = _tx_rows(wave * 11, 11, dt.datetime(2025, 1, 2 + wave), f"f{wave}")
        all_rows += rows
        _deliver(spark, raw, rows, wave)
        upserts.start_current_transactions(spark, raw, table, ck, compact_every=2).awaitTermination()
    got = upserts.read_current_transactions(spark, table)
    batch = versions.latest_per_key(spark.createDataFrame(all_rows, raw_schema("transactions")), "transaction_id",
                                    output=got.columns)
    assert got.count() == batch.count() == 15
    assert got.exceptAll(batch).count() == 0


def test_customer_merge_stream(spark, tmp_path):
    schema = raw_schema("customers")
    base = dt.date(2020, 1, 1)

    def row(cid, email, load, file):
        return (cid, "A", "B", base, "F", email, "1", "addr", "city", "UK", "job", "Low", base, file, load)

    raw, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    target = spark.createDataFrame([row("k1", "t1", None, "s"), row("k1", "t2", None, "s"),
                                    row("k9", "keep", None, "s")], schema)
    table = upserts.customer_table(spark, str(tmp_path / "staging"), target)
    kept = table.state()["parts"]
    waves = [[row("k1", "new", dt.datetime(2025, 1, 2), "f2"), row("k3", "y", dt.datetime(2025, 1, 2), "f2")],
             [row("k1", "late", dt.datetime(2025, 1, 1), "f1"), row("k2", "x", dt.datetime(2025, 1, 1), "f1"),
              row(None, "unkeyed", dt.datetime(2025, 1, 1), "f1")]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).write.parquet(f"{raw}/load={i}")
        upserts.start_customer_merge(spark, raw, table, ck).awaitTermination()
    expected = [("", "unkeyed", "f1"), ("k1", "new", "f2"), ("k1", "new", "f2"), ("k2", "x", "f1"), ("k3", "y", "f2"),
                ("k9", "keep", "s")]

    def merged():
        return sorted((r.customer_id or "", r.email, r._file) for r in upserts.read_merged_customers(table).collect())

    assert merged() == expected
    bucket = str(target.where("customer_id = 'k9'").select(table.bucket()).first()[0])
    assert table.state()["parts"][bucket] == kept[bucket]  # untouched buckets keep their files
    # A batch that is run again after a restart changes nothing.
    refresh.merge_deliveries(table, spark.createDataFrame(waves[1], schema), ck, 1)
    assert merged() == expected


def test_daily_totals_follow_corrections(spark, tmp_path):
    raw, out, ck = str(tmp_path / "raw"), str(tmp_path / "totals"), str(tmp_path / "ck")
    nan = float("nan")

    def row(key, amount, day, load, currency="USD", file="f"):  # made-up transactions
        moment = day and dt.datetime(2025, 1, day, 9)
        return (key, "c", moment, amount, currency, "purchase", "web", "m", "cat", "US", "city", False, file,
                dt.datetime(2025, 2, load))

    waves = [
        [row("a", 0.1, 1, 1), row("b", 0.2, 1, 1), row("b", 0.2, 1, 1), row("c", 700.0, 1, 1), row("d", None, None, 1),
         row("e", nan, 2, 1), row("f", 1500.0, 2, 1, None), row("g", 5.0, 3, 1), row("h", 1e300, 4, 1)],
        # Corrections, one of them to another day and band; a late row; a repeat; an older version that comes later.
        [row("b", 0.3, 1, 3), row("c", 1700.0, 2, 3), row("e", 4.0, 2, 3), row("i", 1.0, 1, 3), row("a", 0.1, 1, 1),
         row("h", 2.0, 4, 3)],
        [row("b", 9.0, 1, 2), row("g", None, 3, 4), row("f", 1.0, 2, 4, ""), row("f", 2.0, 2, 4, "", "e")]]
    for i, rows in enumerate(waves):
        _deliver(spark, raw, rows, i)
        totals.start_daily_totals(spark, raw, out, ck).awaitTermination()
        table = spark.read.schema(raw_schema("transactions")).option("recursiveFileLookup", "true").parquet(raw)
        table.coalesce(1).write.parquet(str(tmp_path / f"all{i}"))
        con = duckdb.connect()
        con.execute(f"CREATE VIEW raw_transactions AS SELECT * FROM read_parquet('{tmp_path}/all{i}/*.parquet')")
        if i:  # before, one sum holds an amount beyond those that are added exactly
            assert_same_rows(totals.read_daily_totals(spark, out), con, DAILY_RISK_TOTALS_SQL)
    before = totals.totals_table(spark, out).state()
    totals.start_daily_totals(spark, raw, out, ck).awaitTermination()
    assert totals.totals_table(spark, out).state() == before


def test_scheduled_promotion_skips_idle_ticks(spark, tmp_path):
    raw, staging, ck = str(tmp_path / "raw"), str(tmp_path / "staging"), str(tmp_path / "ck")
    _deliver(spark, raw, _tx_rows(0, 5, dt.datetime(2025, 1, 2), "f1"), 1)
    query = promote.promote_continuously(spark, "transactions", raw, staging, ck, every="1 second")
    query.processAllAvailable()
    query.processAllAvailable()
    query.stop()
    staged = promote.read_staging(spark, staging, "transactions")
    assert staged.count() == 5
    assert staged.select(F.countDistinct("_promoted_at")).collect()[0][0] == 1


def test_feeds_promote_independently(spark, tmp_path):
    schema = raw_schema("watchlists")
    folders = {feed: (str(tmp_path / "raw" / feed), str(tmp_path / "staging" / feed), str(tmp_path / "ck" / feed))
               for feed in ("transactions", "watchlists")}
    _deliver(spark, folders["transactions"][0], _tx_rows(0, 6, dt.datetime(2025, 1, 2), "f1"), 1)
    # Made-up watchlist entries for the test.
    entries = [("e1", "A, B and C", "Individual", "High", dt.date(2024, 1, 1), None, "w1", dt.datetime(2025, 1, 2))]
    spark.createDataFrame(entries, schema).write.parquet(f"{folders['watchlists'][0]}/load=1")
    promote.promote_feeds(spark, folders)
    _deliver(spark, folders["transactions"][0], _tx_rows(6, 4, dt.datetime(2025, 1, 3), "f2"), 2)
    promote.promote_feeds(spark, folders)
    assert promote.read_staging(spark, folders["transactions"][1], "transactions").count() == 10
    assert promote.read_staging(spark, folders["watchlists"][1], "watchlists").count() == 1


def test_totals_count_an_interrupted_batch_once(spark, tmp_path):
    # Made-up transactions; the second batch corrects t0 to t9 and is run again after its versions were written.
    batches = [spark.createDataFrame(_tx_rows(0, 15, dt.datetime(2025, 1, 2), "f1"), raw_schema("transactions")),
               spark.createDataFrame(_tx_rows(15, 10, dt.datetime(2025, 1, 3), "f2"), raw_schema("transactions"))]
    table = totals.totals_table(spark, str(tmp_path / "totals"))
    versions_kept = totals.versions_table(spark, str(tmp_path / "versions"))
    totals.add_transactions(table, versions_kept, batches[0], "s", 0, compact_every=1)
    key = F.concat(F.lit("="), "transaction_id").alias("key")
    versions_kept.append_changes(batches[1].select(key, *totals.VERSION), 1)
    for _ in range(2):
        totals.add_transactions(table, versions_kept, batches[1], "s", 1, compact_every=1)
    got = totals.read_daily_totals(spark, str(tmp_path / "totals")).agg(F.sum("transaction_count"), F.sum("total_amount")).first()
    amounts = [row[3] or 0 for row in _tx_rows(10, 15, dt.datetime(2025, 1, 3), "f")]
    assert tuple(got) == (15, sum(amounts))
    assert versions_kept.read().count() == 15
