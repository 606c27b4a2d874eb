"""Physical plans: built-in expressions only, pruned scans, partial aggregation, semi joins."""

import pytest

from bankflow.operators import merge
from bankflow.plans import customers, feeds, governance, scoring, staging

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow")

JOBS = [scoring.score_transactions, scoring.score_transactions_rounded, scoring.risk_band_counts,
        scoring.duplicate_transactions, scoring.current_transactions, scoring.enrich_transactions_country,
        scoring.customer_risk_profile, customers.preview_dob, customers.preview_names,
        customers.cleanse_customers, customers.latest_customer_snapshot, customers.bank_sql_functions,
        customers.cleansed_customers_accounts, customers.orphan_accounts, staging.pending_customer_changes,
        staging.join_changes_literal, staging.customer_table_changes, staging.promotion_history,
        customers.watchlist_name_screening, governance.mask_credits, governance.mask_customers,
        governance.governed_customers, governance.governed_customers_accounts,
        governance.governed_scored_transactions, feeds.feed_freshness]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_role_filter_is_a_semi_join_and_masked_columns_are_not_read(spark, sf001):
    text = plan(governance.governed_customers(spark, sf001, role="sales_team"))
    assert "LeftSemi" in text
    scans = [line for line in text.splitlines() if "raw_customers.parquet" in line]
    assert scans and all("first_name" not in s and "email" not in s for s in scans)


def test_band_counts_aggregate_partially_and_prune_columns(spark, sf001):
    text = plan(scoring.risk_band_counts(spark, sf001))
    assert "partial_count" in text and "partial_sum" in text
    scan = [line for line in text.splitlines() if "raw_transactions.parquet" in line][0]
    assert "merchant_name" not in scan and "customer_id" in scan and "amount" in scan


def test_country_table_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(scoring.enrich_transactions_country(spark, sf001))


def test_merge_twice_equals_merge_once(spark, sf001):
    from bankflow.sources.tables import read_table

    cols = customers.CUSTOMER_COLUMNS + ["_file"]
    target = read_table(spark, sf001, "staged_customers").select(*cols)
    source = customers.newest_deliveries(read_table(spark, sf001, "raw_customers")).select(*cols)
    once = merge.merge_upsert(target, source, "customer_id", cols)
    twice = merge.merge_upsert(once, source, "customer_id", cols)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
