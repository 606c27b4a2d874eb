"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from bankflow.plans import (activity, customers, feeds, governance, groups, layout, profiles, promotions, quality, scoring,
                            staging)
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    (scoring.score_transactions, scoring.SCORED_TRANSACTIONS_SQL),
    (scoring.score_transactions_rounded, scoring.ROUNDED_RISK_BANDS_SQL),
    (scoring.risk_band_counts, scoring.RISK_BAND_COUNTS_SQL),
    (scoring.duplicate_transactions, scoring.DUPLICATE_TRANSACTIONS_SQL),
    (scoring.current_transactions, scoring.CURRENT_TRANSACTIONS_SQL),
    (scoring.slim_transactions, scoring.SLIM_TRANSACTIONS_SQL),
    (scoring.enrich_transactions_country, scoring.ENRICHED_TRANSACTIONS_SQL),
    (customers.preview_dob, customers.PREVIEW_DOB_SQL),
    (customers.preview_names, customers.PREVIEW_NAMES_SQL),
    (customers.cleanse_customers, customers.CLEANSED_CUSTOMERS_SQL),
    (customers.cleanse_and_merge_customers, customers.CLEANSED_STAGING_SQL),
    (customers.latest_customer_snapshot, customers.LATEST_CUSTOMER_SNAPSHOT_SQL),
    (customers.merge_upsert_customers, customers.MERGE_UPSERT_CUSTOMERS_SQL),
    (customers.bank_sql_functions, customers.BANK_SQL_FUNCTIONS_SQL),
    (customers.customers_accounts, customers.CUSTOMERS_ACCOUNTS_SQL),
    (customers.cleansed_customers_accounts, customers.CLEANSED_CUSTOMERS_ACCOUNTS_SQL),
    (customers.orphan_accounts, customers.ORPHAN_ACCOUNTS_SQL),
    (customers.shared_customers_view, customers.SHARED_CUSTOMERS_SQL),
    (staging.pending_customer_changes, staging.PENDING_CUSTOMERS_SQL),
    (staging.append_pending_customers, staging.APPEND_PENDING_CUSTOMERS_SQL),
    (staging.join_changes_literal, staging.JOIN_CHANGES_LITERAL_SQL),
    (staging.promotion_history, staging.PROMOTION_HISTORY_SQL),
    (staging.scan_layer_table, staging.SCAN_RAW_ACCOUNTS_SQL),
    (governance.mask_credits, governance.MASKED_CREDITS_SQL),
    (governance.mask_accounts, governance.MASKED_ACCOUNTS_SQL),
    (governance.mask_customers, governance.MASKED_CUSTOMERS_SQL),
    (governance.mask_transactions, governance.MASKED_TRANSACTIONS_SQL),
    (governance.filter_customers_by_role, governance.FILTERED_CUSTOMERS_SQL),
    (governance.governed_customers, governance.GOVERNED_CUSTOMERS_SQL),
    (governance.governed_customers_accounts, governance.GOVERNED_CUSTOMERS_ACCOUNTS_SQL),
    (governance.governed_scored_transactions, governance.GOVERNED_SCORED_TRANSACTIONS_SQL),
    (governance.publish_role_views, governance.ROLE_VIEWS_SQL),
    (governance.seed_role_mapping, governance.SEEDED_ROLE_MAPPING_SQL),
    (feeds.export_feeds_csv, feeds.EXPORTED_TRANSACTIONS_SQL),
    (scoring.customer_risk_profile, scoring.CUSTOMER_RISK_PROFILE_SQL),
    (staging.customer_table_changes, staging.CUSTOMER_TABLE_CHANGES_SQL),
    (feeds.feed_freshness, feeds.FEED_FRESHNESS_SQL),
    (staging.staged_key_conflicts, staging.STAGED_KEY_CONFLICTS_SQL),
    (staging.legacy_staged_customers, staging.LEGACY_STAGED_CUSTOMERS_SQL),
    (profiles.customer_credit_profile, profiles.CUSTOMER_CREDIT_PROFILE_SQL),
    (profiles.customer_history, profiles.CUSTOMER_HISTORY_SQL),
    (promotions.promotion_backlog, promotions.PROMOTION_BACKLOG_SQL),
    (promotions.pending_feed_changes, promotions.PENDING_FEED_CHANGES_SQL),
    (promotions.reconcile_staging, promotions.RECONCILED_STAGING_SQL),
    (quality.validate_feeds, quality.VALIDATED_FEEDS_SQL),
    (activity.transactions_with_customer_then, activity.TRANSACTIONS_WITH_CUSTOMER_THEN_SQL),
    (groups.linked_customers, groups.LINKED_CUSTOMERS_SQL),
    (customers.watchlist_name_screening, customers.WATCHLIST_SCREENING_SQL),
    (staging.truncate_staging, staging.TRUNCATED_STAGING_SQL),
    (layout.extend_clustered_transactions, layout.EXTENDED_TRANSACTIONS_SQL),
    (layout.cluster_transactions, layout.CLUSTERED_SQL["transactions"]),
    (layout.cluster_accounts, layout.CLUSTERED_SQL["accounts"]),
    (layout.cluster_customers, layout.CLUSTERED_SQL["customers"]),
    (layout.cluster_credits, layout.CLUSTERED_SQL["credits"]),
    (layout.cluster_watchlists, layout.CLUSTERED_SQL["watchlists"]),
]

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), _con(folder), sql)


def test_promotion_history_is_in_time_order(spark, sf001):
    rows = staging.promotion_history(spark, sf001).collect()
    times = [r["_promoted_at"] for r in rows]
    assert times == sorted(times)
