"""Layout and truncation jobs over the given tables."""

import glob

import pyarrow.parquet as pq
import pytest

from bankflow.plans import layout, staging
from bankflow.sources.tables import read_table, table_location

CLUSTER_JOBS = {
    "transactions": (layout.cluster_transactions, "customer_id"),
    "customers": (layout.cluster_customers, "income_bracket"),
    "accounts": (layout.cluster_accounts, "account_status"),
    "credits": (layout.cluster_credits, "credit_score"),
    "watchlists": (layout.cluster_watchlists, "risk_category"),
}


def _file_ranges(location: str, column: str):
    ranges = []
    for f in glob.glob(location.removeprefix("file:") + "/*.parquet"):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        stats = [s for s in stats if s is not None and s.has_min_max]
        if stats:
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    return sorted(ranges)


@pytest.mark.parametrize("feed", sorted(CLUSTER_JOBS))
def test_cluster_jobs_keep_rows_and_narrow_files(spark, sf001, feed):
    job, lead = CLUSTER_JOBS[feed]
    out = job(spark, sf001)
    src = read_table(spark, sf001, f"raw_{feed}")
    assert out.columns == src.columns
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    location = table_location(spark, f"staging_schema.{feed}_clustered")
    ranges = _file_ranges(location, lead)
    # Files may share a boundary value of the leading key, but never overlap beyond it.
    assert all(b[0] >= a[1] for a, b in zip(ranges, ranges[1:]))


def test_truncate_staging_keeps_schema(spark, sf001):
    emptied = staging.truncate_staging(spark, sf001)
    assert emptied.count() == 0
    assert emptied.schema == read_table(spark, sf001, "staged_customers").schema
