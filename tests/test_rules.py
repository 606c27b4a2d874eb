"""Edge cases of the column rules, masks, role filter, merge and country lookup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankflow.functions import clean_dob, clean_first_name, clean_last_name, register_bank_functions, risk_level
from bankflow.operators import joins, merge, policies

D = dt.date


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_risk_bands(spark):
    got = _one(spark, risk_level("a"), "a double", [None, -5.0, 0.0, 499.99, 500.0, 1000.0, 1000.01, 1e9])
    assert got == ["LOW", "LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]


def test_rounded_risk_bands(spark):
    got = _one(spark, risk_level("a", round_amount=True), "a double", [499.49, 499.5, 1000.49, 1000.5, None])
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]


def test_clean_dob(spark):
    since = D(2023, 5, 10)
    rows = [(since, None), (since, D(1923, 12, 31)), (since, D(2025, 1, 1)), (since, D(1924, 1, 1)),
            (since, D(2024, 12, 31)), (D(2024, 2, 29), None), (None, None), (D(2022, 2, 28), None)]
    df = spark.createDataFrame(rows, "since date, dob date")
    got = [r[0] for r in df.select(clean_dob("since", "dob", D(2024, 8, 31))).collect()]
    assert got == [D(2005, 5, 10), D(2005, 5, 10), D(2005, 5, 10), D(1924, 1, 1), D(2024, 12, 31),
                   D(2006, 2, 28), None, D(2004, 2, 28)]


def test_name_rules(spark):
    names = ["Zoë-Ann 2", "!!!", None, "van der Berg", "O'Neil-Ray", "null", "a\tb"]
    assert _one(spark, clean_first_name("n"), "n string", names) == \
        ["ZoAnn2", "", None, "vanderBerg", "ONeilRay", "null", "ab"]
    assert _one(spark, clean_last_name("n"), "n string", names) == \
        ["Zoë-Ann2", "!!!", None, "vanderBerg", "O'Neil-Ray", "null", "a\tb"]


def test_cleansing_is_idempotent(spark, sf001):
    from bankflow.operators.cleansing import cleanse_customers
    from bankflow.sources.tables import read_table

    once = cleanse_customers(read_table(spark, sf001, "raw_customers"), D(2026, 1, 1))
    twice = cleanse_customers(once, D(2026, 1, 1))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_sql_functions_are_inlined(spark):
    register_bank_functions(spark, D(2026, 1, 1))
    df = spark.sql("SELECT risk_level(1500.0) AS r, transform_first_name('Zoë-Ann 2') AS f, "
                   "transform_last_name('van der Berg') AS l, clean_dob(DATE'2023-05-10', NULL) AS d")
    assert tuple(df.collect()[0]) == ("HIGH", "ZoAnn2", "vanderBerg", D(2005, 5, 10))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


CUSTOMER_ROWS = [("CUST001", "Ann", None), ("CUST002", None, "x@y"), ("CUST003", "Bo", "b@y"), (None, "Cy", None)]


@pytest.mark.parametrize("role,masked", [("sales_team", True), (" SALES_Team ", True), ("marketing", False)])
def test_customer_mask(spark, role, masked):
    df = spark.createDataFrame(CUSTOMER_ROWS, "customer_id string, first_name string, email string")
    got = policies.mask_customers(df, role).collect()
    if masked:
        assert all(r.first_name == "MASKED" and r.email == "MASKED" for r in got)
    else:
        assert [tuple(r) for r in got] == CUSTOMER_ROWS


def test_numeric_masks_keep_types(spark):
    df = spark.createDataFrame([("a", 700, 10.0)], "customer_id string, credit_score bigint, total_credit_limit double")
    masked = policies.mask_credits(df, "Risk_Management")
    assert masked.schema == df.schema
    assert tuple(masked.collect()[0]) == ("a", None, None)
    assert tuple(policies.mask_credits(df, "sales_team").collect()[0]) == ("a", 700, 10.0)
    tx = spark.createDataFrame([("t", 9.0)], "transaction_id string, amount double")
    assert policies.mask_transactions(tx, "Customer_Service").collect()[0].amount is None
    assert policies.mask_transactions(tx, "auditor", roles=("auditor",)).collect()[0].amount is None
    assert policies.mask_transactions(tx, "marketing", roles=("auditor",)).collect()[0].amount == 9.0
    bal = spark.createDataFrame([("a", 5.0)], "account_id string, current_balance double")
    assert policies.mask_accounts(bal, "marketing").collect()[0].current_balance is None
    assert policies.mask_accounts(bal, "marketing_team").collect()[0].current_balance == 5.0


def test_row_filter(spark):
    customers = spark.createDataFrame(CUSTOMER_ROWS, "customer_id string, first_name string, email string")
    mapping = spark.createDataFrame(
        [("sales_team", "CUST001"), (" Sales_Team", "CUST001"), ("sales_team", None), ("marketing_team", "CUST003"),
         ("sales_team", "cust002")], "role_name string, customer_id string")
    ids = sorted(r.customer_id for r in policies.filter_rows(customers, mapping, "SALES_TEAM").collect())
    assert ids == ["CUST001"]
    assert policies.filter_rows(customers, mapping, "analyst").count() == 0
    view = policies.governed_view(spark, customers, "customers", mapping, "sales_team")
    assert [tuple(r) for r in view.collect()] == [("CUST001", "MASKED", "MASKED")]
    assert view.where(F.col("first_name") == "Ann").count() == 0


def test_merge_upsert(spark):
    cols = ["k", "v", "w"]
    target = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), ("b", "3", "z"), (None, "4", "n")],
                                   "k string, v string, w string")
    source = spark.createDataFrame([("a", None, "new"), ("c", "5", "c"), (None, "6", "m")],
                                   "k string, v string, w string")
    got = sorted((tuple(r) for r in merge.merge_upsert(target, source, "k", cols).collect()), key=str)
    assert got == sorted([("a", None, "new"), ("a", None, "new"), ("b", "3", "z"), (None, "4", "n"),
                          ("c", "5", "c"), (None, "6", "m")], key=str)
    dup = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), (None, "3", "z"), (None, "4", "z")],
                                "k string, v string, w string")
    with pytest.raises(ValueError):
        merge.merge_upsert(target, dup, "k", cols)
    merge.assert_unique_keys(dup.where("k IS NULL"), "k")


def test_country_fallback(spark):
    tx = spark.createDataFrame([("t1", "Japan", "JPY"), ("t2", "Canada", "CAD"), ("t3", None, None),
                                ("t4", " Japan", "JPY")], "transaction_id string, location_country string, currency string")
    countries = spark.createDataFrame([("Japan", "JPY", ["Kobe", "Kyoto"])],
                                      "country string, currency string, cities array<string>")
    got = {r.transaction_id: (r.ref_currency, r.ref_cities) for r in joins.enrich_country(tx, countries).collect()}
    assert got == {"t1": ("JPY", ["Kobe", "Kyoto"]), "t2": ("USD", ["San Francisco"]),
                   "t3": ("USD", ["San Francisco"]), "t4": ("USD", ["San Francisco"])}


def test_repeat_rows_spreads_large_counts(spark, monkeypatch):
    from collections import Counter

    from bankflow.operators import changes

    monkeypatch.setattr(changes, "COPIES_PER_TASK", 7)
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 7), ("d", 8), ("e", 50)], "k string, n bigint")
    out = changes.repeat_rows(df, "n")
    assert out.columns == ["k"]
    assert Counter(r.k for r in out.collect()) == {"a": 3, "c": 7, "d": 8, "e": 50}


def test_name_normalisation(spark):
    from bankflow.functions import normalise_name

    # Made-up names with tabs, no-break and ideographic spaces.
    names = ["  Quinn Le  Roux ", "QUINN\tle roux", "Zoë　Nuñez", None]
    assert _one(spark, normalise_name("n"), "n string", names) == ["quinn le roux", "quinn le roux", "zoë nuñez", None]


def test_shared_view_applies_policies_under_a_role(spark, sf001):
    from bankflow.plans import customers, governance

    plain = customers.shared_customers_view(spark, sf001)
    assert plain.count() == spark.read.parquet(f"{sf001}/raw_customers.parquet").count()
    as_sales = customers.shared_customers_view(spark, sf001, role="sales_team")
    governed = governance.governed_customers(spark, sf001, role="sales_team")
    assert as_sales.exceptAll(governed).count() == 0 and governed.exceptAll(as_sales).count() == 0
