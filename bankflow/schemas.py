"""Fixed schemas of the five bank feeds and the tables derived from them.

Schemas are applied on load and never inferred.  Every column is nullable:
the feeds declare no keys, defaults or NOT NULL constraints.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Business columns of each feed, in file order.
TRANSACTIONS = _struct([
    ("transaction_id", S), ("customer_id", S), ("transaction_date", T.TimestampNTZType()),
    ("amount", D), ("currency", S), ("transaction_type", S), ("channel", S),
    ("merchant_name", S), ("merchant_category", S), ("location_country", S),
    ("location_city", S), ("is_flagged", T.BooleanType()),
])

CUSTOMERS = _struct([
    ("customer_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", T.DateType()),
    ("gender", S), ("email", S), ("phone_number", S), ("address", S), ("city", S),
    ("country", S), ("occupation", S), ("income_bracket", S), ("customer_since", T.DateType()),
])

ACCOUNTS = _struct([
    ("account_id", S), ("customer_id", S), ("account_type", S), ("account_status", S),
    ("open_date", T.DateType()), ("current_balance", D), ("currency", S), ("credit_limit", D),
])

CREDITS = _struct([
    ("customer_id", S), ("credit_score", L), ("number_of_credit_accounts", L),
    ("total_credit_limit", D), ("total_credit_used", D), ("number_of_late_payments", L),
    ("bankruptcies", L),
])

WATCHLISTS = _struct([
    ("entity_id", S), ("entity_name", S), ("entity_type", S), ("risk_category", S),
    ("listed_date", T.DateType()), ("source", S),
])

ROLE_MAPPING = _struct([("role_name", S), ("customer_id", S)])

FEED_SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "credits": CREDITS,
    "watchlists": WATCHLISTS,
}

# Columns a landed file of each feed carries.  Watchlist files have no
# `source`; the loader fills it with NULL.
FILE_COLUMNS: dict[str, list[str]] = {
    feed: [f.name for f in schema.fields if not (feed == "watchlists" and f.name == "source")]
    for feed, schema in FEED_SCHEMAS.items()
}

# Logical key of each feed, used by promotion peeks and change reports.
FEED_KEYS = {
    "transactions": "transaction_id",
    "customers": "customer_id",
    "accounts": "account_id",
    "credits": "customer_id",
    "watchlists": "entity_id",
}

# Lineage columns: raw rows record their landed file and load time, staged
# rows their file and the promotion run that appended them.
FILE_COL = "_file"
LOADED_AT = "_loaded_at"
PROMOTED_AT = "_promoted_at"


def columns(schema: T.StructType) -> list[str]:
    """Column names of ``schema`` in order."""
    return [f.name for f in schema.fields]


def raw_schema(feed: str) -> T.StructType:
    """A raw table: the feed's columns, then ``_file`` and ``_loaded_at``."""
    return T.StructType(FEED_SCHEMAS[feed].fields + [
        T.StructField(FILE_COL, S, True), T.StructField(LOADED_AT, T.TimestampNTZType(), True)])


def staged_schema(feed: str) -> T.StructType:
    """A staging table: the feed's columns, then ``_file`` and ``_promoted_at``."""
    return T.StructType(FEED_SCHEMAS[feed].fields + [
        T.StructField(FILE_COL, S, True), T.StructField(PROMOTED_AT, T.TimestampNTZType(), True)])
