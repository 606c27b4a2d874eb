"""Role-based column masks and row filters.

Masks are deny lists: a listed role sees the masked value, every other role
the clear value.  The row filter is an allow list with no bypass: a role sees
a customer only if the role mapping pairs them.  Role names compare ignoring
letter case and leading or trailing spaces.

The role is a Python value, so each mask is decided while the plan is built
and reaches Spark as a literal or the original column: masked columns are not
even read from storage.
"""

from __future__ import annotations

from hashlib import sha256

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.functions.rules import role_key


@dataclass(frozen=True)
class MaskPolicy:
    """Columns of a table replaced for the listed roles: by NULL, or by ``replacement``."""

    table: str
    columns: tuple[str, ...]
    roles: tuple[str, ...]
    replacement: str | None = None


# The masking policies bound to each logical table.  Transaction amounts
# follow the account-balance rule.
MASK_POLICIES: dict[str, MaskPolicy] = {
    "credits": MaskPolicy("credits", ("credit_score", "total_credit_limit"), ("risk_management",)),
    "accounts": MaskPolicy("accounts", ("current_balance",), ("customer_service", "marketing")),
    "customers": MaskPolicy("customers", ("first_name", "last_name", "email", "phone_number"),
                            ("sales_team",), "MASKED"),
    "transactions": MaskPolicy("transactions", ("amount",), ("customer_service", "marketing")),
}

# Tables whose rows are filtered by the role mapping, on this key column.
ROW_POLICIES: dict[str, str] = {"customers": "customer_id"}


def applies(policy: MaskPolicy, role: str) -> bool:
    """Whether ``policy`` masks its columns for ``role``."""
    return role_key(role) in {role_key(r) for r in policy.roles}


def apply_mask(df: DataFrame, policy: MaskPolicy, role: str) -> DataFrame:
    """Apply one masking policy for ``role``; masked columns keep their types."""
    if not applies(policy, role):
        return df
    out: list[Column] = []
    for f in df.schema.fields:
        if f.name in policy.columns:
            value = F.lit(policy.replacement) if policy.replacement is not None else F.lit(None)
            out.append(value.cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def mask_credits(df: DataFrame, role: str) -> DataFrame:
    """``credit_score`` and ``total_credit_limit`` become NULL for risk_management."""
    return apply_mask(df, MASK_POLICIES["credits"], role)


def mask_accounts(df: DataFrame, role: str) -> DataFrame:
    """``current_balance`` becomes NULL for customer_service and marketing."""
    return apply_mask(df, MASK_POLICIES["accounts"], role)


def mask_customers(df: DataFrame, role: str) -> DataFrame:
    """Names, email and phone become the text MASKED for sales_team, even where NULL."""
    return apply_mask(df, MASK_POLICIES["customers"], role)


def mask_transactions(df: DataFrame, role: str, roles: tuple[str, ...] | None = None) -> DataFrame:
    """``amount`` becomes NULL for ``roles`` (by default customer_service and marketing,
    the roles that may not see account balances)."""
    policy = MASK_POLICIES["transactions"]
    if roles is not None:
        policy = MaskPolicy(policy.table, policy.columns, tuple(roles), policy.replacement)
    return apply_mask(df, policy, role)


def allowed_keys(mapping: DataFrame, role: str) -> DataFrame:
    """Distinct customer ids the mapping pairs with ``role``.

    Repeated pairs collapse on the map side before any shuffle.
    """
    return (mapping.where(role_key(F.col("role_name")) == F.lit(role_key(role)))
            .where(F.col("customer_id").isNotNull())
            .select("customer_id"))


def filter_rows(df: DataFrame, mapping: DataFrame, role: str, key: str = "customer_id") -> DataFrame:
    """Keep rows whose ``key`` the mapping pairs with ``role`` (``EXISTS`` as a left semi join).

    Repeated mapping rows never repeat output rows; an unmapped role sees
    nothing.  The mapping side is not hinted: adaptive execution broadcasts
    it when its filtered size turns out small and shuffles otherwise.
    """
    keys = allowed_keys(mapping, role).withColumnRenamed("customer_id", key)
    return df.join(keys, key, "left_semi")


def governed(df: DataFrame, table: str, mapping: DataFrame, role: str) -> DataFrame:
    """Every policy bound to ``table`` for ``role``: row filter first, then masks.

    Rows are filtered on clear values before masking, and the result exposes
    only masked columns, so a caller cannot recover a masked value by
    filtering on it.
    """
    out = df
    if table in ROW_POLICIES:
        out = filter_rows(out, mapping, role, ROW_POLICIES[table])
    if table in MASK_POLICIES:
        out = apply_mask(out, MASK_POLICIES[table], role)
    return out


def view_name(table: str, role: str) -> str:
    """Name of the governed view of ``table`` for ``role``, e.g. ``governed_customers_sales_team``.

    A role with characters that a name can't hold gets its checksum appended, so
    no two roles share a view.
    """
    key = role_key(role)
    safe = "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in key)
    unique = safe if safe == key and key else f"{safe}_{sha256(key.encode()).hexdigest()[:16]}"
    return f"governed_{table}_{unique}"


def governed_view(spark: SparkSession, df: DataFrame, table: str, mapping: DataFrame, role: str) -> DataFrame:
    """Expose :func:`governed` as a temporary view per role and read it back by name."""
    name = view_name(table, role)
    governed(df, table, mapping, role).createOrReplaceTempView(name)
    return spark.table(name)


ROLE_BITS = 62  # roles in one word of a bitmap


def _role_bitmaps(mapping: DataFrame, roles: list[str], key: str) -> DataFrame:
    """The roles that may see each customer, as bits of the columns roles0, roles1 and so on."""
    place = F.array_position(F.lit(roles), role_key(F.col("role_name"))) - 1
    words = []
    for first in range(0, len(roles), ROLE_BITS):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place - first).cast("int"))
        inside = (place >= first) & (place < first + ROLE_BITS)
        words.append(F.bit_or(F.when(inside, bit).otherwise(0)).alias(f"roles{first // ROLE_BITS}"))
    return mapping.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias(key)).agg(*words)


def publish_role_views(spark: SparkSession, tables: dict[str, DataFrame], mapping: DataFrame,
                       key: str = "customer_id") -> DataFrame:
    """A view of every table for every role of the mapping, and how much each shows.

    Each view (see :func:`view_name`) has the rows of customers the role may
    see, with the role's masks.  Returns role_name, table_name, visible_rows
    and masked_values, the known values that masks hide in these rows.

    Rows are counted per customer first and meet the customer's roles after
    that, so every table is read once however many roles there are, and a
    customer with many rows weighs no more than others.
    """
    names = mapping.select(role_key(F.col("role_name")).alias("role")).where("role is not null").distinct()
    roles = sorted(row["role"] for row in names.collect())
    report = spark.createDataFrame([(role, table, 0, 0) for role in roles for table in tables],
                                   "role_name string, table_name string, visible_rows long, masked_values long")
    if not roles:
        return report
    bitmaps = _role_bitmaps(mapping, roles, key)
    words = [name for name in bitmaps.columns if name != key]
    for table, df in tables.items():
        policy = MASK_POLICIES[table]
        for role in roles:
            apply_mask(filter_rows(df, mapping, role, key), policy, role).createOrReplaceTempView(view_name(table, role))
        hidden = sum((F.count(column) for column in policy.columns), F.lit(0))
        shown = (df.groupBy(key).agg(F.count("*").alias("rows"), hidden.alias("hidden")).join(bitmaps, key)
                 .groupBy(*words).agg(F.sum("rows").alias("rows"), F.sum("hidden").alias("hidden")))
        allowed = [F.when(F.getbit(f"roles{i // ROLE_BITS}", F.lit(i % ROLE_BITS)) == 1, F.lit(role))
                   for i, role in enumerate(roles)]
        masked = F.col("role_name").isin([role for role in roles if applies(policy, role)])
        report = report.unionByName(
            shown.select(F.explode(F.array_compact(F.array(*allowed))).alias("role_name"), "rows", "hidden")
            .select("role_name", F.lit(table).alias("table_name"), F.col("rows").alias("visible_rows"),
                    F.when(masked, F.col("hidden")).otherwise(0).alias("masked_values")))
    return report.groupBy("role_name", "table_name").agg(
        F.sum("visible_rows").alias("visible_rows"), F.sum("masked_values").alias("masked_values"))
