"""Groups of customers: those connected by shared contact details, and segments of similar credit behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators.components import linked_groups
from bankflow.operators.segments import assign_segments, segment_centres
from bankflow.operators.versions import latest_per_key
from bankflow.schemas import FILE_COL, LOADED_AT
from bankflow.sources.tables import read_table, write_and_read

CREDIT_BEHAVIOUR = ["credit_score", "total_credit_limit", "total_credit_used", "number_of_late_payments"]


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each customer: all who share an email or phone number, directly or through others.

    Emails compare ignoring case and outer white space, phone numbers by their digits.
    """
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    return linked_groups(read_table(spark, data_dir, "raw_customers").select("customer_id", "email", "phone_number"),
                         "customer_id", [F.nullif(email, F.lit("")), F.nullif(phone, F.lit(""))])


LINKED_CUSTOMERS_SQL = r"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'e' || trim(lower(email), E' \t\n\r') AS contact FROM raw_customers
    UNION SELECT customer_id, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM raw_customers),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)
    WHERE length(contact) > 1 AND a.customer_id <> b.customer_id),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM raw_customers
    UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """The segment of each customer by the latest credit record: score, limit, used credit and late payments.

    The centres are saved under the work folder as ``segment_centres``, for assigning new customers.
    """
    latest = latest_per_key(read_table(spark, data_dir, "raw_credits").select("customer_id", LOADED_AT, FILE_COL, *CREDIT_BEHAVIOUR),
                            "customer_id", output=["customer_id", *CREDIT_BEHAVIOUR])
    centres = write_and_read(segment_centres(latest, CREDIT_BEHAVIOUR, segments), "segment_centres")
    return assign_segments(latest, CREDIT_BEHAVIOUR, centres)
