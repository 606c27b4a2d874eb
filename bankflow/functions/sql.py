"""Registration of the pipeline's rules as SQL functions.

The functions are SQL-bodied temporary functions, so Catalyst inlines their
bodies at analysis time: calling them from SQL costs the same as writing the
expression out, with no Python in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from bankflow.functions.rules import (
    HIGH_RISK_ABOVE,
    MAX_AGE_YEARS,
    MEDIUM_RISK_FROM,
    REPAIR_AGE_YEARS,
)


def register_bank_functions(spark: SparkSession, as_of: dt.date | str | None = None) -> list[str]:
    """Register ``risk_level``, ``clean_dob``, ``transform_first_name`` and
    ``transform_last_name`` for SQL use in this session.

    ``clean_dob(customer_since, date_of_birth)`` measures ages at ``as_of``
    (the current date when omitted).  Returns the registered names.
    """
    if as_of is None:
        today = "current_date()"
    else:
        day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
        today = f"DATE'{day.isoformat()}'"
    statements = {
        "risk_level": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION risk_level(amount DOUBLE) RETURNS STRING
            RETURN CASE WHEN amount > {HIGH_RISK_ABOVE} THEN 'HIGH'
                        WHEN amount BETWEEN {MEDIUM_RISK_FROM} AND {HIGH_RISK_ABOVE} THEN 'MEDIUM'
                        ELSE 'LOW' END""",
        "clean_dob": f"""
            CREATE OR REPLACE TEMPORARY FUNCTION clean_dob(customer_since DATE, date_of_birth DATE)
            RETURNS DATE
            RETURN CASE WHEN date_of_birth IS NULL
                          OR year({today}) - year(date_of_birth) > {MAX_AGE_YEARS}
                          OR year({today}) - year(date_of_birth) < 0
                        THEN add_months(customer_since, -{12 * REPAIR_AGE_YEARS})
                        ELSE date_of_birth END""",
        "transform_first_name": """
            CREATE OR REPLACE TEMPORARY FUNCTION transform_first_name(first_name STRING) RETURNS STRING
            RETURN regexp_replace(first_name, '[^a-zA-Z0-9]', '')""",
        "transform_last_name": """
            CREATE OR REPLACE TEMPORARY FUNCTION transform_last_name(last_name STRING) RETURNS STRING
            RETURN replace(last_name, ' ', '')""",
    }
    for sql in statements.values():
        spark.sql(sql)
    return list(statements)
