"""Scalar rules used across the pipeline.

Each rule returns a `Column` built from Spark built-ins, so it stays inside
whole-stage code generation and is folded, pruned and pushed down by Catalyst
like any other expression.  None of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands: above this amount a transaction is HIGH risk, from the lower
# bound up to and including the upper bound it is MEDIUM, otherwise LOW.
HIGH_RISK_ABOVE = 1000
MEDIUM_RISK_FROM = 500

# Plausible customer ages in calendar years; birth dates outside are repaired.
MAX_AGE_YEARS = 100
# Repaired birth dates are the joining date minus this many years.
REPAIR_AGE_YEARS = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def risk_level(amount: Column | str, round_amount: bool = False) -> Column:
    """HIGH above 1000, MEDIUM from 500 to 1000 inclusive, otherwise LOW.

    NULL, zero and negative amounts are LOW.  With ``round_amount`` the amount
    is first rounded to a whole number, halves away from zero, as passing it
    to a whole-number parameter would.
    """
    a = _col(amount)
    if round_amount:
        a = F.round(a, 0)
    return (F.when(a > HIGH_RISK_ABOVE, F.lit("HIGH"))
            .when((a >= MEDIUM_RISK_FROM) & (a <= HIGH_RISK_ABOVE), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def clean_dob(customer_since: Column | str, date_of_birth: Column | str,
              as_of: dt.date | str | Column | None = None) -> Column:
    """Repair implausible birth dates.

    Age counts calendar years, ``year(as_of) - year(date_of_birth)``, not
    birthdays.  A NULL birth date, or an age above 100 or below 0, becomes the
    joining date minus 18 years (29 February maps to 28 February; NULL when the
    joining date is NULL).  Ages 0 and 100 are kept.  ``as_of`` defaults to the
    current date.
    """
    dob = _col(date_of_birth)
    age = F.year(_date(as_of)) - F.year(dob)
    implausible = dob.isNull() | (age > MAX_AGE_YEARS) | (age < 0)
    return F.when(implausible, F.add_months(_col(customer_since), -12 * REPAIR_AGE_YEARS)).otherwise(dob)


def clean_first_name(name: Column | str) -> Column:
    """Keep only ASCII letters and digits; NULL stays NULL."""
    return F.regexp_replace(_col(name), "[^a-zA-Z0-9]", "")


def clean_last_name(name: Column | str) -> Column:
    """Remove U+0020 spaces only; hyphens, apostrophes, tabs and accents stay."""
    return F.replace(_col(name), F.lit(" "), F.lit(""))


def normalise_name(name: Column | str) -> Column:
    """Lower-case (Unicode), trim, and collapse runs of white space to one space.

    White space is meant in the Unicode sense (tabs, no-break and ideographic
    spaces included); accents are kept.
    """
    return F.trim(F.regexp_replace(F.lower(_col(name)), r"(?U)\s+", " "))


def role_key(role: str | Column) -> str | Column:
    """Canonical role name: letter case and leading or trailing spaces ignored."""
    if isinstance(role, Column):
        return F.lower(F.trim(role))
    return role.strip(" ").lower()
