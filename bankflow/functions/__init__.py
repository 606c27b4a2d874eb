"""Column rules of the pipeline, as native Spark expressions."""

from bankflow.functions.rules import (
    clean_dob,
    clean_first_name,
    clean_last_name,
    normalise_name,
    risk_level,
    role_key,
)
from bankflow.functions.sql import register_bank_functions

__all__ = [
    "clean_dob",
    "clean_first_name",
    "clean_last_name",
    "normalise_name",
    "register_bank_functions",
    "risk_level",
    "role_key",
]
