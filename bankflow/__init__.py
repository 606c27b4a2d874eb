"""bankflow: a retail-banking ELT pipeline built on PySpark.

Landed CSV feeds of customers, accounts, transactions, credit records and
watchlist entries are loaded into typed raw tables (bad lines go to a
quarantine table), promoted to staging tables with Structured Streaming,
cleansed and merged, banded by risk, written clustered for data skipping, and
read back through role-based masks and row filters.  Every step is a
DataFrame -> DataFrame function over built-in Spark expressions.
"""

__version__ = "0.1.0"
