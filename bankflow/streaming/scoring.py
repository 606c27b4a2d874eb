"""Continuous risk scoring and high-risk alerts over arriving raw transactions.

Both are stateless per row, so each micro-batch is scored independently and
appended through the Parquet file sink; late rows are scored like any other.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankflow.operators.scoring import high_risk_alerts, score_transactions
from bankflow.schemas import FILE_COL
from bankflow.streaming import FILES_PER_TRIGGER
from bankflow.streaming.promote import raw_stream


def _start(df, out_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
            .start(out_dir))


def start_scoring(spark: SparkSession, raw_dir: str, scored_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Append every arriving raw transaction, with its risk band, to the scored table."""
    scored = score_transactions(raw_stream(spark, raw_dir, "transactions", max_files_per_trigger), keep=[FILE_COL])
    return _start(scored, scored_dir, checkpoint_dir, trigger)


def start_alerts(spark: SparkSession, raw_dir: str, alerts_dir: str, checkpoint_dir: str,
                 trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Append an alert for every arriving raw transaction above the HIGH threshold."""
    alerts = high_risk_alerts(raw_stream(spark, raw_dir, "transactions", max_files_per_trigger))
    return _start(alerts, alerts_dir, checkpoint_dir, trigger)
