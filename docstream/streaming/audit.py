"""The attribute audit log as a stream over a record queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docstream.operators.records import attribute_log


def start_audit_log(records: DataFrame, checkpoint: str, output: str, trigger_seconds: float = 1.0,
                    **selection) -> StreamingQuery:
    """Append ``(record_id, key, value)`` audit rows of a streaming record frame to a
    Parquet table; the sink's log makes the appends exactly-once across restarts."""
    rows = attribute_log(records, **selection)
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
                .trigger(processingTime=f"{trigger_seconds} seconds").start())
