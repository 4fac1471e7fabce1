"""Human-readable previews of batch and streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows without truncating long text."""
    df.show(rows, truncate=False)


def console_stream(stream: DataFrame, checkpoint: str, rows: int = 20, interval: str = "1 second") -> StreamingQuery:
    """Print the first rows of every micro-batch of a stream, untruncated."""
    return (
        stream.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", rows)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
