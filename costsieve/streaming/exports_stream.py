"""Billing exports ingested as they land.

Each landed file is read once (the file source logs what it has read). A line
delivered again in the same export file is recognised by (line_id, export_file)
however late it comes, and a batch that is retried replaces its own output. So
files may arrive in any order, and stopping and restarting from the same
checkpoint neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costsieve.schemas import COST_LINES
from costsieve.streaming.appends import append_new, read_appended

STREAM_COLUMNS = ["line_id", "export_file", "resource_id", "billed_cost", "usage_date"]
TABLE = ("line_id bigint, export_file string, resource_id string, billed_cost double, usage_date string, "
         "export_day date")


def export_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet", schema=COST_LINES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the export lines under ``landing``, as delivered."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select(
        "line_id", "export_file", F.col("instance_id").alias("resource_id"), F.col("pre_tax_cost").alias("billed_cost"),
        F.col("usage_date_time").alias("usage_date"), F.to_date("exported_at").alias("export_day"))


def start_export_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                        fmt: str = "parquet", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending distinct export lines from ``landing`` to ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, batch_id, table, ["line_id", "export_file"], "export_day")

    stream = export_line_stream(spark, landing, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_export_lines(spark: SparkSession, table: str) -> DataFrame:
    """The distinct lines ingested so far."""
    return read_appended(spark, table, TABLE).select(*STREAM_COLUMNS)


def drain(query: StreamingQuery) -> None:
    """Wait until a started query has processed everything available, then stop it."""
    query.awaitTermination()
    query.stop()
