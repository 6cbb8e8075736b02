"""Metric points streamed into daily per-resource totals.

A point is late when it arrives more than a day after its time slot, which each
row says of itself; late points are dropped. All others are kept once, however
often and in whatever order files deliver them. After each batch, the totals of the
days it added points to are computed anew and replace those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costsieve.schemas import METRIC_POINTS
from costsieve.streaming.appends import append_new, read_appended

POINTS = "point_id bigint, resource_id string, metric string, total double, day date"
TOTALS = "resource_id string, metric string, points bigint, sum_total double, day date"


def on_time_points(points: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Points that arrived within ``lateness_hours`` of their time slot."""
    return points.filter(F.col("received_at") <= F.col("ts") + F.make_interval(hours=F.lit(lateness_hours)))


def point_stream(spark: SparkSession, landing: str, fmt: str = "parquet", schema=METRIC_POINTS,
                 lateness_hours: int = 24, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the points under ``landing`` that were on time."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return on_time_points(reader.load(landing), lateness_hours).select(
        "point_id", F.lower("resource_id").alias("resource_id"), "metric", "total", F.to_date("ts").alias("day"))


def start_daily_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, *, fmt: str = "parquet",
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       lateness_hours: int = 24) -> StreamingQuery:
    """Start streaming daily totals of the points under ``landing`` into ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = append_new(batch, batch_id, f"{table}/points", ["point_id"], "day")
        points = read_appended(batch.sparkSession, f"{table}/points", POINTS).where(F.col("day").isin(days))
        totals = points.groupBy("resource_id", "metric", "day").agg(
            F.count(F.lit(1)).alias("points"), F.sum(F.coalesce("total", F.lit(0.0))).alias("sum_total"))
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day") \
            .parquet(f"{table}/totals")

    stream = point_stream(spark, landing, fmt=fmt, lateness_hours=lateness_hours,
                          max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals of every (resource, metric, day) so far."""
    spark.createDataFrame([], TOTALS).write.mode("ignore").parquet(f"{table}/totals")
    return spark.read.schema(TOTALS).parquet(f"{table}/totals").select(
        "resource_id", "metric", "day", "points", "sum_total")
