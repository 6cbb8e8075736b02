"""Exactly-once appends of rows that may be delivered again, in any order and at any time."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Rows that one task looks for copies in, and keys of the table that it compares them with.
# The rows take more room: they are whole, and sorted twice, by key and by day.
ROWS_PER_TASK = 200_000
KEYS_PER_TASK = 2_000_000


def read_appended(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The table's rows with the number of the ``batch`` that wrote each; empty before the first batch."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore").parquet(table)
    return spark.read.schema(StructType([*empty.schema.fields, StructField("batch", LongType())])).parquet(table)


def append_new(batch: DataFrame, batch_id: int, table: str, keys: list[str], day: str) -> list[dt.date | None]:
    """Append the rows of ``batch`` whose ``keys`` the table lacks, one row for each key.

    Copies of a row fall on the same ``day``, so only those days of the table are
    read. A batch owns one folder: when it is retried after a failure, it ignores
    and replaces what it wrote before. Returns the days of the batch.

    Rows are dealt by key before copies are dropped, not after: few rows have copies,
    so dropping them where the files are read would sort whole files for little. More
    rows get more tasks, not larger ones, which would spill. A first load is dealt by
    ranges of keys: ids given out one after the other stay together, which keeps rows of
    a day or a source in few files. Later batches meet the table's keys, dealt by hash.
    """
    sizes = dict(batch.groupBy(day).count().collect())
    days = list(sizes)
    known = read_appended(batch.sparkSession, table, batch.schema).where(F.col("batch") != batch_id)
    same_days = F.col(day).isin([d for d in days if d is not None])
    if None in days:
        same_days = F.coalesce(same_days, F.lit(True))
    known = known.where(same_days).select(*keys)
    table_keys = known.count()
    tasks = max(1, math.ceil(sum(sizes.values()) / ROWS_PER_TASK), math.ceil(table_keys / KEYS_PER_TASK))
    deal = batch.repartition if table_keys else batch.repartitionByRange
    rows = deal(tasks, *keys).dropDuplicates(keys)
    rows.join(known, keys, "left_anti").select(*batch.columns) \
        .write.mode("overwrite").partitionBy(day).parquet(f"{table}/batch={batch_id}")
    return days
