"""Shared plumbing: Arrow batches of texts, tables landed between steps, files for workers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costsieve.session import prepare, run_dir, shared_dir

# Limits of an Arrow batch: texts can be very long, so rows alone don't bound it.
BATCH_ROWS = 2000
BATCH_BYTES = 4 << 20
# Python workers hand rows back in slices of about this many bytes.
SLICE_BYTES = 4 << 20


def open_session(spark: SparkSession) -> SparkSession:
    """Pin the settings these jobs need and make the package importable in local workers."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        known = sc.environment.get("PYTHONPATH", os.environ.get("PYTHONPATH", ""))
        if root not in known.split(os.pathsep):
            sc.environment["PYTHONPATH"] = os.pathsep.join(x for x in (root, known) if x)
    return spark


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns a text operation reads, as ``id`` and ``text`` (null text: empty)."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def crc_bucket(id_col: Column, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets``: a split that never changes."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(buckets)).cast("int")


def map_rows(rows: DataFrame, step: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``step`` on every Arrow batch; it yields tuples in the order of ``schema``,
    which may start with ``id`` to carry the input's id type through."""
    if schema.startswith("id,"):
        schema = f"id {rows.schema['id'].dataType.simpleString()}," + schema[3:]
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in step(batch):
                held.append(row)
                size += 64 + sum(len(x) for x in row if isinstance(x, (str, bytes)))
                if size >= SLICE_BYTES:
                    yield _to_batch(held, arrow)
                    held, size = [], 0
            if held:
                yield _to_batch(held, arrow)

    return rows.mapInArrow(run, schema)


def fold_rows(rows: DataFrame, start: Callable[[], object], step: Callable[[object, pa.RecordBatch], None],
              finish: Callable[[object], Iterator[tuple]], schema: str) -> DataFrame:
    """Gather something over each partition and report it once: ``start`` makes the state,
    ``step`` adds an Arrow batch to it, ``finish`` yields rows of ``schema``."""
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            step(state, batch)
        held = list(finish(state))
        for i in range(0, len(held), 50_000):
            yield _to_batch(held[i:i + 50_000], arrow)

    return rows.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)],
                                      schema=schema)


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps start from
    files that survive the loss of any executor."""
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_file(spark: SparkSession, kind: str, data: bytes) -> str:
    """Write ``data`` once to the shared folder and let every executor fetch it.
    Returns the file's name, new for each call, to pass to ``SparkFiles.get`` in a worker."""
    name = f"{kind}-{uuid.uuid4().hex[:16]}"
    shared_dir(spark)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'files')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(data)
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name
