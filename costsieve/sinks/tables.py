"""Fact-table writers.

Tables are parquet folders. A merge never rewrites the folder it reads from:
each merge writes a new version folder, and readers take the newest version
whose write committed, so they see either the old or the new rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table with ``df``; an empty result still writes the schema."""
    df.write.mode("overwrite").parquet(path)


def append_by_name(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append ``batch`` matching columns by name.

    A batch with a missing or extra column raises before anything is written.
    """
    target_cols = spark.read.parquet(path).columns
    missing = sorted(set(target_cols) - set(batch.columns))
    extra = sorted(set(batch.columns) - set(target_cols))
    if missing or extra:
        raise ValueError(f"batch columns differ from the table: missing {missing}, extra {extra}")
    batch.select(*target_cols).write.mode("append").parquet(path)


def merge_rows(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key equals no incoming key, plus every incoming row.

    Keys compare with plain equality (null never matches), so target rows with a
    null key always survive; incoming duplicates are kept. Without keys this is
    an append.
    """
    if not keys:
        return target.unionByName(incoming)
    incoming_keys = incoming.select(*keys).dropDuplicates()
    return target.join(incoming_keys, keys, "left_anti").unionByName(incoming.select(*target.columns))


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder of a versioned table (None for a new table).

    Version names sort by creation time; a version counts once its write
    committed (``_SUCCESS`` present), so a failed write is never read.
    """
    fs, p = hadoop_path(spark, root)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    done = [st.getPath().getName() for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith("v-")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return f"{root}/{max(done)}" if done else None


def write_version(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write ``df`` as a new version of the table at ``root``; older versions stay readable."""
    version = f"{root}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_version(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no table at {root}")
    return spark.read.parquet(version)


def merge_into(spark: SparkSession, root: str, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``incoming`` into the versioned table at ``root`` and return the new version."""
    target = read_version(spark, root)
    write_version(spark, root, merge_rows(target, incoming, keys))
    return read_version(spark, root)


# Save mode per sink mode of a relational database: merge has no native form
# there and falls back to append.
JDBC_SAVE_MODES = {"overwrite": "overwrite", "append": "append", "merge": "append"}


def jdbc_writer(df: DataFrame, url: str, table: str, mode: str = "overwrite", schema: str | None = None,
                properties: dict | None = None):
    """A configured ``DataFrameWriter`` for a JDBC table (the driver jar is the user's).

    ``schema`` qualifies the table name. Call ``.save()`` on the result to write.
    """
    if mode not in JDBC_SAVE_MODES:
        raise ValueError(f"unknown load mode {mode!r}")
    name = f"{schema}.{table}" if schema else table
    writer = (df.write.format("jdbc").mode(JDBC_SAVE_MODES[mode])
              .option("url", url).option("dbtable", name))
    if mode == "overwrite":
        # Keep the table definition, replace its rows.
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    return writer
