"""Tables that change file by file.

A table is a folder of Parquet files and a list of those that count, with the range of keys each
one holds. Appending adds files. Merging writes the incoming rows, rewrites only the files that
hold one of their keys, and leaves all others as they are. Each change writes a new list, so
readers see the table before or after it, and a failed change leaves the table as it was. Files
that no longer count stay for readers that started earlier.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from costsieve.sinks.tables import hadoop_path

# So many distinct keys are looked up in the files' key ranges one by one; of more, only their range is.
FEW_KEYS = 10_000


@dataclass(frozen=True)
class DataFile:
    """``low`` and ``high`` bound the key; both are None where it is not known or can't be compared."""

    path: str
    low: int | str | None = None
    high: int | str | None = None


@dataclass(frozen=True)
class TableState:
    version: int
    schema: StructType
    key: str | None
    files: list[DataFile]


def table_state(spark: SparkSession, root: str) -> TableState | None:
    """The files that count now; None where there is no table yet."""
    fs, folder = hadoop_path(spark, f"{root}/versions")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json")]
    if not names:
        return None
    text = spark.read.text(f"{root}/versions/{max(names)}", wholetext=True).first()[0]
    state = json.loads(text)
    return TableState(int(max(names).removesuffix(".json")), StructType.fromJson(state["schema"]), state["key"],
                      [DataFile(**f) for f in state["files"]])


def _commit(spark: SparkSession, root: str, version: int, schema: StructType, key: str | None, files: list[DataFile]) -> None:
    fs, final = hadoop_path(spark, f"{root}/versions/{version:012d}.json")
    _, draft = hadoop_path(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    try:
        out.write(json.dumps({"schema": schema.jsonValue(), "key": key, "files": [asdict(f) for f in files]}).encode())
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer changed the table at {root}; start again from its new state")


def _write_files(df: DataFrame, root: str, key: str | None) -> list[DataFile]:
    """Write ``df`` as new data files, close keys together, and return them; none where there are no rows.
    The files are read again only for the range of keys that each one holds, where ``key`` has ranges."""
    spark, folder = df.sparkSession, f"{root}/data/{uuid.uuid4().hex}"
    (df.repartitionByRange(key).sortWithinPartitions(key) if key else df).write.parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    ranged = key is not None and isinstance(df.schema[key].dataType, (IntegralType, StringType))
    if not ranged:
        names = [] if written.isEmpty() else sorted(path.rsplit("/", 1)[1] for path in written.inputFiles())
        return [DataFile(f"{folder}/{name}") for name in names]
    rows = written.groupBy(F.col("_metadata.file_name").alias("name")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return [DataFile(f"{folder}/{r.name}", r.low, r.high) for r in sorted(rows)]


def _read_files(spark: SparkSession, schema: StructType, files: list[DataFile]) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f.path for f in files)) if files else spark.createDataFrame([], schema)


def _existing(spark: SparkSession, root: str) -> TableState:
    if (state := table_state(spark, root)) is None:
        raise FileNotFoundError(f"no table at {root}")
    return state


def read_table(spark: SparkSession, root: str) -> DataFrame:
    state = _existing(spark, root)
    return _read_files(spark, state.schema, state.files)


def replace_table(df: DataFrame, root: str, key: str | None = None) -> DataFrame:
    """Make ``df`` the whole table, new or not. ``key`` is the column that later merges look rows up by."""
    spark = df.sparkSession
    before = table_state(spark, root)
    _commit(spark, root, before.version + 1 if before else 1, df.schema, key, _write_files(df, root, key))
    return read_table(spark, root)


def _by_name(batch: DataFrame, schema: StructType) -> DataFrame:
    missing, extra = set(schema.names) - set(batch.columns), set(batch.columns) - set(schema.names)
    if missing or extra:
        raise ValueError(f"batch columns differ from the table: missing {sorted(missing)}, extra {sorted(extra)}")
    return batch.select(*(F.col(f.name).cast(f.dataType) for f in schema))


def append_to_table(batch: DataFrame, root: str) -> DataFrame:
    """Add the rows of ``batch``, matching columns by name; a batch with other columns changes nothing."""
    spark = batch.sparkSession
    state = _existing(spark, root)
    added = _write_files(_by_name(batch, state.schema), root, state.key)
    _commit(spark, root, state.version + 1, state.schema, state.key, state.files + added)
    return read_table(spark, root)


def _may_hold(files: list[DataFile], keys: DataFrame, key: str) -> list[DataFile]:
    """Files whose range of ``key`` leaves room for one of ``keys``."""
    found = sorted(r[0] for r in keys.select(key).where(F.col(key).isNotNull()).distinct().limit(FEW_KEYS + 1).collect())
    if len(found) > FEW_KEYS:
        low, high = keys.agg(F.min(key), F.max(key)).first()
        return [f for f in files if f.low is None or (f.low <= high and low <= f.high)]
    return [f for f in files if f.low is None or (k := bisect_left(found, f.low)) < len(found) and found[k] <= f.high]


def merge_into_table(incoming: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Replace the rows that share ``keys`` with an incoming row by all incoming rows.

    Keys compare with plain equality, so rows with a null key are never replaced; incoming rows
    that share a key are all kept. Without ``keys`` this is an append.
    """
    if not keys:
        return append_to_table(incoming, root)
    spark = incoming.sparkSession
    state = _existing(spark, root)
    added = _write_files(_by_name(incoming, state.schema), root, state.key or keys[0])
    replaced = _read_files(spark, state.schema, added).select(*keys).distinct()
    some = _may_hold(state.files, replaced, state.key) if state.key in keys and added else state.files if added else []
    held = _read_files(spark, state.schema, some)
    names = set()
    if some:
        held = held.select(*keys, F.col("_metadata.file_name").alias("_file"))
        names = {r[0] for r in held.join(replaced, keys, "left_semi").select("_file").distinct().collect()}
    touched = [f for f in some if f.path.rsplit("/", 1)[1] in names]
    rest = []
    if touched:
        kept = _read_files(spark, state.schema, touched).join(replaced, keys, "left_anti").select(*state.schema.names)
        rest = _write_files(kept, root, state.key)
    untouched = [f for f in state.files if f not in touched]
    _commit(spark, root, state.version + 1, state.schema, state.key, untouched + rest + added)
    return read_table(spark, root)
