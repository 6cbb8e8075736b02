"""Tables that change file by file: what a merge or an append leaves alone, and what readers see."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from costsieve.sinks import keyed


@pytest.fixture
def table(spark, tmp_path):
    """A table of 4,000 ids in several files."""
    root = str(tmp_path / "table")
    rows = spark.range(4000).select(F.col("id").alias("line_id"), F.lit("old").alias("state"))
    keyed.replace_table(rows, root, "line_id")
    many = keyed.table_state(spark, root)
    for start in (4000, 8000, 12000):
        keyed.append_to_table(rows.withColumn("line_id", F.col("line_id") + start), root)
    assert set(many.files) < set(keyed.table_state(spark, root).files)
    return root


def rows_of(df):
    return {(r.line_id, r.state) for r in df.collect()}


def test_a_merge_of_a_few_ids_leaves_other_files_as_they_are(spark, table):
    before = keyed.table_state(spark, table)
    stamps = {f.path: os.stat(f.path).st_mtime_ns for f in before.files}
    incoming = spark.createDataFrame([(5, "new"), (7, "new"), (7, "again"), (99_999, "new"), (None, "new")], "line_id long, state string")
    merged = keyed.merge_into_table(incoming, table, ["line_id"])
    after = keyed.table_state(spark, table)
    assert len(set(before.files) - set(after.files)) == 1
    assert all(os.stat(path).st_mtime_ns == stamp for path, stamp in stamps.items())
    expected = {(k, "old") for k in range(16_000) if k not in (5, 7)}
    assert rows_of(merged) == expected | {(5, "new"), (7, "new"), (7, "again"), (99_999, "new"), (None, "new")}
    assert merged.count() == 16_003


def test_readers_keep_the_table_they_opened(spark, table):
    opened = keyed.read_table(spark, table)
    keyed.merge_into_table(spark.createDataFrame([(1, "new")], "line_id long, state string"), table, ["line_id"])
    assert (1, "old") in rows_of(opened) and (1, "new") in rows_of(keyed.read_table(spark, table))


def test_many_keys_and_keys_without_ranges(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "FEW_KEYS", 2)
    incoming = spark.range(3990, 4010).select(F.col("id").alias("line_id"), F.lit("new").alias("state"))
    before = set(keyed.table_state(spark, table).files)
    merged = keyed.merge_into_table(incoming, table, ["line_id"])
    assert merged.where("state = 'new'").count() == 20 and merged.count() == 16_000
    assert before & set(keyed.table_state(spark, table).files)
    by_state = keyed.merge_into_table(spark.createDataFrame([(0, "old")], "line_id long, state string"), table, ["state"])
    assert by_state.where("state = 'old'").count() == 1 and by_state.count() == 21


def test_batches_match_by_name_or_change_nothing(spark, table):
    before = keyed.table_state(spark, table)
    for columns in ("line_id long", "line_id long, state string, more int"):
        with pytest.raises(ValueError, match="columns differ"):
            keyed.append_to_table(spark.createDataFrame([], columns), table)
    assert keyed.table_state(spark, table) == before
    swapped = keyed.append_to_table(spark.createDataFrame([("x", 1)], "state string, line_id long"), table)
    assert (1, "x") in rows_of(swapped)
    with pytest.raises(RuntimeError, match="another writer"):
        keyed._commit(spark, table, before.version + 1, before.schema, before.key, [])


def test_empty_tables_keep_their_columns(spark, tmp_path):
    root = str(tmp_path / "empty")
    with pytest.raises(FileNotFoundError):
        keyed.read_table(spark, root)
    nothing = spark.createDataFrame([], "k string, v int")
    assert keyed.replace_table(nothing, root, "k").columns == ["k", "v"]
    assert keyed.merge_into_table(nothing, root, ["k"]).count() == 0
    assert keyed.merge_into_table(spark.createDataFrame([("é", 1), ("", 2)], "k string, v int"), root, ["k"]).count() == 2
    assert keyed.merge_into_table(spark.createDataFrame([("", 3)], "k string, v int"), root, ["k"]).count() == 2


def test_files_without_key_ranges_are_listed_without_reading_their_rows(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 100, 1, 4).selectExpr("nullif(id, 99) as id", "id / 2.0D as cost").where("cost >= 20")
    monkeypatch.setattr(type(rows), "groupBy", None)  # summing up the files would read them all
    for name, key in (("none", None), ("cost", "cost")):
        root = str(tmp_path / name)
        assert keyed.replace_table(rows, root, key).count() == 60
        twice = keyed.append_to_table(rows, root)
        assert twice.count() == 120 and twice.where("id is null").count() == 2
        files = keyed.table_state(spark, root).files
        assert {(f.low, f.high) for f in files} == {(None, None)}
        assert keyed.append_to_table(rows.limit(0), root).count() == 120 and keyed.table_state(spark, root).files == files
