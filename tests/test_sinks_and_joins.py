"""Table writers (overwrite, append by name, keyed merge into new versions) and the
configurable join transform."""

from __future__ import annotations

import os

import pytest

from costsieve.operators.joins import join_inputs
from costsieve.sinks import tables as sink


def frame(spark, rows, ddl="k string, v bigint"):
    return spark.createDataFrame(rows, ddl)


def test_overwrite_creates_empty_table_with_schema(spark, scratch):
    path = os.path.join(scratch, "empty")
    sink.overwrite(frame(spark, []), path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == ["k", "v"]


def test_append_matches_names_and_refuses_other_columns(spark, scratch):
    path = os.path.join(scratch, "append")
    sink.overwrite(frame(spark, [("a", 1)]), path)
    sink.append_by_name(spark, path, frame(spark, [(2, "b")], "v bigint, k string"))
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError):
        sink.append_by_name(spark, path, frame(spark, [("c", 3, 1)], "k string, v bigint, extra int"))
    with pytest.raises(ValueError):
        sink.append_by_name(spark, path, frame(spark, [("c",)], "k string"))
    assert spark.read.parquet(path).count() == 2


def test_merge_replaces_keys_keeps_null_keys_and_duplicates(spark, scratch):
    root = os.path.join(scratch, "merge")
    sink.write_version(spark, root, frame(spark, [("a", 1), ("b", 2), (None, 3)]))
    incoming = frame(spark, [("b", 20), ("b", 21), (None, 30), ("c", 40)])
    once = sorted(map(tuple, sink.merge_into(spark, root, incoming, ["k"]).collect()), key=repr)
    assert once == sorted([("a", 1), (None, 3), ("b", 20), ("b", 21), (None, 30), ("c", 40)], key=repr)
    # Merging the same batch again replaces what it wrote, except rows with null keys.
    twice = sorted(map(tuple, sink.merge_into(spark, root, incoming, ["k"]).collect()), key=repr)
    assert [r for r in twice if r[0] is not None] == [r for r in once if r[0] is not None]


def test_jdbc_writer_modes(spark):
    df = frame(spark, [("a", 1)])
    w = sink.jdbc_writer(df, "jdbc:postgresql://db.example/test", "findings", "merge", schema="ops")
    assert w._jwrite is not None
    with pytest.raises(ValueError):
        sink.jdbc_writer(df, "jdbc:x", "t", "upsert")
    assert sink.JDBC_SAVE_MODES == {"overwrite": "overwrite", "append": "append", "merge": "append"}


@pytest.mark.parametrize("strategy,expected", [
    ("inner", [("a", 1, 10)]),
    ("left", [("a", 1, 10), ("b", 2, None), (None, 3, None)]),
    ("right", [("a", 1, 10), ("c", None, 30), (None, None, 40)]),
    ("full outer", [("a", 1, 10), ("b", 2, None), (None, 3, None), ("c", None, 30), (None, None, 40)]),
    ("left semi", [("a", 1)]),
    ("left anti", [("b", 2), (None, 3)]),
    ("right semi", [("a", 10)]),
    ("right anti", [("c", 30), (None, 40)]),
])
def test_join_strategies_null_keys_never_match(spark, strategy, expected):
    left = frame(spark, [("a", 1), ("b", 2), (None, 3)], "resource_id string, x bigint")
    right = frame(spark, [("a", 10), ("c", 30), (None, 40)], "resource_id string, y bigint")
    got = sorted(map(tuple, join_inputs([left, right], "resource_id", strategy).collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_join_rejects_unknown_strategy_and_third_input(spark):
    a = frame(spark, [("a", 1)], "resource_id string, x bigint")
    with pytest.raises(ValueError):
        join_inputs([a, a], "resource_id", "sideways")
    with pytest.raises(ValueError):
        join_inputs([a, a, a], "resource_id", "left")


def test_findings_to_database_rejects_unknown_modes_before_writing(spark, sf_small):
    from costsieve.plans import jobs
    with pytest.raises(ValueError):
        jobs.findings_to_database(spark, sf_small, "jdbc:postgresql://db.example/test", "findings", mode="upsert")
