"""Landed billing exports come back with the same rows and values."""

from __future__ import annotations

import os
import uuid

import pytest

from builders import table
from costsieve.plans import jobs
from costsieve.sources.exports import scan_exports, write_csv_exports


def lines(spark, names):
    return table(spark, "cost_lines", [
        {"line_id": k, "export_file": "f.csv", "exported_at": None, "subscription_id": "s", "resource_group": name,
         "instance_id": name, "service_name": "Storage", "meter_category": None, "meter_name": "m", "pre_tax_cost": 1.5,
         "currency": "USD", "usage_date_time": "2026-02-18", "tags": None} for k, name in enumerate(names)])


def test_csv_keeps_padding_line_breaks_quotes_and_nulls(spark, scratch):
    df = lines(spark, ["  padded ", "two\nlines", 'a "quoted", part', "back\\slash", "", None, '"']).drop("tags")
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_csv_exports(df, path)
    got = scan_exports(spark, path).select(*df.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.collect()))


def test_text_equal_to_the_null_marker_is_refused(spark, scratch):
    with pytest.raises(Exception, match="null marker"):
        write_csv_exports(lines(spark, ["\\N"]), os.path.join(scratch, uuid.uuid4().hex))


def test_ledger_loads_a_table_stored_as_a_folder_and_no_other_files(spark, data_root, scratch):
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, uuid.uuid4().hex)
    given = spark.read.parquet(os.path.join(source, "cost_lines.parquet"))
    given.repartition(3).write.parquet(os.path.join(folder, "cost_lines.parquet"))
    given.write.parquet(os.path.join(folder, "backup", "cost_lines.parquet"))
    spark.read.parquet(os.path.join(source, "resources.parquet")).write.parquet(os.path.join(folder, "resources.parquet"))
    assert jobs.cost_export_sync(spark, folder).count() == given.count()
    assert jobs.cost_export_stream(spark, folder).count() == given.select("line_id", "export_file").distinct().count()
