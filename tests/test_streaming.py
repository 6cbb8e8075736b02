"""Incremental ingestion survives stops and restarts without losing or doubling rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from builders import AS_OF, point, table
from costsieve.streaming.exports_stream import drain, read_export_lines, start_export_ingest
from costsieve.streaming.metrics_stream import read_daily_totals, start_daily_totals


def land(df, folder):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, uuid.uuid4().hex))


def line(i, export_file, hours, cost=1.0):
    t = AS_OF - dt.timedelta(days=10) + dt.timedelta(hours=hours)
    return {"line_id": i, "export_file": export_file, "exported_at": t, "subscription_id": "s", "resource_group": "rg",
            "instance_id": f"/r/{i}", "service_name": "Storage", "meter_category": "Storage", "meter_name": "m",
            "pre_tax_cost": cost, "currency": "USD", "usage_date_time": "2026-02-18", "tags": None}


def test_export_stream_restarts_without_loss_or_doubling(spark, scratch):
    root = os.path.join(scratch, f"exports-{uuid.uuid4().hex[:6]}")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    first = [line(1, "a.csv", 0), line(2, "a.csv", 0), line(2, "a.csv", 0)]  # a copy inside one delivery
    second = [line(1, "a.csv", 0), line(3, "b.csv", 5), line(1, "rerun_a.csv", 6)]  # re-delivery and re-issue
    land(table(spark, "cost_lines", first), landing)
    drain(start_export_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1))
    assert read_export_lines(spark, out).count() == 2
    land(table(spark, "cost_lines", second), landing)
    drain(start_export_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1))
    drain(start_export_ingest(spark, f"{landing}/*", out, ckpt))  # restart with nothing new
    got = sorted((r["line_id"], r["export_file"]) for r in read_export_lines(spark, out).collect())
    assert got == [(1, "a.csv"), (1, "rerun_a.csv"), (2, "a.csv"), (3, "b.csv")]


def test_metric_stream_drops_late_points_and_counts_copies_once(spark, scratch):
    root = os.path.join(scratch, f"metrics-{uuid.uuid4().hex[:6]}")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    rid = "/subscriptions/0000/resourceGroups/RG/providers/x/VM1"
    on_time = [point(rid, "cpu", 30, total=2.0, point_id=1), point(rid.lower(), "cpu", 29, total=None, point_id=2),
               point(rid, "cpu", 28, total=3.0, point_id=3, received_delay_h=24)]      # exactly one day: kept
    late = [point(rid, "cpu", 27, total=100.0, point_id=4, received_delay_h=24.5)]     # more than a day: dropped
    copy = [point(rid, "cpu", 30, total=2.0, point_id=1)]                               # re-delivery
    correction = [point(rid, "cpu", 30, total=5.0, point_id=5, received_delay_h=3)]     # new id: added
    land(table(spark, "metric_points", on_time), landing)
    drain(start_daily_totals(spark, f"{landing}/*", out, ckpt))
    land(table(spark, "metric_points", late + copy + correction), landing)
    drain(start_daily_totals(spark, f"{landing}/*", out, ckpt))
    drain(start_daily_totals(spark, f"{landing}/*", out, ckpt))
    rows = [tuple(r) for r in read_daily_totals(spark, out).collect()]
    day = (AS_OF - dt.timedelta(hours=30)).date()
    assert rows == [(rid.lower(), "cpu", day, 4, 10.0)]


def test_stream_jobs_resume_from_their_checkpoint(spark, sf_small, scratch):
    from costsieve.plans import jobs
    root = os.path.join(scratch, f"resume-{uuid.uuid4().hex[:6]}")
    kw = {"table": os.path.join(root, "table"), "checkpoint": os.path.join(root, "checkpoint")}
    first = jobs.cost_export_stream(spark, sf_small, **kw).count()
    again = jobs.cost_export_stream(spark, sf_small, **kw).count()
    lines = spark.read.parquet(os.path.join(sf_small, "cost_lines.parquet"))
    assert first == again == lines.select("line_id", "export_file").distinct().count()


def split_by_time(df, order, root, parts=3):
    """Lands ``df`` as ``parts`` files, the latest rows first and the earliest last but one."""
    rows = df.toPandas().sort_values(order, kind="stable")
    size = -(-len(rows) // parts)
    for k in (parts - 1, *range(parts - 1)):
        df.sparkSession.createDataFrame(rows.iloc[k * size:(k + 1) * size].replace({float("nan"): None}), df.schema) \
            .coalesce(1).write.mode("append").parquet(root)


def test_files_in_mixed_time_order_with_restarts_give_the_same_lines(spark, data_root, scratch):
    from costsieve.plans import jobs
    source = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, f"mixed-{uuid.uuid4().hex[:6]}")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    lines = spark.read.parquet(os.path.join(source, "cost_lines.parquet"))
    for part in lines.randomSplit([1.0, 1.0], 7):  # each restart finds newly landed files
        split_by_time(part, "exported_at", landing)
        drain(start_export_ingest(spark, landing, out, ckpt, max_files_per_trigger=1))
    got = read_export_lines(spark, out)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, jobs.cost_export_stream(spark, source).collect()))


def test_points_in_mixed_time_order_with_restarts_give_the_same_totals(spark, data_root, scratch):
    from costsieve.plans import jobs
    source = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, f"mixed-{uuid.uuid4().hex[:6]}")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    points = spark.read.parquet(os.path.join(source, "metric_points.parquet"))
    for part in points.randomSplit([1.0, 1.0], 7):
        split_by_time(part, "ts", landing)
        drain(start_daily_totals(spark, landing, out, ckpt, max_files_per_trigger=1))

    def totals(df):
        return sorted((r.resource_id, r.metric, r.day, r.points, round(r.sum_total, 4)) for r in df.collect())

    assert totals(read_daily_totals(spark, out)) == totals(jobs.metric_stream_daily(spark, source))


def test_retried_batch_replaces_its_own_rows(spark, scratch):
    from costsieve.streaming.appends import append_new, read_appended
    table = os.path.join(scratch, f"retry-{uuid.uuid4().hex[:6]}")
    batch = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, None), (2, None)], "k int, day date")
    for _ in range(2):
        append_new(batch, 0, table, ["k"], "day")
    append_new(batch, 1, table, ["k"], "day")
    assert sorted((r.k, r.batch) for r in read_appended(spark, table, batch.schema).collect()) == [(1, 0), (2, 0)]


def test_larger_batches_get_more_tasks(spark, scratch, monkeypatch):
    from costsieve.streaming import appends
    monkeypatch.setattr(appends, "ROWS_PER_TASK", 100, raising=False)
    table = os.path.join(scratch, f"tasks-{uuid.uuid4().hex[:6]}")
    batch = spark.range(2000).selectExpr("id % 1500 as k", "date'2026-01-01' as day")
    appends.append_new(batch, 0, table, ["k"], "day")
    written = appends.read_appended(spark, table, batch.schema)
    assert written.count() == written.select("k").distinct().count() == 1500
    assert len(written.inputFiles()) > 15


def test_a_key_counts_once_whatever_its_copies_say_and_missing_keys_are_never_known(spark, scratch):
    from costsieve.streaming.appends import append_new, read_appended
    table = os.path.join(scratch, f"odd-{uuid.uuid4().hex[:6]}")
    day, next_day = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(1, "a", day), (1, "b", next_day), (2, None, None), (None, "a", day), (None, "b", day)]
    batch = spark.createDataFrame(rows, "k int, text string, day date")
    for number in range(2):
        assert set(append_new(batch, number, table, ["k"], "day")) == {day, next_day, None}
    append_new(batch.limit(0), 2, table, ["k"], "day")
    got = [(r.k, r.batch) for r in read_appended(spark, table, batch.schema).collect()]
    assert sorted(got, key=str) == [(1, 0), (2, 0), (None, 0), (None, 1)]


def test_a_first_load_keeps_ids_given_out_in_order_in_few_files(spark, scratch, monkeypatch):
    from costsieve.streaming import appends
    monkeypatch.setattr(appends, "ROWS_PER_TASK", 100)
    table = os.path.join(scratch, f"ranges-{uuid.uuid4().hex[:6]}")
    batch = spark.range(2000).selectExpr("id as k", "date_add(date'2026-01-01', int(id div 200)) as day")
    assert len(appends.append_new(batch, 0, table, ["k"], "day")) == 10
    written = appends.read_appended(spark, table, batch.schema)
    assert written.count() == 2000 and len(written.inputFiles()) < 50  # of 200, if every task had rows of every day
