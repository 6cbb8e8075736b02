"""Metric points: lookback window, latest-delivery pick, per-resource rollups and the
wide hourly utilisation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsieve.functions import lower_id

# Platform metric names of the VM utilisation table and the measure each fills.
VM_MEASURES = {
    "Percentage CPU": "avg_cpu_percent",
    "Network In Total": "avg_network_in_bytes",
    "Network Out Total": "avg_network_out_bytes",
    "Disk Read Operations/Sec": "avg_disk_read_ops",
    "Disk Write Operations/Sec": "avg_disk_write_ops",
}


def window_points(points: DataFrame, metrics: list[str] | tuple[str, ...] | None, as_of: Column,
                  lookback_days: int) -> DataFrame:
    """Points of the given metrics (all when None) with ``as_of - lookback <= ts < as_of``.

    Metric names are exact. Both predicates reach the parquet scan as pushed
    filters, so only the window's row groups are read. When the points are
    landed in folders by a ``day`` column (UTC date of ``ts``), the window also
    bounds that column, so folders of other days are never listed or opened.
    """
    start = as_of - F.make_interval(days=F.lit(lookback_days))
    if "day" in points.columns:
        points = points.filter((F.col("day") >= F.to_date(start)) & (F.col("day") <= F.to_date(as_of)))
    if metrics is not None:
        points = points.filter(F.col("metric").isin(list(metrics)))
    return (points
            .filter((F.col("ts") >= start) & (F.col("ts") < as_of))
            .withColumn("rid", lower_id("resource_id")))


def latest_points(points: DataFrame) -> DataFrame:
    """One point per (resource, metric, dimension, ts): the latest ``received_at``,
    then the largest ``point_id``, wins. Exact re-deliveries collapse, corrections
    replace the value they correct.

    The grouping key is the full point key, so a resource that reports a large
    share of all points is still spread over many tasks. Values and their order are
    plain numbers, which lets Spark aggregate by hash, without a sort.
    """
    arrival = F.unix_micros("received_at").cast("decimal(20,0)") * F.lit(str(1 << 64)).cast("decimal(20,0)")
    points = points.withColumn("_order", (arrival + F.col("point_id")).cast("decimal(38,0)"))
    return (points.groupBy("rid", "metric", "dimension", "ts")
            .agg(F.max_by("average", "_order").alias("average"), F.max_by("total", "_order").alias("total")))


def metric_points_in_window(points: DataFrame, metrics, as_of: Column, lookback_days: int,
                            only: DataFrame | None = None) -> DataFrame:
    """The window's latest points, of the resources in ``only`` (column ``rid``) where it is given."""
    window = window_points(points, metrics, as_of, lookback_days)
    return latest_points(window if only is None else window.join(only.select("rid"), "rid", "left_semi"))


def window_rollups(points: DataFrame, as_of: Column, lookbacks: list[int], only: DataFrame | None = None) -> DataFrame:
    """Per (resource, metric, dimension) and each of the ``lookbacks`` in days, in one pass over the points:
    ``total`` (null totals as 0), ``avg_sum`` and ``avg_count`` of the non-null averages, all under a struct
    named ``days_<lookback>``, which is null where that window has no points."""
    latest = metric_points_in_window(points, None, as_of, max(lookbacks), only)

    def window(days: int) -> Column:
        inside = F.col("ts") >= as_of - F.make_interval(days=F.lit(days))
        sums = F.struct(F.sum(F.when(inside, F.coalesce("total", F.lit(0.0)))).alias("total"),
                        F.sum(F.when(inside, F.col("average"))).alias("avg_sum"),
                        F.count(F.when(inside, F.col("average"))).alias("avg_count"))
        return F.when(F.count_if(inside) > 0, sums).alias(f"days_{days}")

    return latest.groupBy("rid", "metric", "dimension").agg(*(window(days) for days in sorted(set(lookbacks))))


def window_of(rollups: DataFrame, lookback_days: int) -> DataFrame:
    """One of the windows that ``window_rollups`` filled."""
    name = f"days_{lookback_days}"
    return rollups.where(F.col(name).isNotNull()).select("rid", "metric", "dimension", f"{name}.*")


def window_rollup(points: DataFrame, metrics, as_of: Column, lookback_days: int) -> DataFrame:
    """Per (resource, metric, dimension) sums of the window's latest points: ``total``
    (null totals as 0), ``avg_sum`` and ``avg_count`` of the non-null averages.

    Every per-resource rollup derives from this one table, so a run of many
    checks reads and de-duplicates the window's points once.
    """
    latest = metric_points_in_window(points, metrics, as_of, lookback_days)
    return (latest.groupBy("rid", "metric", "dimension")
            .agg(F.sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total"),
                 F.sum("average").alias("avg_sum"),
                 F.count("average").alias("avg_count")))


def rollup_of(window: DataFrame, metrics, *, how: str, name: str, keys: tuple[str, ...] = ("rid",)) -> DataFrame:
    """Per-key rollup of a window table: ``how='total'`` sums totals, ``how='mean'`` is
    the mean of the non-null hourly averages (null when there are none)."""
    rows = window.filter(F.col("metric").isin(list(metrics)))
    if how == "total":
        agg = F.sum("total")
    elif how == "mean":
        agg = F.try_divide(F.sum("avg_sum"), F.sum("avg_count"))
    else:
        raise ValueError(f"unknown rollup {how!r}")
    return rows.groupBy(*keys).agg(agg.alias(name))


def rollup(points: DataFrame, metrics, as_of: Column, lookback_days: int, *, how: str,
           name: str, keys: tuple[str, ...] = ("rid",), window: DataFrame | None = None,
           only: DataFrame | None = None) -> DataFrame:
    """Per-resource rollup of the window: ``how='total'`` sums totals (null as 0),
    ``how='mean'`` averages the non-null hourly averages.

    With a shared ``window`` table (see ``window_rollup``) the rollup reads it;
    otherwise it aggregates the de-duplicated points of the resources in ``only`` (all, when None). Resources without
    points are absent here; callers left-join and default.
    """
    if window is not None:
        return rollup_of(window, metrics, how=how, name=name, keys=keys)
    latest = metric_points_in_window(points, metrics, as_of, lookback_days, only)
    if how == "total":
        agg = F.sum(F.coalesce(F.col("total"), F.lit(0.0)))
    elif how == "mean":
        agg = F.avg("average")
    else:
        raise ValueError(f"unknown rollup {how!r}")
    return latest.groupBy(*keys).agg(agg.alias(name))


def hourly_utilisation(points: DataFrame, machines: DataFrame, as_of: Column, lookback_days: int) -> DataFrame:
    """Wide hourly VM table: one row per (machine, ts) with the five measures.

    ``machines`` has ``rid`` and ``resource_name``. Unknown metrics are ignored;
    when a metric repeats at a key the latest delivery wins even if its average
    is null. The pivot names its values, so no distinct pass over the metric
    column is needed.
    """
    window = window_points(points, list(VM_MEASURES), as_of, lookback_days)
    window = window.join(machines.select("rid"), "rid", "left_semi")
    wide = (window.groupBy("rid", "ts")
            .pivot("metric", list(VM_MEASURES))
            .agg(F.max_by("average", F.struct("received_at", "point_id"))))
    for metric, measure in VM_MEASURES.items():
        wide = wide.withColumnRenamed(metric, measure)
    names = machines.select("rid", "resource_name").dropDuplicates(["rid"])
    return (wide.join(names, "rid", "left")
            .select(F.col("rid").alias("resource_id"), "resource_name", F.col("ts").alias("timestamp"),
                    *VM_MEASURES.values()))


def hour_of_window(as_of: Column, lookback_days: int) -> Column:
    """Number of the hour of ``ts`` in the window that ends at ``as_of``, from 0."""
    start = as_of - F.make_interval(days=F.lit(lookback_days))
    return F.floor((F.unix_micros("ts") - F.unix_micros(start)) / F.lit(3_600_000_000)).cast("int")


def metric_gaps(resources: DataFrame, points: DataFrame, as_of: Column, lookback_days: int) -> DataFrame:
    """How many hours of the window each resource reported in, and its longest silence.

    Resources of a type that never reports are left out; silent ones of a reporting type are
    kept. Points are reduced to one row per resource and hour first, so at most the hours of
    the window meet in one list, however often a resource reports.
    """
    hours = 24 * lookback_days
    heard = (window_points(points, None, as_of, lookback_days).where("average is not null or total is not null")
             .groupBy("rid", hour_of_window(as_of, lookback_days).alias("hour")).agg(F.max("ts").alias("last"))
             .groupBy("rid").agg(F.array_sort(F.collect_list("hour")).alias("heard"), F.max("last").alias("last_point_at")))
    listed = resources.select("resource_id", "resource_type", lower_id("resource_id").alias("rid"),
                              F.lower("resource_type").alias("type"))
    types = listed.join(heard, "rid", "left_semi").select("type").distinct()
    known = F.coalesce("heard", F.array().cast("array<int>"))
    silences = F.zip_with(F.concat(F.array(F.lit(-1)), known), F.concat(known, F.array(F.lit(hours))), lambda a, b: b - a - 1)
    return (listed.join(types, "type", "left_semi").join(heard, "rid", "left")
            .select("resource_id", "resource_type", F.size(known).cast("bigint").alias("hours_reported"),
                    F.array_max(silences).cast("bigint").alias("longest_gap_hours"), "last_point_at"))
