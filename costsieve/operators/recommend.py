"""Recommendations: a smaller VM size per machine, a cheaper disk tier per disk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsieve.functions import HOURS_PER_MONTH, lower_id, money_round, region_key
from costsieve.operators.metrics import hour_of_window, window_points
from costsieve.operators.prices import match_first_price, vm_hour_price_book, vm_term_price_book

# Premium SSD tier per disk size: (largest size in GiB, tier number), smallest first.
DISK_TIER_LADDER = ((4, 1), (8, 2), (16, 3), (32, 4), (64, 6), (128, 10), (256, 15))


def size_recommendations(sizes: DataFrame, in_use: DataFrame | None = None) -> DataFrame:
    """Best smaller size for each catalogue size: vcpus and memory no larger, at least
    one strictly smaller, least (vcpu difference + memory difference), ties by the
    smaller catalogue ordinal.

    The comparison runs over the size catalogue only (optionally just the sizes in
    use), never over the fleet: its cost is bounded by the catalogue, whatever the
    number of machines.
    """
    cur = sizes.select(F.col("size_name").alias("current_size"), F.col("vcpus").alias("cur_vcpus"),
                       F.col("memory_gb").alias("cur_mem"))
    if in_use is not None:
        cur = cur.join(in_use, "current_size", "left_semi")
    cand = sizes.select(F.col("size_name").alias("recommended_size"), F.col("vcpus").alias("c_vcpus"),
                        F.col("memory_gb").alias("c_mem"), F.col("ordinal").alias("c_ordinal"))
    dominated = ((F.col("c_vcpus") <= F.col("cur_vcpus")) & (F.col("c_mem") <= F.col("cur_mem"))
                 & ((F.col("c_vcpus") < F.col("cur_vcpus")) | (F.col("c_mem") < F.col("cur_mem"))))
    pairs = cur.join(cand, dominated, "inner")
    distance = (F.col("cur_vcpus") - F.col("c_vcpus")) + (F.col("cur_mem") - F.col("c_mem"))
    return (pairs.groupBy("current_size")
            .agg(F.min_by("recommended_size", F.struct(distance, F.col("c_ordinal"))).alias("recommended_size")))


def vm_rightsize(machines: DataFrame, sizes: DataFrame, book: DataFrame) -> DataFrame:
    """Machines (``rid``, ``resource_id``, ``resource_name``, ``location``, ``current_size``)
    with their recommended size and monthly saving.

    The pick happens before pricing: when the picked size has no price or saves
    nothing, the machine is dropped and the runner-up is not tried.
    """
    recs = size_recommendations(sizes, machines.select("current_size").dropDuplicates())
    picked = machines.withColumn("region", region_key("location")).join(recs, "current_size", "inner")
    hour = book.select("region", "vm_size", "hourly_price")
    priced = (picked
              .join(hour.withColumnsRenamed({"vm_size": "current_size", "hourly_price": "current_price_per_hour"}),
                    ["region", "current_size"], "inner")
              .join(hour.withColumnsRenamed({"vm_size": "recommended_size",
                                             "hourly_price": "recommended_price_per_hour"}),
                    ["region", "recommended_size"], "inner"))
    saving = money_round((F.col("current_price_per_hour") - F.col("recommended_price_per_hour"))
                         * HOURS_PER_MONTH, 2)
    return (priced.withColumn("estimated_monthly_savings_usd", saving)
            .filter(F.col("estimated_monthly_savings_usd") > 0)
            .select(lower_id("resource_id").alias("resource_id"), "resource_name", "current_size",
                    "current_price_per_hour", "recommended_size", "recommended_price_per_hour",
                    "estimated_monthly_savings_usd"))


def disk_tier(size_gb) -> F.Column:
    """Tier number of the smallest ladder boundary at or above the size."""
    expr = None
    for boundary, tier in DISK_TIER_LADDER:
        cond = size_gb <= F.lit(boundary)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr


def disk_downsize(disks: DataFrame, prices: DataFrame, min_saving: float = 5.0) -> DataFrame:
    """Small Premium SSD disks priced against the Standard SSD tier of the same size."""
    small = (disks.filter((F.col("sku_name") == "Premium_LRS") & F.col("props.size_gb").isNotNull()
                          & (F.col("props.size_gb") < 256))
             .withColumn("size_gb", F.col("props.size_gb"))
             .withColumn("tier", disk_tier(F.col("size_gb"))))
    premium = match_first_price(
        small, prices, region_col="location",
        keys={"meter_name": F.concat(F.lit("P"), F.col("tier").cast("string"), F.lit(" LRS Disk"))},
        item_filter=F.col("product_name").contains("SSD"), out="premium", default=None)
    both = match_first_price(
        premium, prices, region_col="location",
        keys={"meter_name": F.concat(F.lit("E"), F.col("tier").cast("string"), F.lit(" LRS Disk"))},
        out="standard", default=None)
    saving = F.col("premium") - F.col("standard")
    return (both.filter(F.col("premium").isNotNull() & F.col("standard").isNotNull() & (saving > min_saving))
            .select(lower_id("resource_id").alias("resource_id"), "resource_name", "resource_group", "size_gb",
                    money_round("premium", 2).alias("premium_price_per_month"),
                    money_round("standard", 2).alias("standard_ssd_price_per_month"),
                    money_round(saving, 2).alias("estimated_monthly_savings_usd"),
                    money_round(saving, 2).alias("billed_cost")))


def reservation_plan(machines: DataFrame, points: DataFrame, prices: DataFrame, as_of: Column, lookback_days: int,
                     term_hours: int) -> DataFrame:
    """How many machines of each region and size to reserve for a term, and what that saves.

    A machine ran in the hours it reported its processor in. One more reservation is used in the
    hours that saw at least so many machines, so all reservations between two levels of use
    save the same: the search runs over the distinct levels of a group, at most one for each
    hour of the window, never over machines.
    """
    fleet = machines.select("rid", region_key("location").alias("region"), F.col("props.vm_size").alias("vm_size")).distinct()
    ran = (window_points(points, ["Percentage CPU"], as_of, lookback_days)
           .select("rid", hour_of_window(as_of, lookback_days).alias("hour")).distinct())
    levels = (ran.join(fleet, "rid").groupBy("region", "vm_size", "hour").agg(F.count("*").alias("machines"))
              .groupBy("region", "vm_size", "machines").agg(F.count("*").alias("hours")))
    group = Window.partitionBy("region", "vm_size")
    used = F.sum("hours").over(group.orderBy(F.desc("machines")).rowsBetween(Window.unboundedPreceding, 0))
    below = F.lead("machines", 1, 0).over(group.orderBy(F.desc("machines")))
    priced = (levels.select("region", "vm_size", used.alias("used"), (F.col("machines") - below).alias("more"))
              .join(vm_hour_price_book(prices).drop("ordinal"), ["region", "vm_size"])
              .join(vm_term_price_book(prices), ["region", "vm_size"]))
    saving = F.col("hourly_price") * term_hours * F.col("used") / (24 * lookback_days) - F.col("term_price")
    return (priced.withColumn("saving", saving).where("saving > 0")
            .groupBy("region", "vm_size", "hourly_price", "term_price")
            .agg(F.sum("more").alias("reservations"), F.sum(F.col("more") * F.col("saving")).alias("savings")))
