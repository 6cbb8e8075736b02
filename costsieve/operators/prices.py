"""Price-book lookups: one price per key, the first item in the book's answer order.

The book is a dimension table; each lookup reduces it with a grouped
``min_by(price, ordinal)`` (partial aggregation, no sort) before it is joined,
and the planner broadcasts the reduced side when its size estimate is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsieve.functions import region_key


def with_region_key(prices: DataFrame) -> DataFrame:
    return prices.withColumn("region_key", region_key("region"))


def vm_hour_price_book(prices: DataFrame) -> DataFrame:
    """The pay-as-you-go Linux hourly price of every (region, VM size).

    Eligible: Virtual Machines, Consumption, '1 Hour', product not Windows, sku
    name without 'Spot' or 'Low Priority' (any case), size present. Spot and
    low-priority meters share the size of the plain meter and may come first in
    the book, so they are excluded by name rather than relying on order.
    """
    sku = F.lower(F.col("sku_name"))
    eligible = (prices
                .filter((F.col("service_name") == "Virtual Machines")
                        & (F.col("price_type") == "Consumption")
                        & (F.col("unit_of_measure") == "1 Hour")
                        & ~F.col("product_name").contains("Windows")
                        & ~sku.contains("spot") & ~sku.contains("low priority")
                        & F.col("arm_sku_name").isNotNull()))
    return (eligible.groupBy(region_key("region").alias("region"), F.col("arm_sku_name").alias("vm_size"))
            .agg(F.min_by("retail_price", "ordinal").alias("hourly_price"),
                 F.min("ordinal").alias("ordinal")))


def vm_term_price_book(prices: DataFrame) -> DataFrame:
    """The price of reserving one machine for a whole term, per region and VM size."""
    items = prices.where("service_name = 'Virtual Machines' and price_type = 'Reservation' and arm_sku_name is not null")
    return (items.groupBy(region_key("region").alias("region"), F.col("arm_sku_name").alias("vm_size"))
            .agg(F.min_by("retail_price", "ordinal").alias("term_price")))


def vm_sizing_price_book(prices: DataFrame) -> DataFrame:
    """First Virtual Machines item per (region, size) that is not a Windows product, with
    no unit, price-type or spot filter.

    This looser book can pick a spot, low-priority, reservation or dev/test item
    that precedes the pay-as-you-go one; it is kept for comparison with runs that
    priced recommendations this way. ``vm_hour_price_book`` is the default.
    """
    eligible = prices.filter((F.col("service_name") == "Virtual Machines")
                             & ~F.col("product_name").contains("Windows") & F.col("arm_sku_name").isNotNull())
    return (eligible.groupBy(region_key("region").alias("region"), F.col("arm_sku_name").alias("vm_size"))
            .agg(F.min_by("retail_price", "ordinal").alias("hourly_price"),
                 F.min("ordinal").alias("ordinal")))


def vm_price_lookup(book: DataFrame, targets: DataFrame, *, region_col: str | None, size_col: str,
                    out: str, fixed_region: str | None = None, ignore_case: bool = False,
                    default: float | None = 0.0) -> DataFrame:
    """Left-join ``targets`` with the VM hour price of (region, size).

    ``fixed_region`` prices every row in one region; ``ignore_case`` compares
    sizes case-insensitively (sizes may arrive lower-case). Missing prices
    become ``default`` (None keeps null).
    """
    size_key = F.lower(F.col(size_col)) if ignore_case else F.col(size_col)
    reg = F.lit(fixed_region) if fixed_region else region_key(region_col)
    keyed = targets.withColumn("_pk_region", reg).withColumn("_pk_size", size_key)
    book_key = F.lower(F.col("vm_size")) if ignore_case else F.col("vm_size")
    if ignore_case:
        # Two spellings of one size collapse to the earliest item.
        book = (book.groupBy(F.col("region"), book_key.alias("vm_size"))
                .agg(F.min_by("hourly_price", "ordinal").alias("hourly_price")))
    priced = keyed.join(
        book.select(F.col("region").alias("_pk_region"), F.col("vm_size").alias("_pk_size"),
                    F.col("hourly_price").alias(out)),
        ["_pk_region", "_pk_size"], "left").drop("_pk_region", "_pk_size")
    if default is not None:
        priced = priced.withColumn(out, F.coalesce(F.col(out), F.lit(float(default))))
    return priced


def match_first_price(targets: DataFrame, prices: DataFrame, *, region_col: str,
                      keys: dict[str, Column], carry: dict[str, Column] | None = None,
                      condition=None, item_filter: Column | None = None,
                      out: str = "price", default: float | None = 0.0) -> DataFrame:
    """Price each target row with the first book item (smallest ordinal) that matches it.

    ``keys`` maps price-book columns to target expressions compared by equality
    (plus the region key); ``condition(items)`` adds a non-equality test between
    an item and its target (columns of the target are prefixed ``t_``).
    Matching runs on the distinct target keys, so a large fleet never enters the
    comparison: only as many rows as there are distinct (region, key) combos.
    """
    tkeys = {f"t_{name}": expr for name, expr in keys.items()}
    keyed = targets.withColumn("t_region", region_key(region_col))
    for name, expr in tkeys.items():
        keyed = keyed.withColumn(name, expr)
    for name, expr in (carry or {}).items():
        keyed = keyed.withColumn(f"t_{name}", expr)
    combo_cols = ["t_region", *tkeys, *(f"t_{name}" for name in (carry or {}))]
    combos = keyed.select(*combo_cols).dropDuplicates()
    items = with_region_key(prices)
    if item_filter is not None:
        items = items.filter(item_filter)
    join_cond = [combos["t_region"] == items["region_key"]]
    join_cond += [combos[f"t_{name}"] == items[name] for name in keys]
    matched = combos.join(items, join_cond, "inner")
    if condition is not None:
        matched = matched.filter(condition(matched))
    best = matched.groupBy(*combo_cols).agg(F.min_by("retail_price", "ordinal").alias(out))
    priced = keyed.join(best, combo_cols, "left").drop(*combo_cols)
    if default is not None:
        priced = priced.withColumn(out, F.coalesce(F.col(out), F.lit(float(default))))
    return priced
