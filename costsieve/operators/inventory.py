"""Inventory derivations: type selection, child counts, tag lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsieve.functions import lower_id


def of_type(resources: DataFrame, resource_type: str) -> DataFrame:
    """Resources of one provider type (compared ignoring case), with the join key ``rid``."""
    return (resources.filter(F.lower(F.col("resource_type")) == resource_type.lower())
            .withColumn("rid", lower_id("resource_id")))


def child_counts(resources: DataFrame, name: str, child_type: str | None = None,
                 child_filter: Column | None = None) -> DataFrame:
    """Number of children per parent (``parent_id`` compared ignoring case) as ``rid, name``."""
    children = resources.filter(F.col("parent_id").isNotNull())
    if child_type is not None:
        children = children.filter(F.lower(F.col("resource_type")) == child_type.lower())
    if child_filter is not None:
        children = children.filter(child_filter)
    return children.groupBy(lower_id("parent_id").alias("rid")).agg(F.count(F.lit(1)).alias(name))


def with_child_count(parents: DataFrame, resources: DataFrame, name: str, **kw) -> DataFrame:
    """Left-join the child count onto ``parents`` (0 when there are none)."""
    counts = child_counts(resources, name, **kw)
    return (parents.join(counts, "rid", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def empty_or_null(arr: str | Column) -> Column:
    """True when an array column is null or has no entries."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.size(arr), F.lit(0)) == 0


def tag_value(tags: str | Column, key: str, default: str = "unknown") -> Column:
    """Value of the tag whose key is exactly ``key`` (last entry wins), else ``default``."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    hits = F.filter(tags, lambda t: t["key"] == F.lit(key))
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], F.lit(default))


def tagged_inventory(resources: DataFrame, provider: str = "azure") -> DataFrame:
    """Every resource with owner and environment from its tags, 'unknown' when absent."""
    return resources.select(
        F.lit(provider).alias("provider"), "resource_id", F.col("location").alias("region"),
        tag_value("tags", "Owner").alias("owner"), tag_value("tags", "Environment").alias("environment"))


def resource_owners(resources: DataFrame) -> DataFrame:
    """``rid`` and ``owner`` of every resource, ids compared ignoring case (the last spelling counts)."""
    return (tagged_inventory(resources).groupBy(lower_id("resource_id").alias("rid"))
            .agg(F.max_by("owner", "resource_id").alias("owner")))


def untagged(resources: DataFrame) -> DataFrame:
    """Resources carrying no tags at all (null or empty list)."""
    return (resources.filter(empty_or_null("tags"))
            .select(lower_id("resource_id").alias("resource_id"), "resource_name", "resource_type",
                    "resource_group", "location", F.lit(0.0).alias("billed_cost")))
