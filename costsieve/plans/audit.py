"""Audits: several checks in one run, each over its own resource group and lookback window."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.functions import lower_id
from costsieve.operators.metrics import window_of, window_rollups
from costsieve.plans.checks import CHECKS, SERVICES
from costsieve.plans.context import RunContext
from costsieve.session import run_dir
from costsieve.sources.tables import Tables


@dataclass(frozen=True)
class AuditEntry:
    """A check over one resource group (compared ignoring case), or over all of them when None."""

    check: str
    resource_group: str | None = None
    lookback_days: int = 1


DEFAULT_AUDIT = [AuditEntry("untagged_resources"), AuditEntry("unattached_disks"),
                 AuditEntry("idle_private_endpoints", lookback_days=1), AuditEntry("idle_vmss", lookback_days=7)]

# What the flagged things are called, where that isn't the service they are filed under.
KINDS = {"unattached_disks": "Managed Disk", "idle_private_endpoints": "Private Endpoint",
         "idle_vmss": "Virtual Machine Scale Set"}


def _measures_use(entry: AuditEntry) -> bool:
    return CHECKS[entry.check].family.startswith("metric")


def audit(tables: Tables, ctx: RunContext, entries: list[AuditEntry]) -> DataFrame:
    """One row per entry and resource it flags, with the reason.

    A check sees the whole inventory, as it may look at other groups' resources to judge one, and
    its rows are then kept by group. So a run for one group gives that group's rows of a run for all.
    The metric points are read once, for the windows of all entries and, where each entry names a
    group, for resources of those groups only. ``lookback_days`` is null for checks that measure no use.
    """
    unknown = sorted({e.check for e in entries} - CHECKS.keys())
    if unknown or not entries:
        raise ValueError(f"unknown checks: {unknown}" if unknown else "an audit needs at least one check")
    inventory = (tables.resources.select(lower_id("resource_id").alias("resource_id"), "resource_type",
                                         F.lower("resource_group").alias("resource_group")).dropDuplicates(["resource_id"]))
    measured = [e for e in entries if _measures_use(e)]
    windows = None
    if measured:
        groups = [e.resource_group for e in measured]
        only = None if None in groups else inventory.where(
            F.col("resource_group").isin([g.lower() for g in groups])).withColumnRenamed("resource_id", "rid")
        path = run_dir(tables.spark, "audit_windows")
        window_rollups(tables.metric_points, ctx.ts, [e.lookback_days for e in measured], only).write.parquet(path)
        windows = tables.spark.read.parquet(path)

    def flagged(entry: AuditEntry) -> DataFrame:
        check, reason, days = CHECKS[entry.check], CHECKS[entry.check].reason, None
        seen = tables
        if entry in measured:
            days, seen = entry.lookback_days, Tables(tables.spark, tables.data_dir, {
                **tables.frames, "metric_window": window_of(windows, entry.lookback_days)})
            reason = f"{reason} ({days} day{'s' * (days != 1)} before {ctx.as_of:%Y-%m-%d %H:%M} UTC)"
        rows = check(seen, replace(ctx, lookback_days=entry.lookback_days)).select("resource_id", "billed_cost")
        rows = rows.join(inventory, "resource_id")
        if entry.resource_group is not None:
            rows = rows.where(F.col("resource_group") == entry.resource_group.lower())
        kind = F.col("resource_type") if entry.check == "untagged_resources" else F.lit(KINDS.get(entry.check, SERVICES.get(entry.check)))
        return rows.select(
            F.lit(entry.check).alias("check"), F.lit(check.provider).alias("provider"), "resource_group", "resource_id",
            kind.alias("service_name"), F.lit(check.severity).alias("severity"), F.lit(days).cast("bigint").alias("lookback_days"),
            F.col("billed_cost").cast("double").alias("billed_cost"), F.lit(reason).alias("evidence_reason"))

    return reduce(DataFrame.unionByName, [flagged(e) for e in entries])
