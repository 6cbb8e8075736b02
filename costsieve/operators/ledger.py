"""Cost ledger: normalisation of billing exports, daily cost and spend anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsieve.operators.row_ids import with_row_id
from costsieve.functions import money_round, parse_any_usage_date, parse_usage_date
from costsieve.schemas import EXPORT_COLUMN_MAP, LEDGER


def normalize_ledger(df: DataFrame, column_map: dict[str, str] | None = None, *,
                     provider: str | None = "azure", as_of: Column | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Rename export columns to ledger names, set the provider and stamp ``normalized_at``.

    Only columns present are renamed; a rename onto a column that already exists
    raises instead of producing two columns of one name. ``normalized_at`` is
    added once (an existing stamp is kept).
    """
    column_map = EXPORT_COLUMN_MAP if column_map is None else column_map
    present = {src: dst for src, dst in column_map.items() if src in df.columns and src != dst}
    clashes = [dst for src, dst in present.items() if dst in df.columns and dst not in present]
    if clashes:
        raise ValueError(f"column map renames onto existing columns: {clashes}")
    out = df.withColumnsRenamed(present) if present else df
    if provider is not None:
        out = out.withColumn("provider", F.lit(provider))
    if "normalized_at" not in out.columns:
        out = out.withColumn("normalized_at", as_of if as_of is not None else F.current_timestamp())
    if columns is not None:
        out = out.select(*columns)
    return out


def ledger_from_exports(cost_lines: DataFrame, as_of: Column, provider: str = "azure") -> DataFrame:
    """Every delivered export line as a ledger row (nothing parsed or dropped)."""
    return normalize_ledger(cost_lines, EXPORT_COLUMN_MAP, provider=provider, as_of=as_of,
                            columns=LEDGER.fieldNames())


def with_usage_day(ledger: DataFrame, date_col: str = "usage_date") -> DataFrame:
    """Add ``usage_day`` (date) parsed from the export text; unparsable values give null."""
    return ledger.withColumn("usage_day", parse_usage_date(date_col))


def ledger_resource_key(c: str = "resource_id") -> Column:
    """Shared charges carry '' or no id; both are booked to 'unknown'."""
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("unknown"))


def daily_cost(ledger: DataFrame) -> DataFrame:
    """Billed cost per (provider, resource, service, usage day).

    Rows whose usage day cannot be parsed are left out (see ``usage_date_rejects``).
    Aggregation is partial on the map side, so a resource with a third of all
    lines still shuffles only one row per task and day.
    """
    days = with_usage_day(ledger).filter(F.col("usage_day").isNotNull())
    return (days.groupBy(F.col("provider"), ledger_resource_key().alias("resource_id"),
                         F.col("service_name"), F.col("usage_day").alias("usage_date"))
            .agg(F.sum("billed_cost").alias("daily_cost")))


def cost_by_service(ledger: DataFrame) -> DataFrame:
    """Billed cost and line count per service with its share of the total spend
    (how concentrated spend is, e.g. one always-on service at half of the bill)."""
    per = (ledger.groupBy("provider", "service_name")
           .agg(F.sum("billed_cost").alias("billed_cost"), F.count(F.lit(1)).alias("lines")))
    total = per.agg(F.sum("billed_cost")).scalar()
    return per.withColumn("share_of_total", F.try_divide(F.col("billed_cost"), total))


def cost_by_service_month(ledger: DataFrame) -> DataFrame:
    """Billed cost per service and calendar month, and the change from the month before (null
    where that month has no lines). Lines without a readable usage date are left out; the
    observation ``usage_dates`` counts them while the job runs."""
    days = with_usage_day(ledger).observe("usage_dates", F.count_if(F.col("usage_day").isNull()).alias("left_out"))
    months = (days.where(F.col("usage_day").isNotNull())
              .groupBy("service_name", F.trunc("usage_day", "month").alias("month"))
              .agg(F.sum("billed_cost").alias("billed_cost")))
    number = F.year("month") * 12 + F.month("month")
    month_before = Window.partitionBy("service_name").orderBy(number).rangeBetween(-1, -1)
    return (months.withColumn("previous_cost", F.first("billed_cost").over(month_before))
            .withColumn("change", F.col("billed_cost") - F.col("previous_cost")))


def current_lines(ledger: DataFrame) -> DataFrame:
    """Every billing line once, as its latest issue has it (ties: the last file name)."""
    row = F.struct(*(c for c in ledger.columns if c != "line_id"))
    return (ledger.groupBy("line_id").agg(F.max_by(row, F.struct("exported_at", "export_file")).alias("row"))
            .select("line_id", "row.*"))


def bill_changes(ledger: DataFrame, cutoff: Column) -> DataFrame:
    """Past days whose bill was changed by lines exported at or after ``cutoff``.

    Both bills come from one pass: each line is reduced to its latest issue and its latest
    issue before the cutoff. A line that moved to another resource, service, currency or day
    changes the group it left and the one it joined; one issued again unchanged changes none.
    """
    group = ["resource_id", "service_name", "currency", "usage_date"]
    lines = ledger.select(
        "line_id", F.struct("exported_at", "export_file").alias("issue"), (F.col("exported_at") < cutoff).alias("early"),
        F.struct(F.lower(ledger_resource_key()).alias("resource_id"), "service_name", "currency",
                 parse_any_usage_date("usage_date").alias("usage_date")).alias("group"), F.col("billed_cost").alias("cost"))
    issue = F.struct("group", "cost")
    bills = lines.groupBy("line_id").agg(
        F.max_by(issue, "issue").alias("new"), F.max_by(issue, F.when(F.col("early"), F.col("issue"))).alias("old"))
    stayed = F.col("old").isNotNull() & F.col("old.group").eqNullSafe(F.col("new.group"))
    nothing = F.lit(None).cast("double")

    def part(of: str, old: Column, new: Column, changed: Column) -> Column:
        return F.struct(F.col(f"{of}.group").alias("group"), old.alias("old"), new.alias("new"), changed.alias("changed"))

    parts = F.when(stayed, F.array(part("new", F.col("old.cost"), F.col("new.cost"),
                                        ~F.col("old.cost").eqNullSafe(F.col("new.cost"))))).otherwise(
        F.array(part("new", nothing, F.col("new.cost"), F.lit(True)), part("old", F.col("old.cost"), nothing, F.lit(True))))
    return (bills.select(F.inline(parts)).where(F.col("group.usage_date") < F.to_date(cutoff))
            .select("group.*", "old", "new", "changed").groupBy(*group)
            .agg(F.sum(F.coalesce("old", F.lit(0.0))).alias("old_cost"), F.sum(F.coalesce("new", F.lit(0.0))).alias("new_cost"),
                 F.bool_or("changed").alias("changed"))
            .where("changed").select(*group, "old_cost", "new_cost", (F.col("new_cost") - F.col("old_cost")).alias("change")))


def owner_chargeback(bill: DataFrame, owners: DataFrame) -> DataFrame:
    """The ``bill`` (each line once) per month, currency and owner. Lines that nobody owns are spread
    over the owners in proportion to what each spends, or stay with 'unknown' where nobody spends.

    Lines are summed per resource before owners are joined, so a resource with a large share
    of the bill is a few rows by then.
    """
    month = F.trunc(parse_any_usage_date("usage_date"), "month")
    spent = (bill.groupBy(F.lower("resource_id").alias("rid"), month.alias("month"), "currency")
             .agg(F.sum(F.coalesce("billed_cost", F.lit(0.0))).alias("cost")))
    owned = F.when(F.col("owner").isin("", "unknown"), None).otherwise(F.col("owner"))
    direct = spent.join(owners, "rid", "left").groupBy("month", "currency", owned.alias("owner")).agg(F.sum("cost").alias("cost"))
    payer = F.col("owner").isNotNull() & (F.col("cost") > 0)
    totals = direct.groupBy(F.col("month").alias("of_month"), F.col("currency").alias("of_currency")).agg(
        F.sum(F.when(payer, F.col("cost"))).alias("paid"), F.sum(F.when(F.col("owner").isNull(), F.col("cost"))).alias("shared"))
    each = direct.join(totals, F.col("month").eqNullSafe(F.col("of_month")) & F.col("currency").eqNullSafe(F.col("of_currency")))
    part = (F.when(F.col("owner").isNull(), F.col("shared"))
            .when(payer, F.coalesce("shared", F.lit(0.0)) * F.col("cost") / F.col("paid")).otherwise(0.0))
    return (each.where(F.col("owner").isNotNull() | F.col("paid").isNull())
            .select("month", "currency", F.coalesce("owner", F.lit("unknown")).alias("owner"),
                    F.when(F.col("owner").isNull(), 0.0).otherwise(F.col("cost")).alias("direct_cost"), part.alias("shared_cost"))
            .withColumn("total_cost", F.col("direct_cost") + F.col("shared_cost")))


def cost_by_day(ledger: DataFrame) -> DataFrame:
    """Billed cost per provider and usage day (rows with unreadable dates left out)."""
    days = with_usage_day(ledger).filter(F.col("usage_day").isNotNull())
    return (days.groupBy("provider", F.col("usage_day").alias("usage_date"))
            .agg(F.sum("billed_cost").alias("billed_cost"), F.count(F.lit(1)).alias("lines")))


def usage_date_rejects(ledger: DataFrame) -> DataFrame:
    """Count of ledger rows whose usage date is missing or in an unsupported layout."""
    return (with_usage_day(ledger)
            .agg(F.count(F.when(F.col("usage_day").isNull(), 1)).alias("rejected_rows"),
                 F.count(F.lit(1)).alias("rows")))


def cost_anomalies(daily: DataFrame, *, baseline_rows: int = 7, factor: float = 3.0) -> DataFrame:
    """Days whose cost exceeds ``factor`` x the mean of the preceding ``baseline_rows`` rows.

    The baseline is counted in rows of the series, not calendar days, so gaps
    stretch it. Both aggregates share one sort of the series.
    """
    series = Window.partitionBy("provider", "resource_id", "service_name").orderBy("usage_date") \
        .rowsBetween(-baseline_rows, -1)
    scored = (daily
              .withColumn("trailing_avg", F.avg("daily_cost").over(series))
              .withColumn("baseline_days", F.count("daily_cost").over(series)))
    flagged = scored.filter((F.col("baseline_days") >= baseline_rows)
                            & (F.col("trailing_avg") > 0)
                            & (F.col("daily_cost") > F.lit(factor) * F.col("trailing_avg")))
    return flagged.select(
        "provider", "resource_id", "service_name", "usage_date",
        money_round("daily_cost", 2).alias("billed_cost"),
        money_round("trailing_avg", 2).alias("trailing_avg_7d"),
        money_round(F.col("daily_cost") / F.col("trailing_avg"), 1).alias("spike_multiplier"),
    )


def unallocated_costs(ledger: DataFrame, as_of: Column, threshold: float = 10.0) -> DataFrame:
    """Every ledger line above ``threshold`` as an unallocated-cost row with an id of its own,
    which stays the same when the check runs again.

    The check tests cost only; it makes no allocation test.
    """
    return (with_row_id(ledger.filter(F.col("billed_cost") > F.lit(threshold)), "_line", "unallocated")
            .select("provider",
                    F.lit("unknown_account").alias("billing_account_id"),
                    F.concat(F.lit("res-"), F.col("_line")).alias("resource_id"),
                    "service_name", "billed_cost",
                    as_of.cast("date").alias("usage_date")))


def zero_utilization(ledger: DataFrame) -> DataFrame:
    """Positive virtual-machine ledger lines, listed as zero-utilization rows (no metric test)."""
    return (ledger.filter((F.col("service_name") == "Virtual Machines") & (F.col("billed_cost") > 0))
            .select("provider", "resource_id", "service_name", "billed_cost",
                    F.lit("zero utilization").alias("evidence_reason")))
