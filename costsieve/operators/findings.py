"""The findings algebra: check rows to findings, merge into a store, roll-ups,
digest, report rows, remediation plans and infrastructure-code addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costsieve.operators.ranking import with_position
from costsieve.operators.row_ids import with_row_id
from costsieve.schemas import FINDING

FINDING_COLUMNS = FINDING.fieldNames()


def to_findings(rows: DataFrame, policy_name: str, severity: str, detected_at: Column,
                action: str | None = None, impact: str = "billed_cost", missing: str | None = None) -> DataFrame:
    """One stored finding per check row.

    ``provider`` defaults to 'unknown' when the rows have no such column; a null
    provider fails the run. ``evidence`` is the JSON object of all row columns,
    nulls included; ``estimated_impact`` is the ``impact`` column (0.0 when absent).
    ``resource_id`` and ``service_name`` are ``missing`` where the rows have no such column.
    Ids repeat when the same rows are turned into findings again.
    """
    cols = rows.columns
    provider = F.col("provider") if "provider" in cols else F.lit("unknown")
    provider = F.when(provider.isNull(),
                      F.raise_error(F.lit(f"check {policy_name} produced a row without provider"))
                      ).otherwise(provider)
    evidence = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return with_row_id(rows, "_finding_id", policy_name).select(
        F.col("_finding_id").alias("finding_id"),
        F.lit(policy_name).alias("policy_name"),
        provider.cast("string").alias("provider"),
        (F.col("resource_id") if "resource_id" in cols else F.lit(missing)).cast("string").alias("resource_id"),
        (F.col("service_name") if "service_name" in cols else F.lit(missing)).cast("string").alias("service_name"),
        F.lit(severity).alias("severity"),
        F.lit("open").alias("status"),
        detected_at.cast("timestamp").alias("detected_at"),
        evidence.alias("evidence"),
        (F.col(impact) if impact in cols else F.lit(0.0)).cast("double").alias("estimated_impact"),
        F.lit(action or f"Review findings for {policy_name}").alias("recommended_action"),
    )


MERGE_KEY = ("resource_id", "policy_name")


def merge_findings(existing: DataFrame, incoming: DataFrame, keys=MERGE_KEY) -> DataFrame:
    """One finding per key: an incoming one where there is any, else an existing one; of several the
    latest ``detected_at``, then the largest ``finding_id``.

    Keys compare null-safe (null equals null, '' is its own value, case matters). Merging the same
    batch twice gives the same store as merging it once. The grouped ``max_by`` combines on the map
    side, so one key may hold a third of a batch.
    """
    both = existing.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    payload = F.struct(*(F.col(c) for c in existing.columns))
    return (both.groupBy(*keys).agg(F.max_by(payload, F.struct("_new", "detected_at", "finding_id")).alias("_w"))
            .select("_w.*"))


def _impact() -> Column:
    return F.coalesce(F.col("estimated_impact"), F.lit(0.0))


def findings_totals(findings: DataFrame) -> DataFrame:
    """Count of findings and their summed impact (null impact as 0)."""
    return findings.agg(F.count(F.lit(1)).alias("findings"),
                        F.coalesce(F.sum(_impact()), F.lit(0.0)).alias("total_impact"))


def findings_summary(findings: DataFrame, min_findings: int = 1) -> DataFrame:
    """Per resource: number of findings, sorted policy names (repeats kept), combined
    impact, position by impact, and the grand total of the listed resources.

    Findings are first counted per (resource, policy) on the map side, so the
    shuffle and the aggregation buffers carry at most one entry per policy of a
    resource, however many findings one resource holds.
    """
    valid = findings.filter(F.col("resource_id").isNotNull() & (F.col("resource_id") != ""))
    per_policy = (valid.groupBy("resource_id", "policy_name")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(_impact()).alias("impact")))
    per = (per_policy.groupBy("resource_id")
           .agg(F.sum("n").alias("findings"),
                F.array_sort(F.collect_list(F.struct("policy_name", "n"))).alias("_policies"),
                F.sum("impact").alias("impact"))
           .filter(F.col("findings") >= min_findings)
           .withColumn("policies", F.flatten(F.transform(
               "_policies", lambda p: F.array_repeat(p["policy_name"], p["n"].cast("int"))))))
    ranked = with_position(per.select("resource_id", "findings", "policies", "impact"),
                           [F.col("impact").desc(), F.col("resource_id").asc()])
    total = ranked.agg(F.coalesce(F.sum("impact"), F.lit(0.0))).scalar()
    return ranked.select("resource_id", "findings", "policies", "impact", "rank", total.alias("total_impact"))


def findings_by_policy(findings: DataFrame) -> DataFrame:
    """Per policy: number of findings, resources affected and summed impact, with the
    severity spellings normalised to upper case."""
    return (findings.groupBy("policy_name")
            .agg(F.count(F.lit(1)).alias("findings"),
                 F.count_distinct(F.nullif(F.col("resource_id"), F.lit(""))).alias("resources"),
                 F.sum(_impact()).alias("impact"),
                 F.array_sort(F.collect_set(F.upper("severity"))).alias("severities")))


def findings_by_severity(findings: DataFrame, severity: str | None = None) -> DataFrame:
    """Findings of one severity, compared ignoring case; every finding without one."""
    if severity is None:
        return findings
    return findings.filter(F.lower(F.col("severity")) == severity.lower())


def _na(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("N/A")).alias(c)


def findings_report(findings: DataFrame) -> DataFrame:
    """Report rows: display defaults, position by impact (ties by id), grand total."""
    rows = findings.select("finding_id", _na("policy_name"), _na("provider"), _na("service_name"),
                           F.coalesce(F.upper("severity"), F.lit("UNKNOWN")).alias("severity"),
                           _impact().alias("impact"))
    ranked = with_position(rows, [F.col("impact").desc(), F.col("finding_id").asc()])
    total = ranked.agg(F.coalesce(F.sum("impact"), F.lit(0.0))).scalar()
    return ranked.select("finding_id", "policy_name", "provider", "service_name", "severity", "impact", "rank",
                         total.alias("total_impact"))


def money_text(c: Column) -> Column:
    """'$1,234.50' style amount."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def findings_digest(findings: DataFrame, first: int = 5) -> DataFrame:
    """One row: count, total at risk and the text lines of the first findings in
    (detected_at, finding_id) order."""
    line = F.concat(F.lit("- "), F.col("policy_name"), F.lit(" ("),
                    F.coalesce(F.col("service_name"), F.lit("unknown")), F.lit("): "),
                    F.upper(F.col("severity")), F.lit(" - "), money_text(_impact()))
    head = (findings.orderBy("detected_at", "finding_id").limit(first)
            .select(F.struct("detected_at", "finding_id", line.alias("line")).alias("e")))
    lines = head.agg(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["line"])).scalar()
    return findings_totals(findings).select("findings", "total_impact", lines.alias("lines"))


def digest_text(digest: DataFrame) -> DataFrame:
    """The digest as one message text (what a webhook would receive)."""
    return digest.select(F.concat_ws(
        "\n", F.concat(F.lit("Cost findings: "), F.col("findings").cast("string"), F.lit(" open, "),
                       money_text(F.col("total_impact")), F.lit(" at risk")),
        F.array_join(F.col("lines"), "\n")).alias("text"))


# Auto-remediation allow-list: policy -> (action, risk, command template, description).
REMEDIATION_RULES = (
    ("stopped_not_deallocated_vms", "deallocate", "low",
     ["az", "vm", "deallocate", "--ids", "{id}"], "Deallocate the stopped VM so compute is no longer billed"),
    ("unattached_disks", "delete", "medium",
     ["az", "disk", "delete", "--ids", "{id}", "--yes"], "Delete the unattached managed disk"),
    ("unassociated_public_ips", "delete", "medium",
     ["az", "network", "public-ip", "delete", "--ids", "{id}"], "Delete the unassociated public IP address"),
    ("old_snapshots", "delete", "medium",
     ["az", "snapshot", "delete", "--ids", "{id}", "--yes"], "Delete the old disk snapshot"),
)

NO_RULE = "not on the auto-remediation allow-list"
NO_ID = "finding has no resource_id to act on"


def remediation_rules(spark) -> DataFrame:
    return spark.createDataFrame(
        [(p, a, r, c, d) for p, a, r, c, d in REMEDIATION_RULES],
        "rule_policy string, rule_action string, rule_risk string, rule_command array<string>, "
        "rule_description string")


def remediation_plan(findings: DataFrame, rules: DataFrame, finding_id: str | None = None,
                     severity: str | None = None, match_hyphens: bool = False) -> DataFrame:
    """One plan entry per finding: the allowed action of its policy, or why none applies.

    The rule check comes before the id check. Policy names match exactly unless
    ``match_hyphens`` also lets 'unattached-disks' find the 'unattached_disks' rule.
    """
    if finding_id is not None:
        findings = findings.filter(F.col("finding_id") == finding_id)
    findings = findings_by_severity(findings, severity)
    key = F.regexp_replace("policy_name", "-", "_") if match_hyphens else F.col("policy_name")
    joined = findings.join(F.broadcast(rules), key == F.col("rule_policy"), "left")
    has_rule = F.col("rule_policy").isNotNull()
    has_id = F.col("resource_id").isNotNull() & (F.col("resource_id") != "")
    ok = has_rule & has_id
    command = F.transform("rule_command", lambda c: F.replace(c, F.lit("{id}"), F.col("resource_id")))
    return joined.select(
        "finding_id", "resource_id", "policy_name", ok.alias("supported"),
        F.when(~has_rule, F.lit(NO_RULE)).when(~has_id, F.lit(NO_ID)).alias("reason"),
        F.when(ok, F.col("rule_action")).alias("action"),
        F.when(ok, F.col("rule_risk")).alias("risk"),
        F.when(ok, F.col("rule_description")).alias("description"),
        F.when(ok, command).alias("command"))


def plan_counts(plan: DataFrame) -> DataFrame:
    return plan.groupBy("supported").agg(F.count(F.lit(1)).alias("entries"))


def state_ids(state: DataFrame) -> DataFrame:
    """Every instance in the state files with a cloud id: its arn when present, else its id."""
    inst = state.select("state_file", "address", F.explode("instances").alias("i"))
    cloud_id = F.coalesce(F.nullif(F.col("i.attributes.arn"), F.lit("")), F.nullif(F.col("i.attributes.id"), F.lit("")))
    return inst.select("state_file", "address", F.col("i.index_key").alias("index_key"), cloud_id.alias("cloud_id")) \
        .filter(F.col("cloud_id").isNotNull())


def state_addresses(state: DataFrame) -> DataFrame:
    """One (cloud_id, address) per cloud id from state files; when an id has several
    addresses the last in (state_file, address, index_key) wins."""
    return (state_ids(state).groupBy("cloud_id")
            .agg(F.max_by("address", F.struct("state_file", "address", "index_key")).alias("terraform_address")))


def address_map(findings: DataFrame, state: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Findings whose resource id equals a state cloud id (exact unless ``ignore_case``)."""
    addrs = state_addresses(state)
    if ignore_case:
        addrs = (addrs.groupBy(F.lower("cloud_id").alias("cloud_id"))
                 .agg(F.max("terraform_address").alias("terraform_address")))
        fkey = F.lower(F.col("resource_id"))
    else:
        fkey = F.col("resource_id")
    joined = findings.join(addrs, fkey == F.col("cloud_id"), "inner")
    return joined.select("finding_id", "resource_id", "policy_name", "terraform_address",
                         F.lit("exact_state_id").alias("mapping_confidence"))


def open_findings(findings: DataFrame) -> DataFrame:
    """Resources (``rid``, lower case) with an open finding, the policies they break and the money at
    risk. Only the latest finding of a resource and policy tells whether it is still open."""
    latest = (findings.where("resource_id <> ''")
              .groupBy(F.lower("resource_id").alias("rid"), F.replace("policy_name", F.lit("-"), F.lit("_")).alias("policy"))
              .agg(F.max_by(F.struct("status", "estimated_impact"), F.struct("detected_at", "finding_id")).alias("last")))
    return (latest.where("last.status = 'open'").groupBy("rid")
            .agg(F.array_sort(F.collect_list("policy")).alias("policies"),
                 F.sum(F.coalesce("last.estimated_impact", F.lit(0.0))).alias("impact")))


def waste_worklist(findings: DataFrame, owners: DataFrame, state: DataFrame, bill: DataFrame) -> DataFrame:
    """Every resource with an open finding once: what is wrong, whose it is, where it is declared
    and what it cost. ``owners`` has a row (``rid``, ``owner``) for each listed resource; ``bill`` has
    the lines to add up. Both the bill and the state are cut down to flagged resources first."""
    flagged = open_findings(findings)
    addresses = (state_ids(state).select(F.lower("cloud_id").alias("rid"), "address").join(flagged, "rid", "left_semi")
                 .groupBy("rid").agg(F.array_sort(F.collect_set("address")).alias("addresses")))
    billed = (bill.select(F.lower("resource_id").alias("rid"), "billed_cost").join(flagged, "rid", "left_semi")
              .groupBy("rid").agg(F.sum("billed_cost").alias("billed_cost")))
    listed = owners.withColumn("in_inventory", F.lit(True))
    return (flagged.join(listed, "rid", "left").join(addresses, "rid", "left").join(billed, "rid", "left")
            .select(F.col("rid").alias("resource_id"), "policies", "impact",
                    F.coalesce("in_inventory", F.lit(False)).alias("in_inventory"),
                    F.coalesce("owner", F.lit("unknown")).alias("owner"),
                    F.coalesce("addresses", F.array().cast("array<string>")).alias("addresses"),
                    F.coalesce("billed_cost", F.lit(0.0)).alias("billed_cost")))
