"""Data-quality audits for inconsistencies that loads and lookups would otherwise hide."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchtally.functions.columns import (
    all_matching_labels,
    first_matching_label,
    with_computed,
)
from switchtally.functions.file_names import file_code, parse_file_time
from switchtally.functions.numbers import total_bytes
from switchtally.functions.times import MINUTE, seconds_between
from switchtally.operators.reports import validate_timestamps, with_typed_values
from switchtally.operators.sessions import to_partial_aggregates, merge_partials
from switchtally.runtime import broadcast_if_small
from switchtally.schemas import REPORT_KEY, SESSION_COLUMNS, SESSION_KEY, TOTALS


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _flag_issues(df: DataFrame, key: str, conditions: dict[str, Column]) -> DataFrame:
    issue = F.explode(all_matching_labels(conditions)).alias("issue")
    return df.select(issue, F.col(key).cast("string").alias("key_value"))


def find_dimension_issues(
    subscribers: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    companies: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Find duplicate keys, broken references and conflicts in the raw exports, one row per key and issue.

    All rows that reference a client are unioned and counted in a single aggregation, which covers
    every client-level check without joining on the client key.
    """

    def select_client_refs(
        df: DataFrame, key: str, role: str, *columns: str | Column
    ) -> DataFrame:
        return df.select(
            F.lower(key).alias("client"), F.lit(role).alias("role"), *columns
        )

    plan_counts = plans.groupBy(F.col("id").alias("id_plan")).agg(
        F.count("*").alias("plan_rows")
    )
    detail_plan = F.col("id_plan").alias("detail_plan")
    roles = ("lines", "accounts", "persons", "companies")
    is_missing_plan = (F.col("role") == "accounts") & F.col("plan_rows").isNull()
    client_stats = (
        _union_by_name(
            select_client_refs(subscribers, "id_client", "lines"),
            select_client_refs(accounts, "id", "accounts", "id_plan").join(
                plan_counts, "id_plan", "left"
            ),
            select_client_refs(persons, "id", "persons", detail_plan),
            select_client_refs(companies, "id", "companies", detail_plan),
        )
        .groupBy("client")
        .agg(
            *(F.count_if(F.col("role") == role).alias(role) for role in roles),
            F.bool_or(is_missing_plan).alias("planless"),
            # Two sets of plan ids contain a mismatched pair unless all their minima and maxima are equal.
            (
                (F.min("id_plan") != F.max("detail_plan"))
                | (F.max("id_plan") != F.min("detail_plan"))
            ).alias("plans_differ"),
        )
    )
    is_account, is_person, is_company = (F.col(role) > 0 for role in roles[1:])
    client_issues = {
        "repeated_account": F.col("accounts") > 1,
        "repeated_person": F.col("persons") > 1,
        "repeated_company": F.col("companies") > 1,
        "account_without_subscriber": is_account & (F.col("lines") == 0),
        "account_without_plan": F.col("planless"),
        "account_without_details": is_account & ~is_person & ~is_company,
        "person_and_company": is_person & is_company,
        "plan_mismatch": F.col("plans_differ"),
    }

    # Deriving the join key from an aggregate lets Spark split skewed partitions for clients with many lines.
    account_keys = accounts.groupBy(F.lower("id")).agg(
        F.max(F.lower("id")).alias("owner")
    )
    subscriber_stats = (
        subscribers.join(account_keys, F.lower("id_client") == F.col("owner"), "left")
        .groupBy("id_on_psx")
        .agg(F.count("*").alias("rows"), F.count("owner").alias("owned"))
    )
    subscriber_issues = {
        "repeated_subscriber": F.col("rows") > 1,
        "subscriber_without_account": F.col("owned") < F.col("rows"),
    }
    return _union_by_name(
        _flag_issues(client_stats, "client", client_issues),
        _flag_issues(subscriber_stats, "id_on_psx", subscriber_issues),
        _flag_issues(plan_counts, "id_plan", {"repeated_plan": F.col("plan_rows") > 1}),
    )


def diff_account_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the clients added, removed or changed between two raw account exports."""
    compared_columns = ("contract", "documents", "email", "id_plan")

    def pack_snapshot(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(
            F.lower("id").alias("id_client"), F.struct(*compared_columns).alias(name)
        )

    before, after = F.col("old"), F.col("new")
    change_kinds = {
        "added": before.isNull(),
        "removed": after.isNull(),
        "changed": before != after,
    }
    changed_columns = all_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in compared_columns}
    )
    changed_columns_csv = F.when(
        before != after, F.array_join(changed_columns, ",")
    ).otherwise("")
    return (
        _union_by_name(pack_snapshot(old, "old"), pack_snapshot(new, "new"))
        .groupBy("id_client")
        .agg(F.max(before).alias("old"), F.max(after).alias("new"))
        .select(
            "id_client",
            first_matching_label(change_kinds).alias("change_kind"),
            changed_columns_csv.alias("changed_columns"),
            before["id_plan"].alias("old_id_plan"),
            after["id_plan"].alias("new_id_plan"),
        )
        .dropna(subset="change_kind")
    )


def find_inconsistent_sessions(
    reports: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Return sessions whose reports conflict with each other or with the session's timestamps."""
    sessions = merge_partials(
        to_partial_aggregates(reports),
        start_varies="min(start_session) != max(start_session)",
        end_varies="min(end_session) != max(end_session)",
        first_end_seq="min(end_seq)",
        last_open_seq="max(if(end_session IS NULL, seq, NULL))",
        least_value="min(least(duration, up_tx, down_tx))",
    )
    elapsed = seconds_between("start_session", "end_session")
    flags = {
        "start_varies": F.col("start_varies"),
        "end_varies": F.col("end_varies"),
        "open_after_close": F.col("last_open_seq") > F.col("first_end_seq"),
        "ends_before_start": elapsed < 0,
        "duration_mismatch": F.abs(F.col("duration") - elapsed) > tolerance_seconds,
        "negative_value": F.col("least_value") < 0,
    }
    return sessions.select(
        *SESSION_KEY,
        "reports",
        *(F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()),
    ).filter(reduce(or_, map(F.col, flags)))


def classify_session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each session as 'inserted', 'updated', 'unchanged' or 'removed' between two snapshots."""
    values = F.struct(*SESSION_COLUMNS[len(SESSION_KEY) :])
    previous = before.select(*SESSION_KEY, values.alias("earlier"))
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("start_session").isNull(), "removed")
        .when(F.col("earlier") == values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, list(SESSION_KEY), "full")
    return joined.select(*SESSION_COLUMNS, outcome.alias("outcome"))


def reconcile_session_totals(partials: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare each session's ``stored`` totals with those ``derived`` from its reports, adding a ``verdict``.

    Totals are updated incrementally and retained longer than reports, so errors would persist indefinitely.
    'differs' and 'uncounted' indicate such errors. A session whose totals include more reports than are
    still retained is 'partly_expired' or 'expired', and can no longer be verified.
    """

    def aggregate_totals(df: DataFrame, name: str) -> DataFrame:
        totals = F.struct("reports", *SESSION_COLUMNS[len(SESSION_KEY) :])
        return merge_partials(df).select(*SESSION_KEY, totals.alias(name))

    stored = F.col("stored")
    derived = F.col("derived")
    verdicts = {
        "expired": derived.isNull(),
        "uncounted": stored.isNull() | (stored["reports"] < derived["reports"]),
        "partly_expired": stored["reports"] > derived["reports"],
        "differs": stored != derived,
        "agrees": stored == derived,
    }
    joined = aggregate_totals(partials, "stored").join(
        aggregate_totals(to_partial_aggregates(reports), "derived"),
        list(SESSION_KEY),
        "full",
    )
    return joined.withColumn("verdict", first_matching_label(verdicts))


def with_routing_check(reports: DataFrame, switches: DataFrame) -> DataFrame:
    """Add each row's ``claimed_code`` and ``file_code``, and a ``reason`` if they do not match."""
    switches_by_id = switches.select(
        F.col("id").alias("id_psx"),
        F.col("psx").alias("claimed_code"),
        F.col("transmit_units").alias("claimed_units"),
    )
    units_by_code = switches.groupBy(F.col("psx").alias("file_code")).agg(
        F.collect_set("transmit_units").alias("file_units")
    )
    codes_differ = F.col("claimed_code") != F.col("file_code")
    routing_issues = {
        "unknown_switch": F.col("claimed_code").isNull(),
        "unknown_file": F.col("file_units").isNull(),
        "wrong_unit": codes_differ
        & ~F.array_contains("file_units", F.col("claimed_units")),
        "wrong_switch": codes_differ,
    }
    parsed_code = F.when(
        parse_file_time("source_file").isNotNull(), file_code("source_file")
    )
    n_switches = switches.count()
    return (
        with_computed(reports, file_code=parsed_code)
        .join(broadcast_if_small(switches_by_id, n_switches), "id_psx", "left")
        .join(broadcast_if_small(units_by_code, n_switches), "file_code", "left")
        .withColumn("reason", first_matching_label(routing_issues))
    )


def misrouted_reports(staged: DataFrame, switches: DataFrame) -> DataFrame:
    """Return staged rows whose switch id does not match their source file, with the reason."""
    misrouted = with_routing_check(staged, switches).dropna(subset="reason")
    return misrouted.select(
        "seq", "id_psx", "source_file", "claimed_code", "file_code", "reason"
    )


def reconcile_layers(staged: DataFrame) -> DataFrame:
    """Reconcile staged rows per switch and file, counting each as rejected, duplicate or loaded."""
    validated = with_typed_values(validate_timestamps(staged))
    # Null the start time of rejected rows so they are grouped separately from valid reports.
    valid_start = F.when(F.col("reason").isNull(), F.col("start_session"))
    row_count = F.col("copies")
    is_valid = F.col("start_session").isNotNull()
    values_differ = reduce(
        or_,
        (F.min(name) != F.max(name) for name in ("end_session", *TOTALS)),
        ~F.count("end_session").isin(0, F.count("*")),
    )

    def sum_valid(value: Column) -> Column:
        return F.sum(F.when(is_valid, value).otherwise(0))

    return (
        validated.withColumn("start_session", valid_start)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("copies"),
            values_differ.alias("corrected"),
            F.sum(total_bytes()).alias("delivered"),
            F.max_by(total_bytes(), "seq").alias("kept"),
        )
        .groupBy("id_psx", "source_file")
        .agg(
            F.sum(row_count).alias("stg_rows"),
            (F.sum(row_count) - sum_valid(row_count)).alias("rejected_rows"),
            sum_valid(row_count - 1).alias("extra_copies"),
            F.count_if(is_valid).alias("ods_rows"),
            F.count_if(is_valid & F.col("corrected")).alias("corrected_reports"),
            sum_valid(F.col("delivered")).alias("delivered_bytes"),
            sum_valid(F.col("kept")).alias("ods_bytes"),
        )
    )
