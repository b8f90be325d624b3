"""Cleaning of the support-case sheets, step by step, in a fixed order.

The order matters: dates are parsed before duplicate detection, ticket
statuses are normalised after de-duplication, and churn rows are limited to
known clients before one row per client is kept (so a bad first row hides a
later good one).  Every step is a relational operation keyed by ticket or
client id (anti/semi joins, keyed aggregates); nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_mixed_date
from tidemark.functions.text import map_category, strip_ws, title_case_runs
from tidemark.operators.ordering import exact_quantiles

# Normalised client segments: stripped, lower-cased spelling -> label.
SEGMENT_MAP = {"smb": "SMB", "enterprise": "Enterprise"}
UNKNOWN_SEGMENT = "Unknown"
# Observation window of the churn log, both ends inclusive.
WINDOW_START = dt.datetime(2023, 1, 1)
WINDOW_END = dt.datetime(2023, 12, 31)
TICKET_FIELDS = ("created_at", "status", "resolution_time_hours", "is_first_contact")


def exclude_keys(df: DataFrame, blocklist: DataFrame, key: str = "client_id") -> DataFrame:
    """Drop rows whose key appears in the blocklist (treated as a set)."""
    return df.join(blocklist.select(key).distinct(), key, "left_anti")


def normalize_category(df: DataFrame, col: str, mapping=SEGMENT_MAP, default: str = UNKNOWN_SEGMENT,
                       out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, map_category(col, mapping, default))


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill NULLs with the median of the same group, then with the median of the filled column."""
    med = exact_quantiles(df, col, [0.5], by=[by], names=["_grp_med"]).drop("n").withColumnRenamed(by, "_grp")
    filled = (df.join(med, df[by].eqNullSafe(med["_grp"]), "left").drop("_grp")
              .withColumn(col, F.coalesce(F.col(col), F.col("_grp_med"))).drop("_grp_med"))
    overall = exact_quantiles(filled, col, [0.5], names=["_all_med"]).drop("n")
    # one aggregate row
    filled = filled.withColumn("_k", F.lit(1)).join(F.broadcast(overall.withColumn("_k", F.lit(1))), "_k", "left")
    return filled.withColumn(col, F.coalesce(F.col(col), F.col("_all_med"))).drop("_k", "_all_med")


def known_clients(subscribers: DataFrame, error_log: DataFrame) -> DataFrame:
    """Clients with normalised segment and contract start; missing revenue stays NULL."""
    return exclude_keys(subscribers, error_log).select(
        "client_id", map_category("segment", SEGMENT_MAP, UNKNOWN_SEGMENT).alias("segment"),
        parse_mixed_date("contract_start_date").alias("contract_start"), F.col("monthly_revenue").cast("double"))


@dataclass
class TicketStages:
    excluded: DataFrame
    no_repeats: DataFrame
    deduped: DataFrame
    cleaned: DataFrame


def drop_exact_repeats(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Rows equal in every column except ``order_col`` keep only the first."""
    rest = [c for c in df.columns if c != order_col]
    return df.groupBy(*rest).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def dedupe_most_complete(df: DataFrame, key: str, fields=TICKET_FIELDS, order_col: str = "row_id") -> DataFrame:
    """Per key keep the row with the fewest NULLs among ``fields``, ties to the lowest order_col."""
    nulls = sum((F.col(f).isNull().cast("int") for f in fields), F.lit(0))
    others = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*others), F.struct(nulls, F.col(order_col)))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in others]).select(
        *df.columns)


def fill_group_median(df: DataFrame, col: str, by: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` with NULLs filled by the median of the same group (no global fallback)."""
    med = (exact_quantiles(df.filter(F.col(by).isNotNull()), col, [0.5], by=[by], names=["_med"]).drop("n")
           .withColumnRenamed(by, "_grp"))
    d = df.join(med, df[by] == med["_grp"], "left").drop("_grp")
    return d.withColumn(out, F.coalesce(F.col(col), F.col("_med"))).drop("_med")


def ticket_stages(tickets: DataFrame, error_log: DataFrame) -> TicketStages:
    """Tickets after each step; negative resolution times end as NULL."""
    excluded = exclude_keys(tickets, error_log)
    no_repeats = drop_exact_repeats(excluded.withColumn("created_at", parse_mixed_date("created_at")))
    deduped = dedupe_most_complete(no_repeats, "ticket_id")
    hours = F.col("resolution_time_hours")
    cleaned = deduped.select(
        "row_id", "ticket_id", "client_id", "created_at",
        F.when(F.col("status").isNotNull(), title_case_runs(strip_ws("status"))).alias("status"),
        F.when(hours >= 0, hours).alias("resolution_time_hours"), "is_first_contact")
    return TicketStages(excluded, no_repeats, deduped, cleaned)


def drop_orphans(child: DataFrame, parent: DataFrame, key: str = "client_id") -> DataFrame:
    return child.join(parent.select(key).distinct(), key, "left_semi")


def dedupe_keep_first(df: DataFrame, key: str, order_col: str = "row_id") -> DataFrame:
    """Per key keep the row that comes first in file order."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_b"))
            .select(key, *[F.col(f"_b.{c}").alias(c) for c in others]).select(*df.columns))


def drop_impossible_dates(churn: DataFrame, clients: DataFrame) -> DataFrame:
    """Drop churn dated before the client's contract start; NULL on either side is kept."""
    j = churn.join(clients.select("client_id", "contract_start"), "client_id", "left")
    return j.filter(~F.coalesce(F.col("churn_date") < F.col("contract_start"), F.lit(False))).select(*churn.columns)


def observation_window(df: DataFrame, col: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


@dataclass
class ChurnStages:
    excluded: DataFrame
    known: DataFrame
    first: DataFrame
    possible: DataFrame
    cleaned: DataFrame


def churn_stages(churn_log: DataFrame, clean_clients: DataFrame, error_log: DataFrame) -> ChurnStages:
    excluded = exclude_keys(churn_log, error_log)
    parsed = excluded.withColumn("churn_date", parse_mixed_date("churn_date"))
    known = drop_orphans(parsed, clean_clients)
    first = dedupe_keep_first(known, "client_id")
    possible = drop_impossible_dates(first, clean_clients)
    cleaned = observation_window(possible, "churn_date").select("row_id", "client_id", "churn_date", "reason_code")
    return ChurnStages(excluded, known, first, possible, cleaned)


class SupportSheets:
    """The support-case sheets, each cleaned when first asked for.

    Medians take Spark jobs of their own.  Only ``subscribers`` and ``filled_tickets``
    need them; reports that use neither revenue nor filled times should
    take ``clients`` and ``tickets``.
    """

    def __init__(self, subscribers: DataFrame, tickets: DataFrame, churn_log: DataFrame, error_log: DataFrame):
        self.raw_subscribers, self.raw_tickets, self.raw_churn, self.error_log = subscribers, tickets, churn_log, error_log

    @cached_property
    def clients(self) -> DataFrame:
        return known_clients(self.raw_subscribers, self.error_log)

    @cached_property
    def subscribers(self) -> DataFrame:
        """Clients with missing revenue filled by the median of their segment."""
        return impute_group_median(self.clients, "monthly_revenue", "segment")

    @cached_property
    def ticket_stages(self) -> TicketStages:
        return ticket_stages(self.raw_tickets, self.error_log)

    @property
    def tickets(self) -> DataFrame:
        return self.ticket_stages.cleaned

    @cached_property
    def filled_tickets(self) -> DataFrame:
        """Tickets with resolution_time_filled: missing times are the median of their status."""
        filled = fill_group_median(self.tickets, "resolution_time_hours", "status", "resolution_time_filled")
        return filled.select("row_id", "ticket_id", "client_id", "created_at", "status", "resolution_time_hours",
                             "resolution_time_filled", "is_first_contact")

    @cached_property
    def churn_stages(self) -> ChurnStages:
        return churn_stages(self.raw_churn, self.clients, self.error_log)

    @property
    def churn(self) -> DataFrame:
        return self.churn_stages.cleaned

    def ledger(self) -> DataFrame:
        """Rows removed by each step."""
        return cleaning_ledger(self.raw_subscribers, self.raw_tickets, self.raw_churn, self.clients, self.ticket_stages, self.churn_stages)


def _count(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(label))


def cleaning_ledger(raw_subscribers: DataFrame, raw_tickets: DataFrame, raw_churn: DataFrame,
                    subscribers_excluded: DataFrame, tickets: TicketStages, churn: ChurnStages) -> DataFrame:
    """Rows before, removed and after for each cleaning step and table.

    Each step is counted from the previous step's output.  The counts are
    small aggregates unioned into one table.
    """
    counts = [
        _count(raw_subscribers, "s0"), _count(subscribers_excluded, "s1"),
        _count(raw_tickets, "t0"), _count(tickets.excluded, "t1"), _count(tickets.no_repeats, "t2"),
        _count(tickets.deduped, "t3"),
        _count(raw_churn, "c0"), _count(churn.excluded, "c1"), _count(churn.known, "c4"),
        _count(churn.first, "c5"), _count(churn.possible, "c6"), _count(churn.cleaned, "c7"),
    ]
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    steps = [
        (1, "exclude_error_log", "subscribers", "s0", "s1"),
        (1, "exclude_error_log", "support_tickets", "t0", "t1"),
        (1, "exclude_error_log", "churn_log", "c0", "c1"),
        (2, "drop_exact_repeats", "support_tickets", "t1", "t2"),
        (3, "dedupe_ticket_id", "support_tickets", "t2", "t3"),
        (4, "drop_orphans", "churn_log", "c1", "c4"),
        (5, "dedupe_client", "churn_log", "c4", "c5"),
        (6, "drop_impossible_dates", "churn_log", "c5", "c6"),
        (7, "observation_window", "churn_log", "c6", "c7"),
    ]
    spec = F.array(*[F.struct(F.lit(o).alias("step_order"), F.lit(s).alias("step"), F.lit(t).alias("table_name"),
                              F.lit(b).alias("b"), F.lit(a).alias("a")) for o, s, t, b, a in steps])
    wide = allc.groupBy().pivot("stage", [c for c in ["s0", "s1", "t0", "t1", "t2", "t3", "c0", "c1", "c4", "c5",
                                                     "c6", "c7"]]).agg(F.first("n"))
    rows = wide.select(F.inline(spec), F.create_map(*sum(([F.lit(k), F.col(k)] for k in wide.columns), [])).alias("m"))
    return rows.select(
        F.col("step_order").cast("int"), "step", "table_name",
        F.col("m")[F.col("b")].cast("long").alias("rows_before"),
        (F.col("m")[F.col("b")] - F.col("m")[F.col("a")]).cast("long").alias("removed"),
        F.col("m")[F.col("a")].cast("long").alias("rows_after"))
