"""Retention offers for new users whose activity drops, silence included.

A micro-batch adds its actions to those of the users who are still in their
first weeks, one row per event id.  A week closes once none of its events can
still arrive, so a user who sends nothing at all is judged as well.  Weeks are
counted and judged for all users together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("onboarding_complete", "feature_used", "invite_sent")
WEEKS, WEEK_US = 4, 7 * 86_400 * 1_000_000
# an event that arrives later than this does not count
LATENESS_DAYS = 3
# rows may arrive out of order by the difference to LATENESS_DAYS
CLOSING_US = 73 * 3_600 * 1_000_000
STORED = "event_id long, user_id long, registered long, week int, arrived long"
OFFERS = "user_id long, triggered_at timestamp_ntz, week_number int, actions long, prev_actions long"


def first_weeks(events: DataFrame, users: DataFrame) -> DataFrame:
    """Counted actions of users' first weeks: event_id, user_id, registered (microseconds), week (from 0), arrived (microseconds)."""
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp"))
    timely = F.col("ingested_at") <= F.col("created_at") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")
    actions = (events.filter(F.col("event_type").isin(*ACTIONS) & timely)
               .select("event_id", "user_id", "created_at", micros("ingested_at").alias("arrived")))
    known = users.select("user_id", micros("registered_at").alias("registered"))
    since = micros("created_at") - F.col("registered")
    return (actions.join(known, "user_id").filter((since >= 0) & (since < WEEKS * WEEK_US))
            .select("event_id", "user_id", "registered", F.floor(since / WEEK_US).cast("int").alias("week"), "arrived"))


def add_actions(stored: DataFrame, new: DataFrame, closed: int) -> DataFrame:
    """Stored actions of users with weeks that were open at ``closed``, and the new ones of open weeks; repeats of an event count once."""
    def ends(week: F.Column | int) -> F.Column:
        return F.col("registered") + (week + F.lit(1)) * F.lit(WEEK_US)

    both = stored.filter(ends(WEEKS - 1) > closed).unionByName(new.filter(ends(F.col("week")) > closed))
    # copies of an event share its user and time; the last arrival tells how far the stream has come
    return both.groupBy("event_id").agg(*[F.first(c).alias(c) for c in ("user_id", "registered", "week")], F.max("arrived").alias("arrived"))


def offers(actions: DataFrame, least: int, until: dt.datetime, before: int, closed: int) -> DataFrame:
    """One row for each user whose weekly actions fell below ``least`` in a week that ended after ``before`` and up to ``closed``.

    Only the first such week of a user counts.  Weeks that end after ``until`` are ignored.
    """
    last_end = min(closed, int(until.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    weeks = actions.groupBy("user_id", "registered").agg(*[F.count_if(F.col("week") == week).alias(f"week_{week}") for week in range(WEEKS)])
    falls = []
    for week in range(1, WEEKS):
        end, now, earlier = F.col("registered") + F.lit((week + 1) * WEEK_US), F.col(f"week_{week}"), F.col(f"week_{week - 1}")
        fall = F.struct(end.alias("end"), F.lit(week).alias("week_number"), now.alias("actions"), earlier.alias("prev_actions"))
        falls.append(F.when((end <= last_end) & (now < least) & (earlier >= least), fall))
    found = weeks.select("user_id", F.coalesce(*falls).alias("fall")).filter(F.col("fall.end") > before)
    return found.select("user_id", F.timestamp_micros("fall.end").cast("timestamp_ntz").alias("triggered_at"), "fall.week_number",
                        "fall.actions", "fall.prev_actions")


def _closed(actions: DataFrame) -> int:
    """Weeks that ended up to this time get no more actions."""
    last = actions.agg(F.max("arrived")).first()[0]
    return 0 if last is None else last - CLOSING_US


def retention_offers(spark: SparkSession, events: DataFrame, users: DataFrame, out_dir: str, least: int, until: dt.datetime) -> DataFrame:
    """Read what has arrived of the event stream, and add the offers it triggers to ``offers/``; returns all offers so far.

    A later call with the same folder resumes from the progress saved there.
    Each micro-batch has its own folders, made from those of the one before, so
    a batch that is repeated after a stop replaces its offers by the same ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(STORED).parquet(f"{out_dir}/actions/{batch_id - 1}") if batch_id else spark.createDataFrame([], STORED)
        before = _closed(stored)
        path = f"{out_dir}/actions/{batch_id}"
        add_actions(stored, first_weeks(batch, users), before).write.mode("overwrite").parquet(path)
        actions = spark.read.schema(STORED).parquet(path)
        found = offers(actions, least, until, before, max(before, _closed(actions)))
        found.write.mode("overwrite").parquet(f"{out_dir}/offers/batch={batch_id}")

    stream = events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(OFFERS).parquet(f"{out_dir}/offers").drop("batch")
