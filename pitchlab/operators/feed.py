"""Feed quality: repeated and corrected deliveries, the delivery manifest, the schedule.

The feed delivers each game as a CSV file; a file may be uploaded twice and about a third of
games get a later verified file that repeats every pitch with corrections. These jobs merge
the copies, report on them and reconcile the files against the manifest and the schedule.

Per-pitch choices use ``max`` over a struct whose leading fields are the ordering keys: it
aggregates map-side, so a pitch with very many copies never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.expr import count_if, ends_with
from pitchlab.functions.pitch import game_date, is_typed
from pitchlab.sources.tables import FEED_NAMES

VERIFIED_SUFFIX = "_verified.csv"
# Columns that describe a delivery rather than the pitch itself.
DELIVERY_COLUMNS = ("pitch_id", "source_file", "ingested_at")


def is_verified(source_file: str | Column = "source_file") -> Column:
    return ends_with(source_file, VERIFIED_SUFFIX)


def version_order() -> list[Column]:
    """Ordering of a pitch's copies: latest landing, then verified, then larger pitch id."""
    return [F.col("ingested_at"), is_verified().cast("int"), F.col("pitch_id")]


def latest_versions(feed: DataFrame, key: str = "PitchUID") -> DataFrame:
    """One current row per pitch: the copy that landed last, a verified copy on a tie,
    then the larger pitch id. Every column is returned unchanged.

    The choice is a maximum over a total order, so merging is associative, commutative and
    idempotent: the result is the same for any batching, order or repetition of input.

    The copies are brought together before any is chosen. Choosing sorts whole rows, and most pitches
    have one copy, so a first choice within each input file would sort all of it to drop little.
    """
    cols = [c for c in feed.columns if c != key]
    order = version_order()
    best = F.max(F.struct(*[o.alias(f"_o{n}") for n, o in enumerate(order)],
                          *[F.col(c) for c in cols])).alias("_best")
    return feed.repartition(key).groupBy(key).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) if c != key else F.col(key) for c in feed.columns]
    )


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Pitches delivered more than once, with copy counts and whether the copies differ.

    Copies differ when the smallest and largest of their pitch-describing columns (taken
    as one struct, where null equals null and NaN equals NaN) are not equal.
    """
    content = F.struct(*[F.col(c) for c in FEED_NAMES if c not in DELIVERY_COLUMNS
                         and c != "PitchUID"])
    per_pitch = feed.groupBy("PitchUID").agg(
        F.count(F.lit(1)).alias("copies"),
        count_if(is_verified()).alias("verified_copies"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    ).filter(F.col("copies") >= 2)
    deliveries = (
        feed.groupBy("PitchUID", "source_file", "ingested_at").agg(F.lit(1).alias("_x"))
        .groupBy("PitchUID").agg(F.count(F.lit(1)).alias("deliveries"))
    )
    out = per_pitch.join(deliveries, "PitchUID")
    return out.select(
        "PitchUID", "copies", "deliveries", "verified_copies",
        (~(F.col("_lo") == F.col("_hi"))).alias("differing"),
    )


def verified_correction_audit(feed: DataFrame) -> DataFrame:
    """Which columns the verified delivery of a pitch changed against the other copies.

    For each pitch with a verified copy and another copy, the latest of each kind is
    compared column by column; one row per changed column.
    """
    compared = [c for c in FEED_NAMES if c not in DELIVERY_COLUMNS and c != "PitchUID"]
    payload = [F.col(c) for c in compared]
    rank = [F.col("ingested_at").alias("_t"), F.col("pitch_id").alias("_id")]
    ver = is_verified()
    per_pitch = feed.groupBy("PitchUID").agg(
        F.max(F.when(ver, F.struct(*rank, *payload))).alias("_v"),
        F.max(F.when(~ver, F.struct(*rank, *payload))).alias("_u"),
    ).filter(F.col("_v").isNotNull() & F.col("_u").isNotNull())
    changed = F.array(*[
        F.when(~F.col(f"_v.{c}").eqNullSafe(F.col(f"_u.{c}")), F.lit(c)) for c in compared
    ])
    return (
        per_pitch.select("PitchUID", F.explode(changed).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
    )


def delivery_reconciliation(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows declared in the manifest against rows received, per delivered file."""
    received = feed.groupBy("source_file", "ingested_at").agg(
        F.count(F.lit(1)).alias("received_rows")
    )
    cond = (files["file_name"] == received["source_file"]) & (
        files["delivered_at"] == received["ingested_at"]
    )
    joined = files.join(received, cond, "left")
    got = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    missing = (F.col("declared_rows").cast("bigint") - got)
    return joined.select(
        "delivery_id", "file_name", "GameID", "declared_rows", got.alias("received_rows"),
        missing.alias("missing_rows"),
        F.when(missing == 0, "complete").when(missing > 0, "short").otherwise("over")
        .alias("status"),
    )


def late_delivery_report(files: DataFrame, games: DataFrame) -> DataFrame:
    """Hours from the scheduled first pitch to each file's delivery."""
    sched = games.groupBy("GameID").agg(F.min("first_pitch_at").alias("first_pitch_at"))
    joined = files.join(sched, "GameID", "left")
    lag = (F.unix_micros("delivered_at") - F.unix_micros("first_pitch_at")).cast("double") / F.lit(
        3_600_000_000.0
    )
    return joined.select("delivery_id", "GameID", "kind", "delivered_at", "first_pitch_at",
                         lag.alias("lag_hours"))


def orphan_game_report(feed: DataFrame, games: DataFrame) -> DataFrame:
    """Tracked games missing from the schedule, and finished games never tracked."""
    tracked = feed.filter(F.col("GameID").isNotNull()).groupBy("GameID").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    scheduled = games.select("GameID", "status")
    unscheduled = tracked.join(scheduled, "GameID", "left_anti").select(
        "GameID", F.lit("unscheduled").alias("issue"), "feed_rows"
    )
    untracked = (
        scheduled.filter(F.col("status").isin("Final", "Completed Early"))
        .join(tracked, "GameID", "left_anti")
        .select("GameID", F.lit("untracked").alias("issue"), F.lit(0).cast("bigint").alias("feed_rows"))
    )
    return unscheduled.unionByName(untracked)


def pitcher_name_conflicts(feed: DataFrame) -> DataFrame:
    """Names used for several roster ids, and ids delivered under several spellings."""
    pairs = (
        feed.filter(F.col("Pitcher").isNotNull() & F.col("PitcherId").isNotNull())
        .groupBy("Pitcher", "PitcherId").agg(F.lit(1).alias("_x"))
    )
    by_name = pairs.groupBy("Pitcher").agg(F.count(F.lit(1)).alias("variants")).filter(
        F.col("variants") >= 2
    ).select(F.lit("name_many_ids").alias("kind"), F.col("Pitcher").alias("name"),
             F.lit(None).cast("bigint").alias("pitcher_id"), "variants")
    by_id = pairs.groupBy("PitcherId").agg(F.count(F.lit(1)).alias("variants")).filter(
        F.col("variants") >= 2
    ).select(F.lit("id_many_names").alias("kind"), F.lit(None).cast("string").alias("name"),
             F.col("PitcherId").alias("pitcher_id"), "variants")
    return by_name.unionByName(by_id)


def quarantine_reason() -> Column:
    """Why a feed row is set aside: an unreadable date first, then a missing pitch type."""
    return F.when(game_date("Date").isNull(), F.lit("bad_date")).when(
        ~is_typed("AutoPitchType"), F.lit("untyped")
    )


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Every original column of the rows that are set aside, plus the reason."""
    return feed.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def write_quarantine(feed: DataFrame, path: str) -> DataFrame:
    """Writes the set-aside rows with every original column and the reason to a new table at
    ``path`` and returns that table."""
    rows = quarantined_rows(feed)
    rows.write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.schema(rows.schema).parquet(path)
