"""Readers for the pitch-tracking tables stored as Parquet, one dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the raw pitch feed, in the feed's own order and types.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("pitch_id", T.LongType()),
    ("source_file", T.StringType()),
    ("ingested_at", T.TimestampType()),
    ("PitchUID", T.StringType()),
    ("GameID", T.StringType()),
    ("PitchNo", T.IntegerType()),
    ("Date", T.StringType()),
    ("Pitcher", T.StringType()),
    ("PitcherId", T.LongType()),
    ("PitcherThrows", T.StringType()),
    ("PitcherTeam", T.StringType()),
    ("Batter", T.StringType()),
    ("BatterId", T.LongType()),
    ("BatterSide", T.StringType()),
    ("BatterTeam", T.StringType()),
    ("Inning", T.IntegerType()),
    ("TopBottom", T.StringType()),
    ("Outs", T.IntegerType()),
    ("Balls", T.IntegerType()),
    ("Strikes", T.IntegerType()),
    ("PAofInning", T.IntegerType()),
    ("PitchofPA", T.IntegerType()),
    ("TaggedPitchType", T.StringType()),
    ("AutoPitchType", T.StringType()),
    ("PitchCall", T.StringType()),
    ("KorBB", T.StringType()),
    ("TaggedHitType", T.StringType()),
    ("PlayResult", T.StringType()),
    ("OutsOnPlay", T.IntegerType()),
    ("RunsScored", T.IntegerType()),
    ("RelSpeed", T.DoubleType()),
    ("SpinRate", T.DoubleType()),
    ("SpinAxis", T.DoubleType()),
    ("RelHeight", T.DoubleType()),
    ("RelSide", T.DoubleType()),
    ("Extension", T.DoubleType()),
    ("InducedVertBreak", T.DoubleType()),
    ("HorzBreak", T.DoubleType()),
    ("VertApprAngle", T.DoubleType()),
    ("PlateLocHeight", T.DoubleType()),
    ("PlateLocSide", T.DoubleType()),
    ("ExitSpeed", T.DoubleType()),
    ("Angle", T.DoubleType()),
    ("Bearing", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("Notes", T.StringType()),
]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])
FEED_NAMES = [n for n, _ in FEED_COLUMNS]
DOUBLE_COLUMNS = [n for n, t in FEED_COLUMNS if isinstance(t, T.DoubleType)]


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One table of the store: ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def pitch_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "pitch_feed")


def teams(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "teams")


def games(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "games")


def pitchers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "pitchers")


def feed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "feed_files")
