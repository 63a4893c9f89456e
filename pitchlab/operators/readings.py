"""What the trackers read: readings too far from the norm to be real, and fields that read fast or slow."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.ranking import medians
from pitchlab.session import written

MEASURES = ["RelSpeed", "SpinRate", "InducedVertBreak", "HorzBreak", "RelHeight", "RelSide", "VertApprAngle", "Extension"]
MISREAD_SPREADS = 10
LEVEL_KEYS = ["team", "Pitcher", "pitch_type"]


def judged_readings(rows: DataFrame, measures: list[str], columns: list[str]) -> DataFrame:
    """One row per reading that is not null: the ``columns`` of its pitch, ``measure``, ``value``,
    ``typical`` and ``spread`` (median and median distance from it, over the league's pitches of
    the same type and throwing hand) and ``misread``.

    A reading is a misread if it lies more than ten spreads from the typical one. Medians stay
    where they are when a few readings are wild, unlike means. They are exact and read from counts of
    distinct values, so that no task holds all readings of a pitch type.
    """
    kept = list(dict.fromkeys([*columns, "pitch_type", "PitcherThrows"]))
    long = rows.unpivot(kept, measures, "measure", "value").where("value is not null").withColumn(
        "kind", F.struct("measure", "pitch_type", "PitcherThrows"))
    counts = written(long.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("readings")), "reading-counts")
    typical = written(medians(counts, "kind", "value", F.sum("readings")).withColumnRenamed("median", "typical"), "typical")
    distances = counts.join(typical, "kind").select("kind", "readings", F.abs(F.col("value") - F.col("typical")).alias("distance"))
    spread = medians(distances, "kind", "distance", F.sum("readings")).withColumnRenamed("median", "spread")
    norms = written(typical.join(spread, "kind"), "norms")
    far = F.round(F.abs(F.col("value") - F.col("typical")), 6) > F.round(F.col("spread") * MISREAD_SPREADS, 6)
    return long.join(norms, "kind").select(
        *columns, "measure", "value", "typical", "spread", ((F.col("spread") > 0) & far).alias("misread"))


def tracking_misreads(rows: DataFrame) -> DataFrame:
    """The misreads among all tracked measures of ``rows``, one row each."""
    return judged_readings(rows, MEASURES, ["pitch_id", "PitchUID"]).where("misread").drop("misread")


def venue_sets(links: DataFrame) -> DataFrame:
    """From ``links`` (venue, other; both ways, each venue also with itself), the ``venue_set`` of each
    venue: the first by name of all those that it is linked to, directly or through others."""
    sets = written(links.groupBy("venue").agg(F.min("other").alias("venue_set")), "venue-sets")
    while True:
        near = links.join(sets.withColumnRenamed("venue", "other"), "other").groupBy("venue").agg(
            F.min("venue_set").alias("near"))
        ahead = sets.select(F.col("venue").alias("near"), F.col("venue_set").alias("next"))
        moved = written(near.join(ahead, "near").join(sets, "venue").select(
            "venue", F.col("next").alias("venue_set"), (F.col("next") != F.col("venue_set")).alias("moved")), "venue-sets")
        sets = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return sets


def solve_offsets(links: pd.DataFrame) -> pd.DataFrame:
    """Least-squares offsets of one set of venues, averaging 0 over its rows, by conjugate gradients.

    ``links`` holds the normal equations: ``weight`` for each pair (venue, other), and, where both
    are the same, ``rows`` and ``excess`` (the sum of what its readings lie above their groups' means).
    """
    own = links[links["venue"] == links["other"]].sort_values("venue")
    names, size, excess = own["venue"].to_numpy(), own["rows"].to_numpy(float), own["excess"].to_numpy(float)
    a, b = (pd.Index(names).get_indexer(links[c]) for c in ("venue", "other"))
    weight = links["weight"].to_numpy(float)
    times = lambda x: np.bincount(a, weight * x[b], len(names))
    scale = np.maximum(np.bincount(a[a == b], weight[a == b], len(names)), 1e-12)
    offset, rest = np.zeros(len(names)), excess - excess.mean()
    enough, step, last = 1e-13 * np.linalg.norm(rest), np.zeros(len(names)), 1.0
    for _ in range(20 * len(names)):
        if np.linalg.norm(rest) <= enough:
            break
        eased = rest / scale
        now = rest @ eased
        step = eased + now / last * step
        moved = times(step)
        length = now / (step @ moved)
        offset, rest, last = offset + length * step, rest - length * moved, now
    return pd.DataFrame({"venue": names, "venue_set": own["venue_set"], "rows": own["rows"],
                         "velocity_offset": offset - (size @ offset) / size.sum()})


def venue_offsets(cells: DataFrame) -> DataFrame:
    """How much faster than the others of its set each venue reads: ``venue``, ``venue_set``, ``rows`` and
    ``velocity_offset``.

    ``cells`` has ``level`` (a group of pitches thrown alike), ``venue``, ``rows`` and ``total`` (of the
    readings). The levels are eliminated from the normal equations; what is left has one row per
    pair of venues at which the same pitcher threw, and each set of venues is solved in a task.
    """
    levels = cells.groupBy("level").agg(F.sum("rows").alias("level_rows"), F.sum("total").alias("level_total"))
    whole = written(cells.join(levels, "level"), "venue-cells")
    other = whole.select("level", F.col("venue").alias("other"), F.col("rows").alias("other_rows"))
    shared = whole.join(other, "level").groupBy("venue", "other").agg(
        F.sum(-F.col("rows") * F.col("other_rows") / F.col("level_rows")).alias("shared"))
    own = whole.groupBy("venue").agg(F.sum("rows").alias("rows"), F.sum(
        F.col("total") - F.col("rows") * F.col("level_total") / F.col("level_rows")).alias("excess"))
    links = written(shared.join(own, "venue").withColumn("weight", F.col("shared") + F.when(
        F.col("venue") == F.col("other"), F.col("rows")).otherwise(0)), "venue-links")
    return links.join(venue_sets(links.select("venue", "other")), "venue").select(
        "venue_set", "venue", "other", "weight", "rows", "excess").groupBy("venue_set").applyInPandas(
            solve_offsets, "venue string, venue_set string, rows long, velocity_offset double")


def venue_adjusted_velocity(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Mean velocity per pitcher and pitch type, as read and as if all had thrown at the same field.

    Each reading is its pitcher's level for that pitch type plus the field's offset, by least
    squares. Misreads and pitches of games without a venue are left out. Levels compare only within
    a ``venue_set``: fields that no pitcher links can't be told from better pitchers. The offsets
    are written as a table of their own under the shared folder.
    """
    fields = games.where("GameID is not null").groupBy("GameID").agg(F.min_by("venue", "game_pk").alias("venue"))
    read = judged_readings(rows, ["RelSpeed"], ["GameID", *LEVEL_KEYS]).where("not misread")
    cells = read.join(fields.where("venue is not null"), "GameID").groupBy(F.struct(*LEVEL_KEYS).alias("level"), "venue").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))
    cells = written(cells, "velocity-cells")
    offsets = written(venue_offsets(cells), "velocity-offsets")
    found = cells.join(offsets.drop("rows"), "venue").groupBy("level").agg(
        F.sum("rows").alias("pitches"), (F.sum("total") / F.sum("rows")).alias("avg_velocity"),
        (F.sum(F.col("total") - F.col("rows") * F.col("velocity_offset")) / F.sum("rows")).alias("adjusted_velocity"),
        F.min("venue_set").alias("venue_set"))
    return found.select("level.*", "pitches", "avg_velocity", "adjusted_velocity", "venue_set")
