"""Connected components of a graph held as a table of links.

Each round, every node joins the neighbour (or itself) that comes first in a random order, links
are rewritten between the joined nodes, and links inside one node disappear. The random order is
a fresh hash per round, so that chains shrink by a constant share each round whatever their ids.
No step gathers a node's neighbours: choosing is an aggregation and rewriting a join. Where each
node ends up is then followed from the last round back to the first, one stored join per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From ``links`` (a, b), one row per linked node: ``id`` and ``component_id``, the smallest
    id that can be reached from it.

    Links to itself and repeated links change nothing; links with a null end are ignored. An
    empty table gives an empty result. Nodes without links are not listed.
    """
    ends = links.toDF("a", "b").where("a <> b")
    # Both directions, so that a node finds all its neighbours under one key.
    links = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    rounds = []
    while not links.isEmpty():
        turn = len(rounds) + 1
        rank = F.xxhash64(F.col("b"), F.lit(turn))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(turn)).alias("rank"), F.col("a").alias("node"))
        best = F.min(F.struct(rank.alias("rank"), F.col("b").alias("node")))
        chosen = links.groupBy("a").agg(best.alias("best")).select(
            "a", F.when(own < F.col("best"), F.col("a"))
            .otherwise(F.col("best.node")).alias("to"))
        chosen = stored(chosen, "joined-nodes")
        rounds.append(chosen)
        links = stored(
            links.join(chosen.toDF("a", "a2"), "a").join(chosen.toDF("b", "b2"), "b")
            .where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(),
            "links")
    labels = rounds.pop().toDF("id", "label") if rounds else links.toDF("id", "label")
    for chosen in reversed(rounds):
        labels = stored(chosen.join(labels.toDF("to", "label"), "to", "left").select(
            F.col("a").alias("id"), F.coalesce("label", "to").alias("label")), "labels")
    smallest = stored(labels.groupBy("label").agg(F.min("id").alias("component_id")), "smallest")
    return labels.join(smallest, "label").select("id", "component_id")
