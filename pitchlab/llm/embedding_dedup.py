"""Near duplicates among embedding vectors, by small-world graphs over shards of the vectors.

Vectors with the same label are dealt to shards of bounded size. Each shard is indexed by a
hierarchical navigable small-world graph, and every vector of the label is looked up in every
shard. A search widens its beam while all it holds are links, and also until an audit against an
exact comparison finds enough of the links; in place of a wider beam, all members are compared. Every
link found is verified by its cosine in double precision. Tasks return counts and just the links
that connect their vectors, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.components import connected_components
from pitchlab.llm.frames import rows_with_id, stored
from pitchlab.llm.small_world import SmallWorld

SHARD_ROWS = 8192
QUERY_ROWS = 65_536
SEARCH_ROWS = 512
FIRST_BEAM = 32
AUDIT_STEP = 50
AUDIT_LINKED = 50
WIDE_SHARE = 1 / 16  # a beam of this share of a shard takes longer than comparing all of it
MIN_RECALL = 0.99
ROUNDING = 1e-4  # how far a cosine of float32 vectors may be off


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def connecting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links a-b, replaces all within a connected group by links to its smallest member."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    while (label[label] != label).any():
        label = label[label]
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def shard_links(members: np.ndarray, queries: np.ndarray, threshold: float, min_recall: float = MIN_RECALL,
                own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) by row number whose cosine is at least ``threshold``. ``own`` holds
    each query's own row number among the members, or -1; a query isn't paired with itself.

    The graph proposes the pairs. Every fiftieth query is also compared with all members, or more
    queries if few of those have links. While less than ``min_recall`` of their links are found on
    average, the beam of all queries doubles. Where even a wide beam falls short, all members are
    compared, which also finds what no link leads to. Links that only the audit found are added.
    """
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    members, queries = unit(members.astype(float)), unit(queries.astype(float))
    own = np.full(len(queries), -1) if own is None else own

    def compare(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for part in np.array_split(rows, len(rows) // SEARCH_ROWS + 1):
            of, b = np.nonzero(queries[part] @ members.T >= threshold)
            other = own[part[of]] != b
            found.append((part[of[other]], b[other]))
        return tuple(np.concatenate(x) for x in zip(*found))

    wide = lambda beam: FIRST_BEAM < beam >= WIDE_SHARE * len(members)
    coarse = queries.astype(np.float32)
    graph = SmallWorld(members.astype(np.float32))

    def search(rows: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if wide(beam):
            return compare(rows)
        found = []
        step = max(16, SEARCH_ROWS * FIRST_BEAM // beam)
        for part in np.array_split(rows, len(rows) // step + 1):
            nodes, near = graph.search(coarse[part], beam)
            likely = near >= threshold - ROUNDING
            # If even the last one held is a link, there may be more.
            full = likely[:, -1]
            of, place = np.nonzero(likely & ~full[:, None])
            a, b = part[of], nodes[of, place].astype(np.int64)
            exact = (np.einsum("pd,pd->p", queries[a], members[b]) >= threshold) & (own[a] != b)
            found.append((a[exact], b[exact]))
            if full.any():
                found.append(search(part[full], beam * 4))
        return tuple(np.concatenate(x) for x in zip(*found))

    step = AUDIT_STEP
    while True:
        audit = compare(np.arange(0, len(queries), step))
        wanted = np.bincount(audit[0], minlength=len(queries))
        linked = np.flatnonzero(wanted)
        if len(linked) >= AUDIT_LINKED or step == 1:
            break
        step //= 2

    beam = FIRST_BEAM
    while True:
        a, b = search(np.arange(len(queries)), beam)
        got = np.bincount(a, minlength=len(queries))
        if wide(beam) or not len(linked) or (got[linked] / wanted[linked]).mean() >= min_recall:
            break
        beam *= 2
    short = np.zeros(len(queries), bool)
    short[linked] = got[linked] < wanted[linked]
    return tuple(np.concatenate([x[~short[a]], y[short[audit[0]]]]) for x, y in zip((a, b), audit))


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", threshold: float = 0.93, shard_rows: int = SHARD_ROWS,
                   query_rows: int = QUERY_ROWS) -> DataFrame:
    """One row per row with an id: ``id``, ``n_links`` (other vectors of the same label whose
    cosine is at least ``threshold``) and ``component_id`` (the smallest id reachable by links,
    its own if none).

    Vectors that are null, zero or have a null or non-finite component link with nothing, and
    neither do those with a null label; vectors of different lengths don't link. Equal vectors
    are searched once. Ids are expected to be unique. An empty table gives an empty result.
    """
    rows = stored(rows_with_id(vectors, id_col, label=label_col, vector=vectors[vector_col]), "vectors")
    able = F.col("label").isNotNull() & usable(F.col("vector"))
    distinct = stored(rows.where(able).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    length = F.size("vector").alias("length")
    sizes = distinct.groupBy("label", length).agg(F.count(F.lit(1)).alias("rows"))
    sized = distinct.withColumn("length", F.size("vector")).join(sizes, ["label", "length"]).select(
        "label", "length", "id", "copies", "vector",
        F.ceil(F.col("rows") / shard_rows).alias("shards"), F.ceil(F.col("rows") / query_rows).alias("parts"))
    shard = F.pmod(F.xxhash64("id"), F.col("shards"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    place = ["label", "length", "shard", "part"]
    members = sized.select("*", shard.alias("shard"), every("parts").alias("part"), F.lit(True).alias("member"))
    queries = sized.select("*", every("shards").alias("shard"), part.alias("part"), F.lit(False).alias("member"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        inside, asked = group[group["member"]], group[~group["member"]]
        if not len(inside) or not len(asked):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        ids, others = asked["id"].to_numpy(), inside["id"].to_numpy()
        own = pd.Index(others).get_indexer(ids)
        a, b = shard_links(np.stack(inside["vector"]), np.stack(asked["vector"]), threshold, own=own)
        links = np.bincount(a, inside["copies"].to_numpy()[b], len(ids)).astype(np.int64)
        node, root = connecting(ids[a], others[b])
        counted = pd.DataFrame({"a": ids, "b": ids, "links": links})
        return pd.concat([counted[links > 0], pd.DataFrame({"a": node, "b": root, "links": 0})])

    found = stored(members.select(*place, "id", "copies", "vector", "member").union(
        queries.select(*place, "id", "copies", "vector", "member")).groupBy(*place).applyInPandas(
            search, "a long, b long, links long"), "vector-links")
    counts = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    named = stored(distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "named-vectors")
    alone = rows.where(~able).select("id", F.lit(0).cast("long"), "id")
    return rows.where(able).join(named, ["label", "vector"]).select("id", "n_links", "component_id").union(alone)
