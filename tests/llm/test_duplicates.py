"""Exact, near and vector duplicates against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchlab.llm import embedding_dedup, exact_dedup, jobs, simhash, small_world
from pitchlab.llm.components import connected_components
from pitchlab.llm.frames import chosen_rows, stored, without_rows
from pitchlab.llm.reference_sql import EXACT_GROUPS
from tests.compare import assert_same_rows
from tests.llm.rows import by_id, documents, groups, prose, query


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_exact_groups_match_statement(spark, data_root, store):
    table_dir = f"{data_root}/{store}"
    assert_same_rows(jobs.exact_groups(spark, table_dir), query(table_dir, EXACT_GROUPS, "documents"))


def test_exact_duplicates_of_odd_rows(spark):
    long = "long " * 200_000
    docs = documents(spark, [(1, None), (2, ""), (3, "a"), (4, "A"), (5, "a "), (6, "a"), (7, long), (8, long),
                             (9, long[:-1] + "!"), (10, "é"), (11, "é"), (None, "a")])
    found = by_id(exact_dedup.duplicate_groups(docs), "keep_id", "group_size")
    assert found == {1: (2, 2), 2: (2, 2), 3: (6, 2), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (8, 2), 8: (8, 2),
                     9: (9, 1), 10: (10, 1), 11: (11, 1)}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert {r[0] for r in left.collect()} == {None, 2, 4, 5, 6, 8, 9, 10, 11}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_drop_a_few(spark):
    docs = stored(documents(spark, [(i, prose(i, 30)) for i in range(2000)]), "documents")
    judged = stored(docs.select("doc_id", "text", (docs["doc_id"] % 500 == 0).alias("dropped")), "judged")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20kb")
    try:
        left = without_rows(docs, "doc_id", docs["text"], judged.where("dropped").select("doc_id", "text"))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert {r[0] for r in left.select("doc_id").collect()} == {i for i in range(2000) if i % 500}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_texts_that_may_go_are_shuffled_to_drop_many(spark, capsys):
    docs = stored(documents(spark, [(i, prose(i, 30)) for i in range(3000)] + [(None, "no id")]), "documents")
    judged = docs.where("doc_id is not null").select(
        F.col("doc_id").alias("id"), F.col("text").alias("key"), (F.col("doc_id") % 10 > 0).alias("kept"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    try:
        left = chosen_rows(docs, "doc_id", docs["text"], stored(judged, "judged"))
        assert sorted(r[0] or 0 for r in left.collect()) == [0] + [i for i in range(3000) if i % 10]
        left.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    moved = [float(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)]
    assert "SortMergeJoin" in plan and 300 <= max(moved) < 1000


def test_only_texts_with_a_shared_opening_are_grouped(spark):
    """A text that is alone in its length or opening never reaches the grouping by digest."""
    texts = ["a" * 300 + x for x in ("b", "c", "c")] + ["other", "alone in length"]
    docs = documents(spark, enumerate(texts))
    found = by_id(exact_dedup.text_digests(docs, every_row=True), "shared", "sha256")
    assert {i: x[0] for i, x in found.items()} == {0: True, 1: True, 2: True, 3: False, 4: False}
    assert all(found.values()) and found[1] == found[2] != found[0]
    plan = exact_dedup.text_digests(docs, every_row=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("bitmap_construct_agg") == 2


def test_a_small_bitmap_only_costs_time(spark):
    docs = documents(spark, [(i, prose(i % 70, 5)) for i in range(100)])
    found = exact_dedup.text_digests(docs, bitmap_bits=15)
    hashed = found.where("sha256 is not null").groupBy("sha256").count().where("count > 1")
    assert hashed.count() == 30


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_simhash_groups_match_all_pairs(spark, data_root, store):
    table_dir = f"{data_root}/{store}"
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text").collect()
    prints = [(r[0], plain_fingerprint(r[1])) for r in docs]
    close = [(a, b) for (a, x), (b, y) in itertools.combinations(prints, 2) if (x ^ y).bit_count() <= 4]
    reached = groups(close, {i for i, _ in prints})
    found = sorted(tuple(r) for r in jobs.simhash_groups(spark, table_dir).collect())
    assert found == sorted((i, f"{x:016x}", reached[i]) for i, x in prints)


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "One", "one TWO", "É é x A\x0bB\x1cC d e", "a a a a a a", prose(1, 300)):
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 5])
def test_close_pairs_are_all_found_once(spark, max_bits):
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for start in list(prints):
        for flips in range(1, 8):
            prints.add(start ^ sum(1 << bit for bit in draw.sample(range(64), flips)))
    prints = sorted(prints)
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                                  "id long, fingerprint long")
    found = [tuple(sorted(r)) for r in simhash.close_pairs(table, max_bits).collect()]
    wanted = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2)
              if (prints[i] ^ prints[j]).bit_count() <= max_bits]
    assert sorted(found) == wanted


def test_close_pairs_send_no_index_through_the_driver(spark):
    prints = spark.createDataFrame([(i, i * i) for i in range(50)], "id long, fingerprint long")
    plan = simhash.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_leave_one_document(spark):
    text = prose(5, 400)
    docs = documents(spark, [(3, text), (4, text.replace(" ", "  ")), (5, text + " more"), (6, prose(6, 400)),
                             (7, None), (8, ""), (None, text)])
    left = simhash.drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert {r[0] for r in left.collect()} == {None, 3, 6, 7}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_repeated_ids_keep_one_row_of_each_text(spark, drop):
    a, b, c, d, e = (prose(i, 200) for i in range(5))
    docs = documents(spark, [(1, a), (1, a), (2, b), (2, c), (3, b), (3, d), (4, d), (4, e), (None, a), (None, a)])
    left = drop(docs)
    assert left.schema == docs.schema
    rows = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert sorted(text for i, text in rows if i) == sorted([a, b, c, d, e])
    assert (1, a) in rows and (2, c) in rows and (4, e) in rows and rows.count((None, a)) == 2


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(7, 7), (5, None)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(161, 100)] * 3
    real = [(a, b) for a, b in links if b is not None and a != b]
    found = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "component_id")
    assert found == groups(real, {i for link in real for i in link})


def test_components_of_long_chains_need_few_joins_at_once(spark):
    links = [(i, i + 1) for i in range(300) if i % 100 != 99]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert by_id(found, "component_id") == {i: i - i % 100 for i in range(300)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def vector_rows(hot: int) -> list[tuple]:
    """Tight clusters of made-up vectors, one of them large, with vectors that can't be compared."""
    draw = np.random.default_rng(hot)
    rows = []
    for cluster, size in enumerate([hot, 20, 5, 2, 1, 1, 1]):
        centre = draw.standard_normal(16)
        rows += [(cluster % 2, centre + 0.12 * draw.standard_normal(16)) for _ in range(size)]
    rows += [rows[0], rows[0], (None, rows[0][1]), (0, np.zeros(16)), (0, np.full(16, np.nan)), (0, rows[0][1][:8])]
    rows = [(i * 3, label, [float(x) for x in v]) for i, (label, v) in enumerate(rows)]
    return rows + [(1, 0, None), (4, 0, [None] + [1.0] * 15), (7, 0, [float("inf")] + [1.0] * 15), (10, 1, [])]


def all_vector_links(rows: list[tuple]) -> list[tuple]:
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v) / np.linalg.norm(v)

    units = [(i, label, u) for i, label, v in rows if label is not None and (u := unit(v)) is not None]
    return [(a, b) for (a, x, u), (b, y, v) in itertools.combinations(units, 2)
            if x == y and len(u) == len(v) and u @ v >= 0.93]


@pytest.mark.parametrize("shard_rows, query_rows", [(8192, 65536), (40, 70)])
def test_vector_links_match_all_pairs(spark, shard_rows, query_rows):
    rows = vector_rows(150)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    links = all_vector_links(rows)
    reached = groups(links, [r[0] for r in rows])
    counts = {r[0]: 0 for r in rows}
    for i in itertools.chain(*links):
        counts[i] += 1
    found = embedding_dedup.linked_vectors(table, shard_rows=shard_rows, query_rows=query_rows)
    assert by_id(found, "n_links", "component_id") == {i: (counts[i], reached[i]) for i in counts}
    assert embedding_dedup.linked_vectors(table.limit(0)).count() == 0


def test_links_of_small_groups_are_found_beside_a_large_one(monkeypatch):
    """A graph in which nothing leads to the small groups must not hide their links."""
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((201, 16))
    group = np.concatenate([np.zeros(600, int), np.repeat(np.arange(1, 201), 2)])
    vectors = centres[group] + 0.05 * draw.standard_normal((len(group), 16))

    class LargeGroupOnly:
        def __init__(self, vectors):
            self.vectors = vectors

        def search(self, queries, beam):
            near = queries @ self.vectors.T
            near[(near < 0.9999) & (group > 0)] = -1
            nodes = np.argsort(-near, 1)[:, :beam]
            return nodes, np.take_along_axis(near, nodes, 1)

    monkeypatch.setattr(embedding_dedup, "SmallWorld", LargeGroupOnly)
    a, b = embedding_dedup.shard_links(vectors, vectors, 0.93)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.93))))


@pytest.mark.parametrize("clusters, size", [(1500, 2), (60, 40)])
def test_graph_finds_the_links_that_all_pairs_give(clusters, size):
    """The graph by itself, without audit, over made-up clusters."""
    draw = np.random.default_rng(clusters)
    group = np.repeat(np.arange(clusters), size)
    vectors = draw.standard_normal((clusters, 32))[group] + 0.1 * draw.standard_normal((len(group), 32))
    unit = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    nodes, near = small_world.SmallWorld(unit).search(unit, 64)
    wanted = set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.93))))
    found = {(i, int(n)) for i, row in enumerate(nodes) for n, c in zip(row, near[i]) if n >= 0 and c >= 0.93}
    assert len(wanted) > len(group) and len(found & wanted) >= 0.97 * len(wanted)


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_embedding_groups_match_all_pairs(spark, data_root, store):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{store}/embeddings.parquet").select(
        "vec_id", "label", "embedding").collect()]
    links = all_vector_links(rows)
    reached = groups(links, {r[0] for r in rows})
    found = jobs.embedding_groups(spark, f"{data_root}/{store}").collect()
    assert len(found) == len(rows)
    assert {r["vec_id"]: r["component_id"] for r in found} == reached
    assert sum(r["n_links"] for r in found) == 2 * len(links)
