"""Shards and source mixes keep their laws."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchlab.llm import jobs, mixing, sharding
from tests.llm.rows import by_id, documents, prose


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_shards_are_even_gapless_and_stable(spark, data_root, store):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{store}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.document_shards(spark, f"{data_root}/{store}").collect()
    of_text = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, *of_text(t)) for i, t in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert 0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    if store == "sf0.01":
        assert len(slots) == 8 and max(map(len, slots.values())) < 1.5 * len(rows) / 8
        moved = sum(r["grown_shard"] == 8 for r in found)
        assert 0.5 / 9 < moved / len(rows) < 1.6 / 9


def test_a_document_keeps_its_shard_in_any_table(spark):
    docs = documents(spark, [(i, prose(i, 3)) for i in range(200)] + [(-5, None), (1 << 62, ""), (None, "x")])
    shards = by_id(sharding.assign_shards(docs, shards=5), "shard")
    assert len(shards) == 202
    few = docs.where("doc_id % 3 = 0")
    assert by_id(sharding.assign_shards(few, shards=5), "shard").items() <= shards.items()
    assert set(by_id(sharding.assign_shards(docs, shards=1), "shard").values()) == {0}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def plain_targets(sizes: dict, weights: list, share: float) -> dict:
    """Targets by reserving and resharing until none is above twice its source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
        free -= full
    return targets


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_mix_meets_targets(spark, data_root, store):
    docs = spark.read.parquet(f"{data_root}/{store}/documents.parquet").select("doc_id", "text", "source").collect()
    sizes, longest = Counter(), Counter()
    for r in docs:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["source"]] += words
        longest[r["source"]] = max(longest[r["source"]], words)
    targets = plain_targets(sizes, [3, 1, 2], 1.5)
    source_of = {(r["doc_id"]): r["source"] for r in docs}
    found = jobs.source_mix(spark, f"{data_root}/{store}").collect()
    again = jobs.source_mix(spark, f"{data_root}/{store}").collect()
    assert len(found) == len(docs) and sorted(found) == sorted(again)
    taken = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
        if store != "odd":
            assert r["source_size"] == sizes[source_of[r["doc_id"]]]
            assert r["target"] == pytest.approx(targets[source_of[r["doc_id"]]])
    if store != "odd":
        assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_rounding_in_pairs_keeps_words_and_expectations():
    draw = np.random.default_rng(1)
    size, part = draw.integers(1, 50, 40).astype(float), np.full(40, 0.3)
    runs = np.array([mixing.round_in_pairs(size, part, draw.random(40)) for _ in range(4000)])
    assert np.allclose(runs @ size, part @ size)
    assert (((runs > 0) & (runs < 1)).sum(1) <= 1).all()
    assert np.abs(runs.mean(0) - 0.3).max() < 0.04


def test_mix_over_several_levels_and_odd_rows(spark):
    rows = [(i, prose(i, 1 + i % 9), None, ("a", "b", None)[i % 3]) for i in range(600)]
    rows += [(1000, None, None, "a"), (1001, "", None, "void"), (1002, prose(3, 4000), None, "b"), (None, "x", None, "a")]
    docs = documents(spark, rows)
    found = by_id(mixing.copies(docs, [3, 1, 2], block_rows=20), "source", "size", "target", "copies")
    taken, targets = Counter(), {}
    for source, size, target, copies in found.values():
        assert copies in (0, 1, 2)
        taken[source] += size * copies
        targets[source] = target
    assert all(abs(taken[s] - targets[s]) <= 2000 for s in targets) and abs(taken["a"] - targets["a"]) <= 5
    mixed = mixing.mix(docs, [3, 1, 2])
    assert mixed.schema == docs.schema
    wanted = by_id(mixing.copies(docs, [3, 1, 2]), "copies")
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({i: c for i, c in wanted.items() if c})
    assert mixing.copies(docs.limit(0), [3, 1, 2]).count() == 0
