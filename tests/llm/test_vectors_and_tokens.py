"""Vector codes, byte-pair encoding and token alignment against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitchlab.llm import byte_bpe, jobs, token_alignment, vector_codes
from pitchlab.llm.metric_trees import BallTree
from pitchlab.llm.sparse_rows import SparseRows
from pitchlab.llm.word_ids import WordIds
from tests.llm.rows import by_id, documents, prose

ODD_TEXTS = [None, "", " ", " a", "a ", "a  b", "a   b", "▁x y", "a\tb\x0bc\x1cd e don't'll DON'T", "ÉÀ ́x é ﬁ 漢字 \x00",
             "a b <|endoftext|> c's", "<|endoftext|>", "\n \n\n x\n", "x" * 5000, "ab" * 4000, "one two " * 3000,
             "🙂 🙃🙂", "Ᲊ new Ᲊ", "</s> <0x41> <unk>", "one two " * 3000, "　 \xa0 1234567 ²½"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((points[:, None] - entries[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


@pytest.mark.parametrize("size, width, entries, step", [(0, 2, 1, 1), (1, 3, 1, 1), (700, 2, 9, 40), (3000, 8, 16, 1)])
def test_balls_own_what_a_plain_search_assigns(size, width, entries, step):
    draw = np.random.default_rng(size)
    centres = 500 * draw.standard_normal((12, width))
    points = np.floor(centres[draw.integers(12, size=size)] + 90 * draw.standard_normal((size, width))).astype(int) // step
    points[:size // 5] = points[:1]
    codebook = points[-entries:] if size else np.zeros((entries, width), int)
    codebook = np.concatenate([codebook, codebook[:1]])
    tree, (wanted, _) = BallTree.build(points), nearest(points, codebook)
    assert tree.nearest(codebook).tolist() == wanted.tolist()
    sums, counts = tree.totals(codebook)
    assert counts.tolist() == np.bincount(wanted, minlength=len(codebook)).tolist()
    assert sums.tolist() == [points[wanted == i].sum(0).tolist() for i in range(len(codebook))]


def test_far_groups_are_owned_as_a_whole():
    points = np.concatenate([np.arange(400).reshape(-1, 2) % 37 + 10_000 * i for i in range(4)])
    tree = BallTree.build(points)
    assert len(tree.owned(points[::200])[2]) == 0


def plain_codes(rows: list[tuple], parts: int = 8) -> tuple[dict, str]:
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all())
    cut = np.floor(4096 * np.array([v for _, v, _ in kept])).astype(int).reshape(len(kept), parts, -1)
    codebooks = cut[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        found = [nearest(cut[:, p], codebooks[p]) for p in range(parts)]
        for p, k in np.ndindex(codebooks.shape[:2]):
            if not last and (mine := cut[found[p][0] == k, p]).size:
                codebooks[p, k] = mine.sum(0) // len(mine)
    codes = ["".join(f"{found[p][0][i]:02x}" for p in range(parts)) for i in range(len(kept))]
    errors = sum(f[1] for f in found).tolist()
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    sha256 = hashlib.sha256(",".join(str(x) for x in codebooks.ravel()).encode()).hexdigest()
    return {i: (c, e, by_label[label], sha256) for (i, _, label), c, e in zip(kept, codes, errors)}, sha256


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_vector_codes_match_plain_rounds(spark, data_root, store):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{store}/embeddings.parquet").select(
        "vec_id", "embedding", "label").collect()]
    found = jobs.vector_compression(spark, f"{data_root}/{store}")
    assert by_id(found, "code", "error", "label_error", "codebooks_sha256") == plain_codes(rows)[0]


def test_vector_codes_of_odd_rows(spark):
    draw = np.random.default_rng(1)
    same = [0.5] * 16
    rows = [(i, draw.standard_normal(16).tolist(), "a") for i in range(5)] + [(i, same, None) for i in range(5, 40)]
    rows += [(50, None, "a"), (51, [None] + [1.0] * 15, "a"), (52, [float("nan")] * 16, "b"), (53, [float("inf")] * 16, "b")]
    shape = "vec_id long, embedding array<double>, label string, id string, vector int"
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + [(None, same, "a"), (54, [1.0], "a"), (55, [], None)]], shape)
    codes, codebooks = vector_codes.compress(table)
    wanted, sha256 = plain_codes(rows)
    found = by_id(vector_codes.with_label_error(codes).select("id", "code", "error", "label_error"), "code", "error", "label_error")
    assert found == {i: x[:3] for i, x in wanted.items()} and vector_codes.digest(codebooks) == sha256
    empty, codebooks = vector_codes.compress(table.limit(0))
    assert vector_codes.with_label_error(empty).count() == 0 and codebooks.size == 0


def test_byte_pairs_equal_the_library():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    plain, own, draw = Tokenizer.from_str(content), byte_bpe.ByteBpe(content), random.Random(3)
    words = [own.data[a:a + n].tobytes().decode(errors="ignore") for a, n in zip(own.begins, own.sizes)]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(2000)]
    texts += ["".join(draw.choices("aabeghinrst", k=draw.randint(1, 60))) for _ in range(2000)]
    ids, ends = own.encode_batch(texts)
    found = [x.tolist() for x in np.split(ids, ends[:-1])]
    assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert own.decode_batch(ids, ends) == [plain.decode(x, skip_special_tokens=False) for x in found]
    broken = np.array([own.encode("é")[:4], own.encode("漢")[:4]]).view("<i4")
    assert own.decode_batch(broken, np.array([1, 2])) == [plain.decode([x], skip_special_tokens=False) for x in broken]


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_byte_tokens_match_the_library(spark, data_root, store):
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    texts = by_id(spark.read.parquet(f"{data_root}/{store}/documents.parquet").select("doc_id", "text"), "text")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = {}
    for i, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        wanted[i] = len(ids), sha256(",".join(map(str, ids))), sha256(plain.decode(ids, skip_special_tokens=False))
    assert by_id(jobs.byte_tokens(spark, f"{data_root}/{store}"), "n_tokens", "ids_sha256", "decoded_sha256") == wanted


def test_byte_tokens_of_odd_rows(spark):
    docs = documents(spark, [*enumerate(ODD_TEXTS), (None, "a"), (1, "b"), (1, "b")])
    tokens = byte_bpe.encode(docs, path("byte_bpe_50k.json"))
    back = byte_bpe.decode(tokens, path("byte_bpe_50k.json")).collect()
    assert sorted((r["id"], r["text"]) for r in back) == sorted([*enumerate(t or "" for t in ODD_TEXTS), (1, "b"), (1, "b")])
    nulls = spark.createDataFrame([(1, None), (2, [64, None, 10**6])], "id long, token_ids array<int>")
    assert by_id(byte_bpe.decode(nulls, path("byte_bpe_50k.json")), "text") == {1: None, 2: "a"}
    assert byte_bpe.encode(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_sparse_product_equals_the_dense_one():
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 3, (30, 20)) * (draw.random((30, 20)) < 0.2), draw.integers(0, 4, (20, 25))

    def sparse(x: np.ndarray) -> SparseRows:
        rows, columns = np.nonzero(x)
        return SparseRows(np.searchsorted(rows, np.arange(len(x) + 1)), columns, x[rows, columns], x.shape[1])

    found = sparse(a) @ sparse(b)
    dense = np.zeros((30, 25), int)
    dense[found.row_numbers(), found.columns] = found.values
    assert (dense == a @ b).all() and (np.diff(found.columns)[np.diff(found.row_numbers()) == 0] > 0).all()


def plain_alignment(texts: dict) -> dict:
    first, second = Tokenizer.from_file(path("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=path("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    names, groups = byte_bpe.byte_names(), {}
    for i, text in texts.items():
        tokens = ([], [])
        if text:
            tokens = ([(t, bytes(names[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids],
                      [(t, token_alignment.piece_bytes(second.id_to_piece(t))) for t in second.encode(text)])
            if any(b"".join(b for _, b in x) != f" {text}".encode() for x in tokens):
                tokens = ([], [])
        ends = [{end: n for n, end in enumerate(np.cumsum([len(b) for _, b in x]).tolist(), 1)} for x in tokens]
        groups[i], at = [], [0, 0]
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            to = [e[cut] for e in ends]
            groups[i].append([[t for t, _ in x[a:b]] for x, a, b in zip(tokens, at, to)])
            at = to
    return groups


def check_alignment(found: dict, texts: dict) -> None:
    groups = plain_alignment(texts)
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, group in groups.items():
        links = [(a[-1], b[-1]) for a, b in group]
        text = ";".join("|".join(",".join(map(str, x)) for x in g) for g in group)
        assert found[i] == (sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group), len(links),
                            sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                            hashlib.sha256(text.encode()).hexdigest() if text else ""), i
    assert found.keys() == groups.keys()


MATCHES = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_token_matches_equal_plain_ones(spark, data_root, store):
    texts = by_id(spark.read.parquet(f"{data_root}/{store}/documents.parquet").select("doc_id", "text"), "text")
    check_alignment(by_id(jobs.token_matches(spark, f"{data_root}/{store}"), *MATCHES), texts)


def test_token_matches_of_odd_rows(spark, tmp_path):
    texts = dict(enumerate([*ODD_TEXTS, *(prose(i, 30) for i in range(20))]))
    documents(spark, [*texts.items(), (None, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    check_alignment(by_id(jobs.token_matches(spark, str(tmp_path)), *MATCHES), texts)
    (tmp_path / "none").mkdir()
    documents(spark, []).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert jobs.token_matches(spark, str(tmp_path / "none")).count() == 0


def test_workers_keep_one_aligner_between_tasks(spark):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(40)]).repartition(16)
    for _ in range(2):
        token_alignment.align(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).write.format("noop").mode(
            "overwrite").save()

    def kept(rows):
        for _ in rows:
            yield pa.record_batch({"n": pa.array([len(token_alignment._aligners)])})

    assert {r["n"] for r in spark.range(0, 64, 1, 64).mapInArrow(kept, "n long").collect()} - {0} == {1}


def test_kinds_of_links():
    """Tokens of 2, 3 and 1 bytes against tokens of 1, 1, 2, 2 bytes."""
    sizes = np.array([2, 3, 1]), np.array([1, 1, 2, 2])
    links = {kind: set(zip(*(x.tolist() for x in token_alignment.align_tokens(*sizes, kind)[2:])))
             for kind in ("end", "overlap", "group")}
    assert links == {"end": {(0, 1), (2, 3)}, "overlap": {(0, 0), (0, 1), (1, 2), (1, 3), (2, 3)},
                     "group": {(0, 0), (0, 1), (1, 2), (1, 3), (2, 2), (2, 3)}}


def test_remembered_words_take_little_memory():
    def lengths(words):
        return np.array([len(w) for w in words], np.int32), np.ones(len(words), np.int64)

    table = WordIds(lengths, max_bytes=8 << 20)
    tracemalloc.start()
    for start in range(0, 200_000, 20_000):
        words = [f"{'w' * (i % 7)}{i}" for i in range(start, start + 20_000)]
        ids, count = table.look_up(pa.array(words + words[:5]))
        assert ids.tolist() == [len(w) for w in words + words[:5]] and set(count.tolist()) == {1}
    del words, ids, count
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 10 << 20
    # Few but long words are forgotten too.
    for i in range(20):
        assert table.look_up(pa.array([str(i % 10) * (1 << 20)]))[0].tolist() == [1 << 20]
    assert table.known.nbytes < 10 << 20
