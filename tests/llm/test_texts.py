"""Archives, token ids, passages and languages: exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitchlab.llm import jobs, language_id, sentencepiece_tokens, substring_dedup, token_files, warc
from pitchlab.llm.reference_sql import PAGE_ARCHIVE
from tests.compare import assert_same_rows
from tests.llm.rows import by_id, documents, prose, query

ODD_TEXTS = [None, "", " ", " a", "a ", "a  b", "▁x y", "a\tb\x0bc\x1cd e don't'll", "ÉÀ ́x é ﬁ 漢字 <s> </s> \x00",
             "a b <|endoftext|> c's", "\n", "x" * 5000, "one two " * 3000, "🙂 🙃🙂", "one two " * 3000]


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_page_archive_matches_statement(spark, data_root, store):
    table_dir = f"{data_root}/{store}"
    assert_same_rows(jobs.page_archive(spark, table_dir), query(table_dir, PAGE_ARCHIVE, "pages"))


def test_archive_gives_every_page_back(spark, tmp_path):
    body = "WARC/1.1\r\n\r\né\n" * 100
    rows = [(1, "http://a.example/\r\nX: 1", body), (2, None, body), (3, "http://c.example", body[:-1]),
            (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "\r\n" * 600), (None, "u", body)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").coalesce(1)
    warc.write_archive(pages, str(tmp_path / "a"), file_bytes=4000)
    assert len(list((tmp_path / "a").glob("*.gz"))) >= 4
    found = by_id(warc.resolve_revisits(warc.read_archive(spark, str(tmp_path / "a"))).select(
        "id", "payload", "record_type", "refers_to"), "payload", "record_type", "refers_to")
    assert {i: bytes(x[0]).decode() for i, x in found.items()} == {i: html or "" for i, _, html in rows if i}
    assert {i: x[2] for i, x in found.items() if x[1] == "revisit"} == {1: 2}
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archive_is_refused():
    import io

    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc")))


def test_sentencepiece_ids_equal_the_library(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, enumerate(ODD_TEXTS)).select("doc_id", "text").union(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 1000, "text"))
    texts = by_id(docs, "text")
    found = sentencepiece_tokens.encode(docs, path).cache()
    assert by_id(found, "token_ids") == {i: plain.encode(t or "") for i, t in texts.items()}
    back, same = by_id(sentencepiece_tokens.decode(found, path), "text"), by_id(found, "decodes")
    assert {i for i in texts if same[i]} == {i for i in texts if back[i] == (texts[i] or "")}
    assert sum(same.values()) > 0.9 * len(same)
    assert sentencepiece_tokens.encode(docs.limit(0), path).count() == 0


def test_words_are_told_apart_within_a_line():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = token_files.WordEncoder(file.read())
    draw = random.Random(4)
    words = ["", "İ", "É", "e\u0301", "ẞß", "ﬁ", "漢字", "🙂", "\u0301", "ΑΣ", "a<|endoftext|>b", "<|ENDOFTEXT|>", "don't'll", "\xa0", "\u2003x", "K"]
    words += ["".join(draw.choices("abcdeÉéñ.,'-12", k=draw.randint(1, 9))) for _ in range(3000)]
    ids, count = own._encode_words(words)
    wanted = [e.ids for e in own.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == wanted


def test_token_files_hold_every_text_in_order(spark, data_root, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    docs = documents(spark, enumerate(ODD_TEXTS)).select("doc_id", "text").union(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 1000, "text"))
    wanted, start = {}, 0
    for i, text in sorted(by_id(docs, "text").items()):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        wanted[i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    token_files.write_token_files(docs, str(tmp_path / "t"), path, 2)
    assert by_id(token_files.token_index(spark, str(tmp_path / "t")), "start", "n_tokens", "ids_crc32") == wanted
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path, 2)
    assert token_files.token_index(spark, str(tmp_path / "none")).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    passage = prose(1, 60)
    alone = [(i, prose(i, 300)) for i in range(10, 40)]
    shared = [(i, f"{prose(i, 50)} {passage} {prose(i + 500, 70)}") for i in range(50, 70)]
    odd = [(1, None), (2, ""), (3, "é"), (None, passage)]
    docs = documents(spark, alone + shared + odd)
    found = substring_dedup.repeated_spans(docs).collect()
    texts = dict(shared)
    assert {r["id"] for r in found} == set(texts)
    for r in found:
        assert texts[r["id"]].encode()[r["begin"]:r["end"]].decode() in passage + " "
        assert r["first_id"] == 50 and r["kept"] == (r["id"] == 50)
    left = by_id(substring_dedup.drop_repeated_spans(docs.where("doc_id is not null")).select("doc_id", "text"), "text")
    assert all(left[i] == t for i, t in alone) and left[50] == texts[50] and left[1] is None
    assert all(len(texts[i]) - len(left[i]) > 0.5 * len(passage) for i in range(51, 70))
    assert substring_dedup.repeated_spans(docs.limit(0)).count() == 0


def test_passages_of_51_words_are_all_found(spark, data_root):
    texts = [r[0] for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").orderBy("doc_id").select("text").collect()]
    texts = [t.split() for t in texts if t and len(t.split()) > 120]
    draw, rows, places = random.Random(5), [], []
    for _ in range(600):
        first, second, source = draw.choices(texts, k=3)
        start = draw.randrange(len(source) - 51)
        passage = " ".join(source[start:start + 51])
        for around in (first, second):
            before = " ".join(around[:40]) + " "
            places.append((len(before.encode()), len((before + passage).encode())))
            rows.append((len(rows), f"{before}{passage} {' '.join(around[-40:])}"))
    covered = [0] * len(rows)
    for r in substring_dedup.repeated_spans(documents(spark, rows)).collect():
        begin, end = places[r["id"]]
        covered[r["id"]] += max(0, min(end, r["end"]) - max(begin, r["begin"]))
    assert not [rows[i][1] for i, size in enumerate(covered) if size < substring_dedup.MIN_SPAN]


def test_spans_agree_with_a_search_over_all_windows(spark, data_root):
    """All that spans hold occurs in other documents, and no long common passage lies outside them."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = {i: t.encode() for i, t in by_id(docs, "text").items() if t}

    def shared(width: int) -> dict:
        """For each document, whether each window of ``width`` bytes occurs in another one too."""
        owner, windows = {}, {i: [hash(t[p:p + width]) for p in range(len(t) - width + 1)] for i, t in texts.items()}
        for i, found in windows.items():
            for h in found:
                owner[h] = i if owner.get(h, i) == i else None
        return {i: np.array([owner[h] is None for h in found], bool) for i, found in windows.items()}

    near, far, inside = shared(substring_dedup.REACH), shared(250), {i: np.zeros(len(t) + 1, int) for i, t in texts.items()}
    spans = substring_dedup.repeated_spans(docs).collect()
    assert len(spans) > 20
    for r in spans:
        assert near[r["id"]][r["begin"]:max(r["begin"], r["end"] - substring_dedup.REACH) + 1].all()
        inside[r["id"]][r["begin"] + 1:r["end"] + 1] = 1
    for i, common in far.items():
        covered = np.cumsum(inside[i])
        assert (covered[250:] - covered[:-250])[common].all(), i


def test_chunks_move_little_after_an_insertion():
    text = prose(9, 2000).encode()
    pieces = lambda data: {data[a:b] for ends in [substring_dedup.chunk_ends(np.frombuffer(data, np.uint8))]
                           for a, b in zip([0, *ends], ends)}
    before, after = pieces(text), pieces(text[:5000] + b"inserted" + text[5000:])
    assert len(before - after) < 6


def test_languages_of_held_out_documents(spark, data_root):
    table_dir = f"{data_root}/sf0.01"
    truth = by_id(spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "lang", "text"), "lang", "text")
    found = by_id(jobs.document_languages(spark, table_dir), "held_out", "lang_pred", "score")
    assert found.keys() == truth.keys()
    for i, (held_out, lang, score) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
    judged = [found[i][1] == lang for i, (lang, _) in truth.items() if found[i][0] and lang]
    assert len(judged) > 100 and sum(judged) >= 0.95 * len(judged)


def test_training_sample_is_the_same_however_rows_are_bounded(spark):
    """A few labelled documents among many without a text: those with the smallest hashes are found."""
    docs = documents(spark, [(i, f"text {i}" if i % 40 == 0 else None, "en") for i in range(8000)])
    hashed = docs.where("text is not null").orderBy(F.xxhash64("doc_id")).select("text").collect()
    for size in (1, 30, 200, 500):
        found = language_id.training_sample(docs, sample_docs=size)
        assert found == [(r["text"], "en") for r in hashed[:size]]


def test_languages_of_odd_texts(spark):
    rows = [(i, ("der und die " if i % 2 else "los que para ") * 20, ("de", "es")[1 - i % 2], None) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "12 - 3!"), (103, "der"), (104, "los que " * 50_000), (105, "漢字", None)]
    docs = documents(spark, rows + [(None, "der", "de", None)] + odd)
    found = by_id(language_id.label_languages(docs, language_id.fit(docs)), "lang")
    assert [found[i] for i in (100, 101, 102, 104)] == ["und", "und", "und", "es"] and found[105] in ("de", "es")
    assert sum(found[i] == lang for i, _, lang, _ in rows) >= 58
    assert language_id.fit(docs.limit(0)) is None
    assert {r["lang"] for r in language_id.label_languages(docs, None).collect()} == {"und"}


def test_a_repeated_id_loses_only_its_text_without_letters(spark):
    docs = documents(spark, [(1, "one two", "en", None), (1, "12", None, None), (2, "12", None, None)])
    assert [r["text"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == ["one two"]


def test_missing_languages_are_filled_in_from_the_text(spark):
    texts = {"de": "der und die ", "es": "los que para "}
    rows = [(i, texts[lang] * 20, lang, None) for i, lang in enumerate(["de", "es"] * 30)]
    missing = [(100 + i, texts[lang] * 15, None, None) for i, lang in enumerate(["de", "es"] * 5)]
    docs = documents(spark, rows + missing + [(200, "12", None, None), (None, "der und", None, None)])
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.schema == docs.schema
    found = {r["doc_id"]: r["lang"] for r in left.collect()}
    assert found == {i: lang for i, _, lang, _ in rows} | {100 + i: ["de", "es"][i % 2] for i in range(10)} | {None: None}


def test_pipeline_keeps_one_document_of_each_group(spark, tmp_path):
    """Made-up documents through all stages: copies and a text without letters go."""
    texts = [prose(i, 120) for i in range(12)]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(50, texts[0], "en", "a"), (51, texts[1] + " more", None, "a"), (52, "1 2", None, "a")]
    documents(spark, rows).select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert not ids & {0, 51, 52} and ids <= {*range(1, 12), 50} and len(ids) >= 9
    assert all(r["decodes"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in found)


def test_unlabelled_documents_with_letters_stay(spark):
    docs = documents(spark, [(1, "one two"), (2, None), (3, ""), (4, "12 - 3!"), (5, "漢字"), (None, "12")])
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} == {None, 1, 5}


def test_gradients_match_small_steps():
    """Backpropagation through time against the loss's change when single weights move."""
    import numpy as np

    draw = np.random.default_rng(2)
    unit = language_id.Unit(draw.standard_normal((257, 6)), draw.standard_normal((2, 6)))
    codes = draw.integers(60, 64, (5, 3))
    codes[3:, 1] = language_id.PAD
    slope = draw.standard_normal((5, 3, 2))
    keep = []
    states = unit.run(codes, keep)
    by_byte, by_state = unit.back(codes, states, keep, slope)
    for weights, grads, at in ((unit.bytes_, by_byte, (61, 1)), (unit.bytes_, by_byte, (62, 5)), (unit.state, by_state, (1, 3))):
        losses = []
        for step in (1e-2, -2e-2):
            weights[at] += step
            losses.append((unit.run(codes) * slope).sum())
        weights[at] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(grads[at], rel=0.02, abs=2e-3)
