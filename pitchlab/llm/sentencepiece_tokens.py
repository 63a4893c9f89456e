"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read as the protobuf it is, and its parts are rebuilt: the normaliser, the space
marker, the merges of a BPE model or the scores of a unigram model, and the byte fallback. Texts
are encoded in batches on several threads. What the rebuilt tokenizer returns is held against the
sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from pitchlab.llm.frames import rows_with_id
from pitchlab.llm.word_ids import WordIds, per_text, slices

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6  # kinds of pieces
UNIGRAM, BPE = 1, 2  # kinds of models
LINE_WORDS = 1000
# Bytes of text and new words that are encoded at a time: both tokenizers' results are held at once.
TEXT_BYTES = 2 << 20
NEW_WORDS = 5000


def read_model(data: bytes) -> sentencepiece_model_pb2.ModelProto:
    """The parsed content of a SentencePiece model file."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(data)
    return model


def rebuild(data: bytes) -> Tokenizer:
    """A tokenizer of the tokenizers library that encodes and decodes as the model file says."""
    proto = read_model(data)
    trainer, norm = proto.trainer_spec, proto.normalizer_spec
    if trainer.model_type == UNIGRAM:
        scores = [(p.piece, p.score) for p in proto.pieces]
        model = models.Unigram(scores, unk_id=trainer.unk_id, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(proto.pieces)}
        scores = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        # A piece may be made from any two others that spell it; the best score merges first.
        merges = [(-score, ids[piece[:i]], ids[piece[i:]], (piece[:i], piece[i:]))
                  for piece, score in scores.items() for i in range(1, len(piece))
                  if piece[:i] in scores and piece[i:] in scores]
        model = models.BPE(ids, [m[3] for m in sorted(merges)], unk_token=proto.pieces[trainer.unk_id].piece,
                           fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = []
    if norm.precompiled_charsmap:
        steps.append(normalizers.Precompiled(norm.precompiled_charsmap))
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if norm.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.add_tokens([AddedToken(p.piece, normalized=True) for p in proto.pieces if p.type == USER_DEFINED])
    strip = [decoders.Strip(" ", 1, 0)] if norm.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *strip])
    return tokenizer


class Encoder:
    """Encodes texts with a rebuilt model and checks the ids and their decoding. If it isn't
    ``checked``, the sentencepiece library alone encodes, and all texts pass for decodable."""

    def __init__(self, data: bytes, checked: bool = True, max_words: int = 500_000):
        proto = read_model(data)
        self.checked = checked
        norm = proto.normalizer_spec
        self.rebuilt = rebuild(data)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        # Whether a word's ids never depend on what stands beyond the spaces around it.
        self.by_word = norm.add_dummy_prefix and not norm.precompiled_charsmap and not any(
            SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.starts_word = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        self.altered: set[str] = set()  # words that decoding doesn't give back
        self.words = WordIds(self._encode_words, max_words, NEW_WORDS)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        if not self.checked:
            return self.original.encode(texts, num_threads=1)
        found = [e.ids for e in self.rebuilt.encode_batch_fast(texts, add_special_tokens=False)]
        for text, ids, wanted in zip(texts, found, self.original.encode(texts, num_threads=1)):
            if ids != wanted:
                raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:200]!r}")
        return found

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        texts = [" ".join(line) for line in lines]
        encoded = self._ids(texts)
        decoded = self.rebuilt.decode_batch(encoded, skip_special_tokens=False) if self.checked else texts
        for line, text, back in zip(lines, texts, decoded):
            if back != text:
                ids = self._ids(line)
                self.altered.update(w for w, b in zip(line, self.rebuilt.decode_batch(ids)) if b != w)
        ids = np.concatenate([np.array(e, np.int32) for e in encoded])
        return ids, np.diff(np.append(np.flatnonzero(self.starts_word[ids]), len(ids)))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of each text, and whether they decode to the same text. Texts are not null."""
        # Spaces at the ends or in a row join into pieces of their own, so that such texts are
        # encoded as a whole.
        whole = pc.or_(pc.match_substring_regex(texts, "^ | $|  |▁"), pc.equal(pc.binary_length(texts), 0))
        if not self.by_word:
            whole = pa.array(np.ones(len(texts), bool))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        flat = words.flatten()
        empty = pc.equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
        ids, count = self.words.look_up(flat.filter(pa.array(~empty)))
        counts = np.zeros(len(flat), np.int64)
        counts[~empty] = count
        ends = per_text(words.offsets.to_numpy(), counts)
        same = np.ones(len(texts), bool)
        if self.altered:
            altered = pc.is_in(flat, pa.array(sorted(self.altered))).to_numpy(zero_copy_only=False)
            same = np.diff(per_text(words.offsets.to_numpy(), altered.astype(np.int64))) == 0
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(rows):
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(same)
        given = texts.take(pa.array(rows)).to_pylist()
        encoded = self._ids(given)
        for row, text, back in zip(rows, given, self.rebuilt.decode_batch(encoded, skip_special_tokens=False)):
            same[row] = back == text
        own = dict(zip(rows.tolist(), encoded))
        lists = [np.array(own[i], np.int32) if i in own else ids[ends[i]:ends[i + 1]] for i in range(len(texts))]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists))), pa.array(same)


_encoders: dict[int, Encoder] = {}  # of this Python worker, by the model's hash


def worker_encoder(data: bytes, threads: int = 2) -> Encoder:
    """This worker's encoder, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    if hash(data) not in _encoders:
        _encoders[hash(data)] = Encoder(data)
    return _encoders[hash(data)]


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
           threads: int = 2) -> DataFrame:
    """``id``, ``token_ids`` and ``decodes`` (whether the ids decode to the same text) of every
    row with an id.

    ``model_path`` is a SentencePiece model file that this process can open; its content is sent
    along with the tasks. Null and empty texts have no ids. No begin or end ids are added. Rows
    that repeat an id are each encoded.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value, threads)
        for batch in chain.from_iterable(slices(r, TEXT_BYTES) for r in rows):
            ids, same = encoder.encode(batch["text"])
            yield pa.record_batch({"id": batch["id"], "token_ids": ids, "decodes": same})

    texts = rows_with_id(docs, id_col, text=F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return texts.mapInArrow(batches, "id long, token_ids array<int>, decodes boolean")


def decode(tokens: DataFrame, model_path: str, id_col: str = "id", ids_col: str = "token_ids",
           threads: int = 2) -> DataFrame:
    """``id`` and ``text`` of every row with an id; null where the ids are null."""
    with open(model_path, "rb") as file:
        model = tokens.sparkSession.sparkContext.broadcast(file.read())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_encoder(model.value, threads).rebuilt
        for batch in rows:
            ids = batch["token_ids"].to_pylist()
            texts = tokenizer.decode_batch([x or [] for x in ids], skip_special_tokens=True)
            yield pa.record_batch({"id": batch["id"], "text": pa.array(
                [None if x is None else t for x, t in zip(ids, texts)], pa.string())})

    return rows_with_id(tokens, id_col, token_ids=ids_col).mapInArrow(batches, "id long, text string")
