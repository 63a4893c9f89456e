"""Byte-pair encoding in linear time, and decoding.

Plain byte-pair encoding merges neighbours step by step. Here the ids are found directly: an
Aho-Corasick automaton gives the longest token that starts at each byte, and a token is taken if it
is compatible with the one before, which means that merging their joined bytes ends with just these
two. Else the next shorter token is tried, and where none is left, the token before is given up.
Each place is given up at most once. As every two neighbours are compatible, the result is exactly
what merging gives.

Texts are first split into words, numbers and the like, and each distinct piece is encoded once per
worker. Decoding looks up the bytes of all ids at once in a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitchlab.llm.frames import rows_with_id, unused
from pitchlab.llm.word_ids import slices

# How byte-level tokenizers split texts before merging.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = regex.compile(SPLIT)
MAX_PIECES = 400_000
MAX_PAIRS = 300_000
DECODED_IDS = 1_000_000  # at a time


def byte_names() -> dict[str, int]:
    """The character by which byte-level vocabularies name each byte: printable ones name
    themselves, the others have the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(name: str, names: dict[str, int]) -> bytes:
    return bytes(names[c] for c in name) if all(c in names for c in name) else name.encode()


def uncertain_characters() -> frozenset[str]:
    """Letters and numbers that are newer than Python's own character tables: the tokenizers
    library may know them or not."""
    known = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", known) if unicodedata.category(c) == "Cn")


class Compatible(dict):
    """The table of token pairs: whether two neighbours stay as they are. Pairs are judged when
    first met; the table starts anew beyond ``MAX_PAIRS``."""

    def __init__(self, merges: dict[tuple[int, int], int], parts: dict[int, tuple[int, int]]):
        super().__init__()
        self.merges, self.parts = merges, parts  # rank by pair; pair by the token that it makes
        self.made = {token: merges[pair] for token, pair in parts.items()}

    def judge(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge across the border comes first, going back from the last merges on
        both sides to single bytes. Equal merges happen from left to right."""
        left_until = right_until = before
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_until, left = left_made, self.parts[left][1]
            else:
                right_until, right = right_made, self.parts[right][0]

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        self[pair] = found = self.judge(*pair)
        return found


class ByteBpe(dict):
    """A byte-level tokenizer of the tokenizers library. As a dictionary it holds the ids (as
    bytes, 4 for each) of the pieces met so far.

    With ``specials`` the strings of special tokens inside texts become these tokens, as the
    library does by default; without, they are plain text.
    """

    def __init__(self, tokenizer_json: str, specials: bool = True):
        super().__init__()
        content = json.loads(tokenizer_json)
        model, split, added = content["model"], content["pre_tokenizer"] or {}, content["added_tokens"]
        plain = not (model.get("dropout") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
                     or model.get("ignore_merges") or content["normalizer"])
        if not plain or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("special tokens that take in their surroundings are not supported")
        names, ids = byte_names(), model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        parts = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        if len(parts) < len(pairs) or not all(c in ids for c in names):
            raise ValueError("every byte must be a token, and every other token must have one merge")
        self.compatible = Compatible(merges, parts)
        # A token that merging never makes from its own bytes is not a candidate.
        made = {ids[c] for c in names}
        for token, (a, b) in parts.items():
            if a in made and b in made and self.compatible.judge(a, b, merges[a, b]):
                made.add(token)
        table = [b""] * (max([*ids.values(), *(t["id"] for t in added)]) + 1)
        for name, token in chain(ids.items(), ((t["content"], t["id"]) for t in added)):
            table[token] = token_bytes(name, names)
        self.size = [len(b) for b in table]
        self.sizes = np.array(self.size, np.int32)
        self.begins = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)
        self.data = np.frombuffer(b"".join(table), np.uint8)
        text = {table[t].decode("latin-1"): t for t in made}
        self.automaton = ahocorasick.Automaton()
        for key, token in text.items():
            self.automaton.add_word(key, (token, len(key)))
        self.automaton.make_automaton()
        self.shorter = {t: next((text[key[:i]] for i in range(len(key) - 1, 0, -1) if key[:i] in text), -1)
                        for key, t in text.items()}
        self.uncertain = uncertain_characters()
        self.library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in added} if specials else {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        text, size, last = piece.decode("latin-1"), self.size, len(piece)
        longest = [-1] * (last + 1)
        for end, (token, length) in self.automaton.iter(text):
            longest[end + 1 - length] = token
        taken, dead, at, token = [], bytearray(last + 1), 0, longest[0]
        while at < last:
            while token >= 0 and (dead[at + size[token]] or taken and not self.compatible[taken[-1], token]):
                token = self.shorter[token]
            if token >= 0:
                taken.append(token)
                at += size[token]
                token = longest[at]
            else:  # nothing fits here: the token before is given up for a shorter one
                dead[at] = 1
                token = taken.pop()
                at -= size[token]
        return taken

    def __missing__(self, piece: str) -> bytes:
        if not self.uncertain.isdisjoint(piece):
            raise LookupError(piece)
        if len(self) >= MAX_PIECES:
            self.clear()
        self[piece] = found = np.array(self.merge(piece.encode()), "<i4").tobytes()
        return found

    def _encode_plain(self, text: str) -> bytes:
        try:
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        except LookupError:  # the library itself decides how to split this text
            spans = (text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text))
            return b"".join(np.array(self.merge(piece.encode()), "<i4").tobytes() for piece in spans)

    def encode(self, text: str) -> bytes:
        """The text's ids, as little-endian integers of 4 bytes."""
        if not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.at_special.split(text))

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        found = [self.encode(t) for t in texts]
        return np.frombuffer(b"".join(found), "<i4"), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)

    def decode_batch(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids in a row, each of which ends at one of ``ends``. Ids that don't exist
        have no text; bytes that are not UTF-8 become replacement characters."""
        ids = ids[:ends[-1] if len(ends) else 0]
        exists = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(exists, ids, 0)
        sizes = self.sizes[ids] * exists
        stops = np.cumsum(sizes, dtype=np.int64)
        data = self.data[np.repeat(self.begins[ids] - (stops - sizes), sizes) + np.arange(stops[-1] if len(ids) else 0)]
        cuts = np.concatenate([[0], stops])[np.concatenate([[0], ends])].tolist()
        whole = data.tobytes()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


_encoders: dict[tuple[str, bool], ByteBpe] = {}  # of this Python worker


def worker_encoder(tokenizer_json: str, specials: bool = True) -> ByteBpe:
    """This worker's encoder, which keeps its pieces from task to task."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), specials
    if key not in _encoders:
        _encoders[key] = ByteBpe(tokenizer_json, specials)
    return _encoders[key]


def _shared(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           specials: bool = True) -> DataFrame:
    """``id`` and ``token_ids`` of every row with an id.

    ``tokenizer_path`` is a file of the tokenizers library, of a byte-level tokenizer, that this
    process can open. Null and empty texts have no ids. Rows that repeat an id are each encoded;
    an empty table gives an empty result. For ``specials`` see :class:`ByteBpe`.
    """
    content = _shared(docs, tokenizer_path)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content.value, specials)
        for batch in chain.from_iterable(map(slices, rows)):
            ids, ends = encoder.encode_batch(batch["text"].to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
            yield pa.record_batch({"id": batch["id"], "token_ids": lists})

    texts = rows_with_id(docs, id_col, text=F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return texts.mapInArrow(batches, "id long, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of its ids in a further column ``text_col``, special tokens
    included; null where the ids are null."""
    if unused(tokens, text_col) != text_col:
        raise ValueError(f"there is a column {text_col} already")
    content = _shared(tokens, tokenizer_path)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(content.value)
        for batch in chain.from_iterable(slices(b, DECODED_IDS, pc.list_value_length(b[ids_col])) for b in rows):
            lists = batch[ids_col]
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            texts = [t if there else None for t, there in
                     zip(encoder.decode_batch(ids, ends), lists.is_valid().to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    return tokens.mapInArrow(batches, T.StructType([*tokens.schema.fields, T.StructField(text_col, T.StringType())]))
