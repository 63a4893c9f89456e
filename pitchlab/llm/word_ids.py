"""Token ids of many texts by encoding each distinct word once.

Words repeat so often that most of a tokenizer's work on a corpus is repetition. Where a
tokenizer never joins characters across a space, the ids of a text are those of its words in
turn, and this table of words already seen supplies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIds:
    """Remembers the ids of up to ``max_words`` words with ``max_bytes`` in all; beyond that it starts
    anew, which costs time but changes no result.

    ``encode`` takes distinct words and returns the ids of all of them in a row and the number of
    ids of each. It gets up to ``at_once`` words per call, so that memory stays bounded. The words
    themselves are kept as an Arrow array, which takes a tenth of what a dictionary would.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_words: int = 1_000_000,
                 at_once: int = 20_000, max_bytes: int = 64 << 20):
        self.encode, self.max_words, self.at_once, self.max_bytes = encode, max_words, at_once, max_bytes
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.first, self.count = (np.zeros(0, np.int32) for _ in range(3))

    def _learn(self, new: pa.Array) -> None:
        found = [self.encode(new.slice(i, self.at_once).to_pylist()) for i in range(0, len(new), self.at_once)]
        count = np.concatenate([c for _, c in found]).astype(np.int32)
        self.first = np.concatenate([self.first, (len(self.ids) + np.cumsum(count) - count).astype(np.int32)])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, *(ids.astype(np.int32) for ids, _ in found)])
        self.known = pa.concat_arrays([self.known, new])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and the number of ids of each."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.string())
        if len(self.known) > self.max_words or self.known.nbytes > self.max_bytes:
            self.forget()
        at = pc.index_in(distinct, value_set=self.known)
        new = at.is_null().to_numpy(zero_copy_only=False)
        at = at.fill_null(0).to_numpy().astype(np.int64)
        if new.any():
            at[new] = len(self.known) + np.arange(new.sum())
            self._learn(distinct.filter(pa.array(new)))
        at = at[coded.indices.to_numpy()] if len(at) else at
        count = self.count[at]
        ends = np.cumsum(count)
        place = np.repeat(self.first[at] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[place], count


def per_text(offsets: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Where each text's ids begin and end, from where its words do and the words' id counts."""
    total = np.concatenate([[0], np.cumsum(count)])
    return total[offsets - offsets[0]]


def slices(batch: pa.RecordBatch, max_size: int = 8 << 20, sizes: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``max_size`` each, where rows have the given
    ``sizes`` or else the bytes of their ``text``."""
    sizes = pc.binary_length(batch["text"]) if sizes is None else sizes
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy().astype(np.int64)) // max_size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)
