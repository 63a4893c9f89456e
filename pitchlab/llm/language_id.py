"""Language identification by a small recurrent network over bytes.

A gated recurrent unit reads a text's UTF-8 bytes forwards, another one backwards, and together
they give every position a probability for each language; a document's probabilities are the
means over all its positions. Texts are read in windows, whole and in parallel. The network is
trained in NumPy by backpropagation through time on windows from a bounded sample of labelled
documents; applying it is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id

WINDOW = 128
HIDDEN = 8
SAMPLE_DOCS = 6000
UNKNOWN = "und"
PAD = 256  # stands for bytes beyond the end of a text


@dataclass
class Unit:
    """One gated recurrent unit. ``bytes_`` holds, for every byte, its share of the update gate,
    the reset gate and the candidate state; ``state`` that of the state before."""

    bytes_: np.ndarray  # (257, 3 * hidden)
    state: np.ndarray  # (hidden, 3 * hidden)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states after each of the steps ``codes`` (steps, windows). Padding leaves the
        state as it is. What the way back needs is added to ``keep``."""
        size = len(self.state)
        states = np.zeros((len(codes) + 1, codes.shape[1], size), np.float32)
        own = np.empty((codes.shape[1], 3 * size), np.float32)
        padded = (codes == PAD).any(1)
        for t, code in enumerate(codes):
            before = states[t]
            np.take(self.bytes_, code, 0, out=own, mode="clip")
            past = before @ self.state
            gates = own[:, :2 * size] + past[:, :2 * size]
            gates *= 0.5  # the logistic function by way of tanh
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :size], gates[:, size:]
            if padded[t]:
                update[code == PAD] = 1
            new = reset * past[:, 2 * size:]
            new += own[:, 2 * size:]
            np.tanh(new, out=new)
            after = np.subtract(before, new, out=states[t + 1])
            after *= update
            after += new
            if keep is not None:
                keep.append((update, reset, new, past[:, 2 * size:]))
        return states[1:]

    def back(self, codes: np.ndarray, states: np.ndarray, keep: list, slope: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gradients of ``bytes_`` and ``state``, from the loss's slope at every state."""
        size, steps = len(self.state), len(codes)
        by_byte, by_state = np.zeros_like(self.bytes_), np.zeros_like(self.state)
        later = np.zeros_like(states[0])
        for t in reversed(range(steps)):
            update, reset, new, past = keep[t]
            before = states[t - 1] if t else np.zeros_like(states[0])
            down = slope[t] + later
            real = (codes[t] != PAD)[:, None]
            d_new = down * (1 - update) * (1 - new * new)
            d_update = down * (before - new) * update * (1 - update) * real
            d_reset = d_new * past * reset * (1 - reset)
            inputs = np.concatenate([d_update, d_reset, d_new], 1)
            recurrent = np.concatenate([d_update, d_reset, d_new * reset], 1)
            order = np.argsort(codes[t], kind="stable")
            seen, first = np.unique(codes[t][order], return_index=True)
            by_byte[seen] += np.add.reduceat(inputs[order], first)
            by_state += before.T @ recurrent
            later = down * update + recurrent @ self.state.T
        return by_byte, by_state


@dataclass
class Network:
    """The two units and the layer that turns their states into languages."""

    languages: list[str]
    forward: Unit
    backward: Unit
    out: np.ndarray  # (2 * hidden, languages)
    bias: np.ndarray

    def probabilities(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        """For windows ``codes`` (steps, windows), the probabilities (languages, steps, windows)
        at each position, and the states of both units."""
        ahead, behind = keep or (None, None)
        states = self.forward.run(codes, ahead), self.backward.run(codes[::-1], behind)[::-1]
        size = len(self.forward.state)
        scores = sum(w.T @ s.reshape(-1, size).T for w, s in zip((self.out[:size], self.out[size:]), states))
        scores += self.bias[:, None]
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores.reshape(-1, *codes.shape), states

    def predict(self, texts: list[bytes], rows: int = 2048) -> np.ndarray:
        """Each text's mean probabilities over all its bytes; zeros for an empty text."""
        total = np.zeros((len(texts), len(self.languages)))
        codes, owner = windows(texts)
        for at in range(0, len(codes), rows):
            part = np.ascontiguousarray(codes[at:at + rows].T, np.int64)
            found = self.probabilities(part)[0]
            found *= part != PAD
            np.add.at(total, owner[at:at + rows], found.sum(1).T)
        return total / np.maximum([len(t) for t in texts], 1).reshape(-1, 1)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows (one per row, the last of a text padded), and the number of the
    text to which each belongs."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    codes = np.full((counts.sum(), WINDOW), PAD, np.int16)
    flat, at = codes.reshape(-1), 0
    for text, count in zip(texts, counts.tolist()):
        flat[at:at + len(text)] = np.frombuffer(text, np.uint8)
        at += count * WINDOW
    return codes, np.repeat(np.arange(len(texts)), counts)


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = 150, batch: int = 256,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fits a network to labelled texts with Adam. Languages weigh alike, however many texts they
    have. The same texts in the same order give the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    codes, owner = windows(texts)
    truth = np.array([languages.index(x) for x in labels])[owner]
    by_language = [np.flatnonzero(truth == i) for i in range(len(languages))]
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    net = Network(languages, *(Unit(draw(PAD + 1, 3 * hidden), draw(hidden, 3 * hidden)) for _ in range(2)),
                  draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.forward.bytes_, net.forward.state, net.backward.bytes_, net.backward.state, net.out, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [x for x in by_language if len(x)]
    for step in range(1, steps + 1) if by_language else ():
        picked = np.array([rng.choice(by_language[i]) for i in rng.integers(len(by_language), size=batch)])
        part, keep = codes[picked].T.astype(np.int64), ([], [])
        found, states = net.probabilities(part, keep)
        slope = found.transpose(1, 2, 0).copy()
        slope[:, np.arange(batch), truth[picked]] -= 1
        slope *= (part != PAD)[:, :, None] / np.float32((part != PAD).sum())
        down = slope @ net.out.T
        flat = slope.reshape(-1, len(languages))
        grads = [
            *net.forward.back(part, states[0], keep[0], down[:, :, :hidden]),
            *net.backward.back(part[::-1], states[1][::-1], keep[1], down[::-1, :, hidden:]),
            np.concatenate([s.reshape(-1, hidden).T @ flat for s in states]), flat.sum(0)]
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
        speed = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, mean, square in zip(weights, grads, means, squares):
            g = g * min(1, 1 / max(norm, 1e-9))
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """(text, language) of at most ``sample_docs`` labelled documents, chosen by a hash of their ids:
    of each, a few hundred characters from a place that the hash also sets.

    A bound on the hash, set from the number of labelled rows, lets about half as many again
    through before the exact choice, so that tasks don't each send a sample of their own. It is
    raised if too many of the rows below it have no text.
    """
    size = 3 * WINDOW
    rows = rows_with_id(docs, id_col, text=docs[text_col].cast("string"), lang=docs[lang_col].cast("string"))
    labelled = rows.where("lang is not null")
    begin = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - size, F.lit(1))).cast("int") + 1
    sample = labelled.where(F.length("text") > 0).select(
        F.xxhash64("id").alias("order"), "id", F.substring(F.col("text"), begin, F.lit(size)).alias("text"), "lang")
    share = 1.5 * sample_docs / max(labelled.count(), 1)
    while True:
        below = sample if share >= 1 else sample.where(F.col("order") < int((share - 0.5) * 2**64))
        picked = below.orderBy("order", "id", "lang", "text").limit(sample_docs).collect()
        if share >= 1 or len(picked) == sample_docs:
            return [(r["text"], r["lang"]) for r in picked]
        share *= 4


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_docs: int = SAMPLE_DOCS) -> Network | None:
    """A network trained on a :func:`training_sample` of ``docs``; None if no row has both a text and
    a language."""
    picked = training_sample(docs, id_col, text_col, lang_col, sample_docs)
    return train([text.encode() for text, _ in picked], [lang for _, lang in picked]) if picked else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def label_languages(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``lang`` (the likeliest language of the whole text) and ``score`` (its
    probability) of every row with an id.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there
    is no network. Rows that repeat an id are each labelled by their own text.
    """
    text = docs[text_col].cast("string")
    rows = rows_with_id(docs, id_col, text=F.when(has_letter(text), text).cast("binary"))
    if network is None:
        return rows.select("id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], object)
        for batch in parts:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            found = network.predict(texts)
            best = np.where([len(t) > 0 for t in texts], found.argmax(1), len(network.languages))
            score = np.minimum(found.max(1), 1.0)
            yield pa.record_batch({"id": batch["id"], "lang": pa.array(names[best], pa.string()), "score": score})

    return rows.mapInArrow(batches, "id long, lang string, score double")
