"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint holds, for each bit, the majority over the hashes of the document's word shingles.
To find fingerprints that differ in at most ``max_bits`` bits without comparing all pairs, the
64 bits are cut into just enough segments that one of them differs in at most one bit. For
every segment and every bit of it, the segment with that bit left out is an index key; two
fingerprints that are close share at least one key, so an equality join finds every pair, and the
full distance is checked in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.components import connected_components
from pitchlab.llm.frames import chosen_rows, rows_with_id, stored

BITS = 64
SEED = 42
# For each value of a byte, its bits from the lowest to the highest.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number.

    A-Z count as a-z. Words are runs of bytes other than space and the control characters 9 to
    13; every run of ``shingle_words`` words is hashed by XXH64, repeats included. A shorter
    text is one shingle. A null text or one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]
    by_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def text_hash(text: Column) -> Column:
    """Tells apart different texts of rows that repeat an id."""
    return F.xxhash64(text.cast("string"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id``, ``text_hash`` (see :func:`text_hash`) and ``fingerprint`` (long, the 64 bits in two's
    complement) of every row with an id."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "text_hash": batch["text_hash"],
                                   "fingerprint": pa.array(np.array(prints, np.uint64).view(np.int64))})

    texts = rows_with_id(docs, id_col, text=docs[text_col].cast("string").cast("binary"),
                         text_hash=text_hash(docs[text_col]))
    return texts.mapInArrow(batches, "id long, text_hash long, fingerprint long")


def segment_masks(max_bits: int) -> list[int]:
    """Bit masks of the fewest segments of which one differs in at most one bit whenever two
    fingerprints differ in at most ``max_bits``."""
    count = max_bits // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of ids from ``prints`` (id, fingerprint; one row per fingerprint) whose
    fingerprints differ in at most ``max_bits`` bits, each pair once.

    Every fingerprint has a row in the index for each of its bits. Spark's size estimate leaves this
    out, so the join is told to sort and merge, or the index might be sent through the driver.
    """
    masks = segment_masks(max_bits)
    variants = [
        F.struct(F.lit(bit).alias("bit"),
                 F.col("fingerprint").bitwiseAND(_signed(mask & ~(1 << bit))).alias("rest"))
        for mask in masks for bit in range(BITS) if mask >> bit & 1
    ]
    index = prints.select("id", "fingerprint", F.explode(F.array(*variants)).alias("key")).select(
        "id", "fingerprint", "key.bit", "key.rest")
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Close fingerprints may share several keys. The pair is taken at the first: in the first
    # segment that differs in at most one bit, at that bit, or at the lowest one if none differs.
    first_key = F.lit(False)
    for i, mask in enumerate(masks):
        lowest = (mask & -mask).bit_length() - 1
        within = F.col("a.bit").between(lowest, mask.bit_length() - 1)
        equal = differing.bitwiseAND(_signed(mask)) == 0
        first = within & (~equal | (F.col("a.bit") == lowest))
        for earlier in masks[:i]:
            first &= F.bit_count(differing.bitwiseAND(_signed(earlier))) > 1
        first_key |= first
    return a.join(b.hint("merge"), (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(differing) <= max_bits) & first_key
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate documents: ``id``, ``text_hash``, ``fingerprint`` (long),
    ``component_id``, the smallest id reachable over links of at most ``max_bits`` differing bits
    (its own if none), and ``kept``, whether the row has the group's first id and text.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows without an id
    are left out; a repeated row is listed as often as it occurs, and different texts of one id
    are not linked by it. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # One row per fingerprint: equal ones are linked without pairing them.
    first = F.min(F.struct("id", "text_hash")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    links = close_pairs(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
    groups = connected_components(links).toDF("fingerprint", "component")
    named = stored(distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "named-fingerprints")
    firsts = stored(named.groupBy("component").agg(F.min("first").alias("first")), "first-documents")
    reached = stored(named.drop("first").join(firsts, "component").drop("component"), "reached-fingerprints")
    return prints.join(reached, "fingerprint").select(
        "id", "text_hash", "fingerprint", F.col("first.id").alias("component_id"),
        (F.struct("id", "text_hash") == F.col("first")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.
    Rows that repeat an id are judged by their own texts. Rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    return chosen_rows(docs, id_col, text_hash(docs[text_col]), found.select(
        "id", F.col("text_hash").alias("key"), "kept"))
