"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits, found by multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .groups import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
# Shingle hashes are counted in blocks of this many, so that memory stays bounded for any text.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text in UTF-8: each bit is the majority of that bit over the shingles' hashes.

    A to Z count as lower case.  A shorter text is one shingle, one without words has the fingerprint 0.
    """
    # On bytes, lower() changes A to Z only and split() cuts at the space and at tab to carriage return.
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = [length + i for i, length in enumerate(accumulate(map(len, found)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + BLOCK], last[at : at + BLOCK])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` of every row; a null text has no words."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            values = pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "fingerprint"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _segments(fingerprints_known: int, max_bits: int) -> int:
    """Into how many segments fingerprints are cut: each about as wide as the logarithm of their number."""
    return min(max(round(BITS / math.log2(max(fingerprints_known, 2))), 2), max(max_bits, 2))


def near_pairs(nodes: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    Of ``segments`` disjoint segments, one differs in at most ``max_bits //
    segments`` bits.  So each fingerprint is filed under its segments, and looks
    up the small Hamming ball around each of them; what it finds there is
    compared over all bits within the join.
    """
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    signed = lambda value: value - (1 << BITS) if value >> (BITS - 1) else value
    tables = []
    for low, high in zip(edges, edges[1:]):
        ball = [signed(sum(1 << b for b in flips)) for r in range(max_bits // segments + 1) for flips in combinations(range(low, high), r)]
        tables.append((signed(sum(1 << b for b in range(low, high))), ball))

    def in_segment(i: int, flips: list[int]) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(tables[i][0]))
        return F.transform(F.lit(flips), lambda flip: F.struct(F.lit(i).alias("segment"), own.bitwiseXOR(flip).alias("key")))

    def keys(balls: bool) -> Column:
        return F.flatten(F.array(*(in_segment(i, ball if balls else [0]) for i, (_, ball) in enumerate(tables))))

    filed = nodes.select(F.col("fingerprint").alias("b"), F.explode(keys(False)).alias("at")).select("b", "at.*")
    asked = nodes.select(F.col("fingerprint").alias("a"), F.explode(keys(True)).alias("at")).select("a", "at.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (asked["segment"] == filed["segment"]) & (asked["key"] == filed["key"])
    return asked.join(filed, same & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per input row: its fingerprint and ``component_id``, the least id that links of near fingerprints reach.

    Copies share one fingerprint and are linked through it, never pair by pair.
    Texts without words, nulls among them, share the fingerprint 0.  Null ids are
    never a group's least unless it has no other.
    """
    rows = checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = checkpoint(rows.groupBy("fingerprint").agg(F.min("id").alias("least")))
    links = near_pairs(nodes, max_bits, _segments(nodes.count(), max_bits))
    rooted = nodes.join(connected_components(links), nodes["fingerprint"] == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    leaders = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(leaders, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that have the least id of their near-duplicates; options are those of ``near_duplicates``.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **options)
    others = groups.filter(groups[id_col] != groups["component_id"]).select(groups[id_col].alias("_other")).distinct()
    return docs.join(others, docs[id_col] == others["_other"], "left_anti")
