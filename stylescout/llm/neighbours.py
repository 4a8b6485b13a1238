"""Nearest neighbours by inner product, found with one bit per dimension.

All vectors are turned by one random rotation, after which their directions are
told well enough by the signs of their coordinates.  Packed into words, those bits
give an estimate of any inner product with a query, once two numbers per vector
have corrected it: its length, and how far its signs point away from it.  The
error of the estimate is known, too.  Only vectors that could still be among the
nearest within that error are looked at in full.

Vectors and queries come in blocks; every block of queries meets every block of
vectors once, as one row of a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Vectors, and queries, in one block.
BLOCK, QUERY_BLOCK = 16384, 2048

# How many standard errors an estimate may be off; beyond that a vector is passed over.
ERRORS = 1.9

# So many times the neighbours asked for are looked at first, to know what the others must reach.
FIRST_LOOK = 12

# Queries are rounded to so many bits a coordinate, to be summed bit by bit.
QUERY_BITS = 4


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random rotation, the same in every task."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return turned * np.sign(np.diag(upper))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    short = np.packbits(bits, axis=-1)
    words = np.zeros((*short.shape[:-1], -(-short.shape[-1] // 8) * 8), dtype=np.uint8)
    words[..., : short.shape[-1]] = short
    return words.view(np.uint64)


class Codes:
    """One-bit codes of some vectors, and what corrects the estimates made with them."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.vectors = vectors
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        turned = (vectors / self.lengths[:, None]) @ turn.T
        self.bits = _packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1).astype(float)
        # The inner product of a direction and its signs: 1 if the signs say it all.
        self.agreement = np.abs(turned).sum(axis=1) / np.sqrt(len(turn))

    def estimates(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The estimated inner products with a rotated query, and their standard errors."""
        size = len(query)
        low, step = query.min(), max(float(np.ptp(query)) / ((1 << QUERY_BITS) - 1), 1e-300)
        levels = np.rint((query - low) / step).astype(np.uint8)
        shared = np.zeros(len(self.bits))
        for bit in range(QUERY_BITS):
            plane = _packed((levels >> bit) & 1)
            shared += np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.uint16) * float(1 << bit)
        # Signs are twice the bits less one, and coordinates are whole steps above the lowest.
        signed = 2 * (step * shared + low * self.ones) - (step * float(levels.sum()) + low * size)
        scale = self.lengths / self.agreement
        spread = np.linalg.norm(query) * np.sqrt(np.maximum(1 - self.agreement**2, 0) / max(size - 1, 1)) + step / np.sqrt(12)
        return signed / np.sqrt(size) * scale, spread * scale

    def nearest(self, query: np.ndarray, turned: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the largest inner products, smaller names first among equals: their places and products."""
        exact = lambda at: (self.vectors[at] * query).sum(axis=1)
        at = np.arange(len(names))
        if len(names) > FIRST_LOOK * k:
            estimate, error = self.estimates(turned)
            surest = np.argpartition(estimate, -FIRST_LOOK * k)[-FIRST_LOOK * k :]
            reached = np.partition(exact(surest), -k)[-k]
            at = np.union1d(surest, np.flatnonzero(estimate + ERRORS * error >= reached))
        products = exact(at)
        best = np.lexsort((names[at], -products))[:k]
        return at[best], products[best]


def _blocks(vectors: DataFrame, number: int) -> DataFrame:
    """The rows of ``name`` and ``vector`` dealt out to a ``number`` of blocks, one row each."""
    block = F.pmod(F.xxhash64("name"), F.lit(number))
    return vectors.groupBy(block.alias("block")).agg(F.collect_list("name").alias("names"), F.collect_list("vector").alias("vectors"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` other rows with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``id_col`` and ``score``, the
    inner product in double precision; equal ones are in order of id.  With fewer
    rows than that all are listed.  Vectors that are null or zero, hold a null or
    non-finite component, or are not as long as most take no part; nor do null
    ids.  An empty table gives no rows.

    Equal vectors are searched once, as the one with the least id.
    """
    vector = F.col("vector")
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    rows = rows.filter(F.size("vector") == size)
    alike = rows.groupBy("vector").agg(F.min("id").alias("name"), F.max("asks").alias("asks"))
    alike = materialize(alike, "distinct-vectors")
    n_vectors, n_asked = alike.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(-(-n_vectors // BLOCK), 1), max(-(-n_asked // QUERY_BLOCK), 1)
    asked = _blocks(alike.filter("asks"), query_blocks).toDF("by", "asking", "asked")
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    met = _blocks(alike, blocks).withColumn("by", each(query_blocks)).join(asked.withColumn("block", each(blocks)), ["block", "by"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size, seed)
        table = lambda column: column.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                names, asking = (row.column(c).flatten() for c in ("names", "asking"))
                codes, order = Codes(table(row.column("vectors")), turn), np.argsort(np.argsort(names.to_numpy()))
                queries = table(row.column("asked"))
                found = [codes.nearest(q, t, order, k + 1) for q, t in zip(queries, queries @ turn.T)]
                yield pa.RecordBatch.from_arrays(
                    [
                        asking.take(pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found]))),
                        names.take(pa.array(np.concatenate([at for at, _ in found]))),
                        pa.array(np.concatenate([products for _, products in found])),
                    ],
                    ["asking", "name", "score"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    found = met.select("names", "vectors", "asking", "asked").mapInArrow(search, f"asking {id_type}, name {id_type}, score double")

    def first(df: DataFrame, by: str, order: list, n: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int")).filter(F.col("rank") <= n)

    # One neighbour more than asked for, since a row finds itself; of equal vectors no more can matter.
    named = materialize(rows.join(alike.select("vector", "name"), "vector").select("id", "name", "asks"), "vector-names")
    best = first(found, "asking", [F.col("score").desc(), "name"], k + 1).drop("rank")
    each = best.join(first(named, "name", ["id"], k + 1).select("name", "id"), "name")
    each = first(each, "asking", [F.col("score").desc(), "id"], k + 1).select("asking", "id", "score")
    others = each.join(named.filter("asks").select(F.col("name").alias("asking"), F.col("id").alias("query_id")), "asking").filter("id <> query_id")
    ranked = first(others, "query_id", [F.col("score").desc(), "id"], k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
