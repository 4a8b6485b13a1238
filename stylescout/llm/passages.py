"""Repeated passages of 50 words or more: suffixes grouped by prefix, and followed down to the depth that counts.

Every word begins a suffix of its text.  In a tree of all suffixes, an inner
node at a depth of 50 words is a passage that begins in several places, and the
suffixes below it say where.  The tree is built in parts, by prefix:

1. Of the suffixes, those that begin at the least of 26 neighbouring 25-word
   hashes are looked at first.  Every passage of 50 words has one in it, and
   equal passages have the same.
2. A prefix of 25 words that occurs in one document only ends the tree there.
   Under the others, each 50-word passage around the prefix is a node.
3. The least document under a node keeps the passage; the others lose it.

Nodes are named by hashes of what leads to them, since no task holds all texts;
groups are aggregated before they move, so one passage may stand in any share of
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint, materialize
from .joins import broadcast_if_below

PASSAGE_WORDS = 50

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, dtype=np.uint64)]))


class Passages:
    """The hashes of all runs of ``passage`` words of a text, and of their prefixes."""

    def __init__(self, passage: int):
        self.passage, self.prefix = passage, passage // 2
        self.powers = self.inverses = np.empty(0, dtype=np.uint64)

    def _runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        """A hash of every run of ``length`` words, from running sums of word hashes times powers."""
        n = len(sums) - length
        value = (sums[length:] - sums[:n]) * self.inverses[:n]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(32))

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """By first word of each passage: the hash of the prefix that stands for it, and its own."""
        words = (text or "").encode().split()
        if len(words) < self.passage:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        if len(words) >= len(self.powers):
            self.powers, self.inverses = _powers(_BASE, 2 * len(words)), _powers(_INVERSE, 2 * len(words))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * self.powers[: len(words)], dtype=np.uint64)])
        prefixes, passages = self._runs(sums, self.prefix), self._runs(sums, self.passage)
        # The least prefix in each passage, by halving: the least of spans of 1, 2, 4, ... prefixes.
        span, width, least = self.passage - self.prefix + 1, 1, prefixes
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(passages)], least[span - width :][: len(passages)])
        return least.view(np.int64), passages.view(np.int64)


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``id`` and ``starts``: the words at which passages begin that a document with a smaller id has too.

    ``docs`` has the columns ``id`` and ``text``.
    """
    id_type = _type(docs, "id")

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = Passages(passage)
        for batch in batches:
            found = [np.unique(read.of(text)[0]) for text in batch["text"]]
            yield pd.DataFrame({"prefix": np.concatenate([*found, np.empty(0, np.int64)]), "id": batch["id"].repeat([len(f) for f in found])})

    suffixes = materialize(docs.mapInPandas(prefixes, f"prefix long, id {id_type}"), "passage-prefixes")
    branches = suffixes.groupBy("prefix").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    followed = checkpoint(suffixes.join(branches.select("prefix"), "prefix").groupBy("id").agg(F.collect_set("prefix").alias("prefixes")))
    followed = broadcast_if_below(followed, 8 * F.size("prefixes") + 32)

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = Passages(passage)
        for batch in batches:
            for name, text, shared in zip(batch["id"], batch["text"], batch["prefixes"]):
                prefix, node = read.of(text)
                at = np.flatnonzero(np.isin(prefix, np.asarray(shared, dtype=np.int64)))
                yield pd.DataFrame({"prefix": prefix[at], "node": node[at], "id": name, "start": at.astype(np.int32)})

    nodes = materialize(
        docs.join(followed, "id").select("id", "text", "prefixes").mapInPandas(below, f"prefix long, node long, id {id_type}, start int"), "passage-nodes"
    )
    firsts = nodes.groupBy("prefix", "node").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return nodes.join(firsts, ["prefix", "node"]).filter("id > first").groupBy("id").agg(F.collect_list("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE_WORDS) -> DataFrame:
    """One row per input row: its words that no passage of an earlier document covers, joined by single spaces.

    A passage is ``passage`` consecutive words; earlier means a smaller id.  Which
    words go is decided on the texts as given.  A null text has no words, a text
    shorter than a passage stays whole, and rows that share an id are one
    document, in which nothing is removed for the sake of the others.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    repeats = checkpoint(repeated_passages(rows.filter("id is not null"), passage))
    repeats = broadcast_if_below(repeats, 4 * F.size("starts") + 32)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                kept = words
                if starts is not None and len(words) >= passage:
                    change = np.zeros(len(words) + 1, dtype=np.int32)
                    begins = np.unique(starts)
                    begins = begins[begins <= len(words) - passage]
                    change[begins] += 1
                    change[begins + passage] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"]).assign(id=batch["id"].values)[["id", "n_words", "n_removed", "kept_text"]]

    joined = rows.join(repeats, "id", "left").select("id", "text", "starts")
    result = joined.mapInPandas(cut, f"id {_type(rows, 'id')}, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)
