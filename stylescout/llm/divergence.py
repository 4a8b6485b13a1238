"""How far the sources of a language differ in the words they use, and by which words.

Every source is a tree over the terms of its language: a leaf is how often the
source has a term, an inner node the counts of a range of terms.  Nodes are
numbered by what they hold, so ranges with equal counts are one node wherever
they stand and whatever source they belong to.  Two sources are compared by going
down both trees at once; a pair of nodes that comes up again is only counted, and
each pair of leaves is priced once.

The terms of a language are dealt out to segments of bounded size, each with the
trees of all sources over its own terms.  What two sources differ by is the sum
over the segments.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 3
# Probabilities are whole numbers of this part, so that every result is exact.
SCALE = 1_000_000_000
TERMS_LISTED = 200

# Terms times sources in one segment; a task holds one segment.
SEGMENT_CELLS = 1 << 21
# Distinct terms per group of documents that a task collects before it hands them on.
HELD_TERMS = 1 << 18

# Letters stay, A to Z as lower case, and so does all beyond ASCII; the rest separates terms.
_TERMS_ONLY = bytes(i | 0x20 if 0x41 <= i <= 0x5A else i if i >= 0x80 or 0x61 <= i <= 0x7A else 0x20 for i in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8; none for a null."""
    return (text or "").encode().translate(_TERMS_ONLY).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` and ``docs`` by ``lang``, ``source`` and ``term``: occurrences, and documents with the term.

    Reads the columns ``lang``, ``source`` and ``text``.  Every group also has a row
    for the empty term, which never occurs.
    """

    def rows(counts: dict[tuple[str, str], Counter], holders: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            words = [b"", *found]
            columns = [
                pa.array([lang] * len(words)), pa.array([source] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(holders[lang, source].__getitem__, found)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = terms(text)
                counts[lang, source].update(words)
                holders[lang, source].update(set(words))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from rows(counts, holders)
                counts.clear()
                holders.clear()
        yield from rows(counts, holders)

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class CountTrees:
    """The trees of several sources over the same terms; equal nodes have one number.

    ``counts`` has a row per source and a column per term.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, dtype=np.int64)
        padded[:, : counts.shape[1]] = counts
        # Leaves are numbered by their count; those beyond the last term hold -1.
        self.leaf_counts, nodes = np.unique(padded, return_inverse=True)
        self.leaves = nodes = nodes.reshape(padded.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # by level, from the lowest on: left and right of each node
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            pairs, nodes_above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // size, pairs % size))
            nodes = nodes_above.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of leaves that sources ``a`` and ``b`` have at one term, and at how many terms."""
        left, right, times = self.roots[a : a + 1], self.roots[b : b + 1], np.ones(1, dtype=np.int64)
        for lower, upper in reversed(self.children):
            size = len(self.leaf_counts) + max(len(c[0]) for c in self.children)
            below = np.concatenate([lower[left] * size + lower[right], upper[left] * size + upper[right]])
            pairs, at = np.unique(below, return_inverse=True)
            times = np.bincount(at, weights=np.concatenate([times, times]), minlength=len(pairs)).astype(np.int64)
            left, right = pairs // size, pairs % size
        return left, right, times


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the difference of two sources: ``(p - q)^2 / q``, rounded down."""
    return (p - q) * (p - q) // q


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    terms_listed: int = TERMS_LISTED,
) -> DataFrame:
    """Per language and source: how far each other source is from it, and the terms it has more of than its language.

    ``part`` is ``pair`` for the first, with the other source as ``item``, and
    ``term`` for the second.  ``value`` is the chi-squared excess of the source's
    term probabilities over the other's, in parts of ``SCALE``; ``rank`` starts at 1
    with the greatest, equal values in order of ``item``.  All other sources are
    listed, and the first ``terms_listed`` terms.

    Probabilities are smoothed by one occurrence of every kept term, and a term is
    kept if ``least_documents`` documents of the language have it.  Null languages,
    sources and texts count as empty strings; a source without terms is compared
    like any other, repeated rows count each, and an empty table gives no rows.
    """
    read = (F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    counts = materialize(term_counts(docs.select(*read)), "term-counts")
    kept = (
        counts.filter("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.count("*").alias("sources"))
        .filter(F.col("docs") >= least_documents)
    )
    kept = materialize(kept.drop("docs"), "kept-terms")
    groups = counts.filter("term = ''").select("lang", "source")
    sizes = counts.join(kept.select("lang", "term"), ["lang", "term"]).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("all_size"))
    groups = materialize(
        groups.join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0, ["size", "terms", "all_size"]), "term-sources"
    )
    # One row per language with its sources: as many as every source's result has rows.
    listed = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"), F.max("terms").alias("terms"), F.max("all_size").alias("all_size")
    )
    segments = F.ceil(F.col("terms") * (F.size("sources") + 1) / F.lit(SEGMENT_CELLS)).cast("long")
    dealt = (
        counts.join(kept.select("lang", "term", "all"), ["lang", "term"])
        .join(listed.select("lang", segments.alias("segments")), "lang")
        .select("lang", F.pmod(F.xxhash64("term"), "segments").alias("segment"), "source", "term", "n", "all")
    )

    def compare(key: tuple, cells: pd.DataFrame, languages: pd.DataFrame) -> pd.DataFrame:
        language = languages.iloc[0]
        names = [s["source"] for s in language["sources"]]
        sizes = [int(s["size"]) for s in language["sources"]] + [int(language["all_size"])]
        column, words = pd.factorize(cells["term"])
        table = np.zeros((len(names) + 1, len(words)), dtype=np.int64)
        table[pd.Index(names).get_indexer(cells["source"]), column] = cells["n"]
        table[-1, column] = cells["all"]
        trees = CountTrees(table)
        whole = [int(c) for c in trees.leaf_counts]
        # Python's integers have no limit; a term's count times the scale may pass 64 bits.
        share = np.array([[1 + SCALE * (c + 1) // (size + int(language["terms"])) for c in whole] for size in sizes], dtype=np.int64)
        real = trees.leaf_counts >= 0
        out = []
        for a in range(len(names)):
            for b in range(a + 1, len(names)):
                left, right, times = trees.leaf_pairs(a, b)
                left, right, times = (x[real[left]] for x in (left, right, times))
                p, q = share[a][left], share[b][right]
                out.append((names[a], "pair", names[b], int((times * excess(p, q)).sum())))
                out.append((names[b], "pair", names[a], int((times * excess(q, p)).sum())))
            own = np.flatnonzero(table[a])
            p, q = share[a][trees.leaves[a][own]], share[-1][trees.leaves[-1][own]]
            own, value = own[p > q], excess(p, q)[p > q]
            if len(own) > terms_listed:
                least = np.partition(value, -terms_listed)[-terms_listed]
                own, value = own[value >= least], value[value >= least]
            best = sorted(zip((-value).tolist(), (words[i].encode() for i in own)))[:terms_listed]
            out += [(names[a], "term", word.decode(), -value) for value, word in best]
        return pd.DataFrame(out, columns=["source", "part", "item", "value"]).assign(lang=language["lang"])[["lang", "source", "part", "item", "value"]]

    places = listed.filter("terms > 0").withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), segments - 1)))
    found = (
        dealt.groupBy("lang", "segment")
        .cogroup(places.groupBy("lang", "segment"))
        .applyInPandas(compare, "lang string, source string, part string, item string, value long")
    )
    # Languages without kept terms have no segment, but their sources are compared all the same.
    names = groups.select("lang", "source")
    others = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    none = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    total = found.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = total.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= terms_listed))
