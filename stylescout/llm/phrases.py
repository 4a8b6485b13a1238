"""Document fingerprints by locally consistent parsing: equal passages are cut into equal phrases, wherever they stand.

Deterministic coin tossing labels each symbol by the lowest bit in which it
differs from the one before; after a few rounds few labels are left, and a
phrase begins wherever a label is greater than its neighbours.  So cuts depend
on a few symbols around them only.  A phrase is named by a hash of its symbols,
the names are the next level's symbols, and so on.  Two texts that share a
passage thus share the names inside it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .text import let

# Phrases of the third level have about 30 bytes.
LEVELS = 3
# A fingerprint keeps the least phrase name in each of so many classes of names, 16 bits of it.
CLASSES = 64
# Texts are parsed together up to this many bytes, and phrases named in blocks of as many symbols.
BLOCK = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _toss_table(size: int) -> np.ndarray:
    """By previous and own label: twice the lowest differing bit, plus the own value of that bit."""
    before, own = np.indices((size, size), dtype=np.int64)
    differ = before ^ own
    bit = np.bitwise_count((differ & -differ) - 1)
    return np.where(differ == 0, 2 * (size.bit_length() - 1), 2 * bit + (own >> np.minimum(bit, 62) & 1)).astype(np.uint8)


_TOSS = _toss_table(256)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_NAMES = _mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def _labels(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels below 8 that differ between most neighbours; texts begin at ``starts`` and know nothing of each other."""
    if symbols.dtype == np.uint8:
        labels = symbols
        rounds = 4
    else:
        before = np.concatenate([symbols[:1], symbols[:-1]])
        before[starts] = ~symbols[starts]
        differ = symbols ^ before
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = (2 * bit + (symbols >> np.minimum(bit, np.uint64(63)) & np.uint64(1))).astype(np.uint8)
        rounds = 3
    for _ in range(rounds):
        before = np.concatenate([labels[:1], labels[:-1]])
        before[starts] = labels[starts] ^ 1
        labels = _TOSS[before, labels]
    return labels


def _phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases of all texts, and where each text's begin."""
    labels = _labels(symbols, starts)
    first = np.empty(len(symbols), dtype=bool)
    first[1:] = labels[1:] > labels[:-1]
    first[:-1] &= labels[:-1] >= labels[1:]
    last = starts[1:] - 1
    first[last] = labels[last] > labels[last - 1]  # the next text has no say
    first[starts] = True
    begins = np.flatnonzero(first)
    names = np.empty(len(begins), dtype=np.uint64)
    ends = np.append(begins[1:], len(symbols))
    done = 0
    while done < len(begins):
        upto = max(int(np.searchsorted(ends, begins[done] + BLOCK, side="right")), done + 1)
        at, lengths = begins[done:upto] - begins[done], ends[done:upto] - begins[done:upto]
        part = symbols[begins[done] : ends[upto - 1]]
        values = _BYTE_NAMES[part] if part.dtype == np.uint8 else part
        offset = np.arange(len(part)) - np.repeat(at, lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER, dtype=np.uint64))
        names[done:upto] = _mix(np.add.reduceat(values * powers[offset], at) + lengths.astype(np.uint64))
        done = upto
    return names, np.searchsorted(begins, starts)


def _parse(texts: Sequence[bytes], levels: int) -> np.ndarray:
    """A row of ``CLASSES`` numbers for each text, none of them empty; 0 stands for a class without names."""
    sizes = np.array([len(t) for t in texts])
    symbols, starts = np.frombuffer(b"".join(texts), dtype=np.uint8), np.concatenate([[0], np.cumsum(sizes[:-1])]).astype(np.int64)
    for _ in range(levels):
        symbols, starts = _phrases(symbols, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(symbols))))
    cell = owner * CLASSES + (symbols % np.uint64(CLASSES)).astype(np.int64)
    order = np.lexsort([symbols, cell])
    cells, at = np.unique(cell[order], return_index=True)
    table = np.zeros(len(texts) * CLASSES, dtype=np.uint16)
    table[cells] = np.maximum((symbols[order][at] >> np.uint64(8)) & np.uint64(0xFFFF), np.uint64(1))
    return table.reshape(-1, CLASSES)


def fingerprint_table(texts: Sequence[str | None], levels: int = LEVELS) -> np.ndarray:
    """The fingerprints of many texts, one row each; that of an empty or null text is all 0."""
    encoded = [(t or "").encode() for t in texts]
    table = np.zeros((len(texts), CLASSES), dtype=np.uint16)
    group: list[int] = []
    size = 0
    for i, text in enumerate(encoded):
        if text:
            group.append(i)
            size += len(text)
        if group and (size >= BLOCK or i == len(encoded) - 1):
            table[group] = _parse([encoded[k] for k in group], levels)
            group, size = [], 0
    return table


def to_hex(table: np.ndarray) -> list[str]:
    """Each row of a table as a string of hexadecimal digits."""
    return [row.tobytes().hex() for row in table.astype(">u2")]


def fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", levels: int = LEVELS) -> DataFrame:
    """``docs`` with one more column: the fingerprint of each text, the same for equal texts.  Nothing is shuffled.

    An empty or null text has the fingerprint of no phrases.  Rows are looked at
    one by one, so repeated rows and null ids change nothing.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{name: to_hex(fingerprint_table(batch[text_col].tolist(), levels))})

    schema = StructType([*(f for f in docs.schema if f.name != name), StructField(name, StringType())])
    return docs.drop(name).mapInPandas(per_batch, schema)


def likeness(a: Column, b: Column) -> Column:
    """How much of their content two texts share by their fingerprints, from 0 to 1; two texts without any share all."""
    digits, empty = 4, F.lit("0000")
    cell = lambda value, i: F.substring(value, i * digits + 1, F.lit(digits))
    cells = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda i: F.struct(cell(a, i).alias("a"), cell(b, i).alias("b")))
    used = F.filter(cells, lambda c: (c["a"] != empty) | (c["b"] != empty))
    share = lambda u: let(F.size(F.filter(u, lambda c: c["a"] == c["b"])) / F.size(u), lambda jaccard: 2 * jaccard / (1 + jaccard))
    return let(used, lambda u: F.when(F.size(u) == 0, 1.0).otherwise(share(u)))
