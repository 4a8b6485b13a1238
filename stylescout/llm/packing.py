"""Packing documents into training sequences of bounded length, in order, with little padding and few broken sentences."""

from __future__ import annotations

import gc
from collections import deque
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_MARK = (2).to_bytes(4, "little")

# What a cut costs, in tokens of padding: none between documents, little between sentences, more within one.
SENTENCE_CUT, OTHER_CUT = 8, 256

# Sequences are chosen for about this many tokens at a time; memory does not grow with a partition.
STRETCH = 1 << 20

# Marks that are tokens apart from the word before them.
MARKS = b".,;:!?*#$%&|"

# Known words per Python worker; beyond it the memory starts anew.
KNOWN_WORDS = 1_200_000


class WordTokens:
    """Token ids by word, as bytes, for tokenizers that ignore case and never join tokens across white space.

    Words repeat far more often than texts, so each is tokenized once.  New words
    go to the tokenizer many at a time, as one text, and come apart at the tokens
    that end a word.  A word with marks behind it is put together from both.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ends_sentence = np.zeros(len(self.ends_word), dtype=bool)
        self.ends_sentence[np.frombuffer(b"".join(self._ids([*".!?"], False)), dtype="<u4")] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, words: list[str], one_end: bool) -> list[bytes]:
        """The ids of each word; ``one_end`` tells that only its last token ends a word."""
        size = 128 if one_end else 1
        groups = [words[i : i + size] for i in range(0, len(words), size)]
        found: list[bytes] = []
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, dtype="<u4")
            cuts = [4 * len(ids)]
            if one_end:
                cuts = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(cuts) == len(group) and cuts[-1] == 4 * len(ids):
                raw = ids.tobytes()
                found += [raw[a:b] for a, b in zip([0, *cuts], cuts)]
            else:  # normalizing broke up a letter
                found += self._ids(group, False)
        return found

    def learn(self, words: set[bytes]) -> None:
        """Tokenize those of ``words`` that are new."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, whole, marked = self.known, set(), []
        for word in words.difference(known):
            bare = word.rstrip(MARKS)
            # Behind any other sign, marks would be one run with it.
            if len(bare) < len(word) and (bare[-1:].isalnum() or bare[-1:] > b"\x7f" and bare.decode()[-1].isalpha()):
                marks = word[len(bare) :]
                marked.append((word, bare, marks))
                whole.add(bare)
                whole.add(marks)
            else:
                whole.add(word)
        self._tokenize(whole.difference(known))
        known.update([(word, known[bare] + known[marks]) for word, bare, marks in marked])

    def _tokenize(self, new: set[bytes]) -> None:
        if not new:
            return
        every = b" ".join(new).decode().split(" ")
        for one_end in (True, False):
            some = [w for w in every if w.isalpha() == one_end]
            self.known.update(zip(" ".join(some).encode().split(b" "), self._ids(some, one_end)))

    def encode(self, words: list[bytes]) -> bytes:
        """The ids of a document and its end mark."""
        return b"".join([*map(self.known.__getitem__, words), END_MARK])


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text, A to Z as lower case, as the tokenizer sees them; only its special tokens are told apart by case."""
    text = text or b""
    return (text if b"<|" in text else text.lower()).split()


_tokens: dict[str, WordTokens] = {}


def padding(length: int, limit: int) -> int:
    """How many tokens fill up a sequence: none at a power of two, else as many as the limit leaves."""
    return 0 if length & (length - 1) == 0 else limit - length


def choose_cuts(ends: np.ndarray, costs: np.ndarray, limit: int) -> list[int]:
    """The places in ``ends`` where sequences end, for the least padding and cut costs in all.

    ``ends`` are places where a sequence may end, ascending from 0, each at most
    ``limit`` after the one before; the last one always ends a sequence.  The
    best way to an end is the best way to an earlier one within ``limit``, and
    what its sequence costs.  Ends leave that window in the order in which they
    entered it, so a queue that keeps only those still able to win has the best
    one in front, and each end is looked at a constant number of times.
    """
    places, price = ends.tolist(), costs.tolist()
    at = {place: i for i, place in enumerate(places)}
    powers = [1 << k for k in range(9, limit.bit_length()) if 1 << k <= limit]
    total, back = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # total + place, and the index
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - limit:
            queue.popleft()
        best, start = queue[0]
        best += limit - place
        for power in powers:  # no padding; shorter ones are not worth a sequence
            i = at.get(place - power)
            if i is not None and total[i] < best:
                best, start = total[i], i
        total[j] = best = best + price[j]
        back[j] = start
        best += place
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The places, from 0 on, where a sequence may end, and what that costs.

    Those are the ends of documents and sentences; where they lie more than a
    quarter of ``limit`` apart, also places between.
    """
    sentences = np.setdiff1d(np.flatnonzero(ends_sentence[ids]) + 1, document_ends - 1, assume_unique=True)
    ends = np.union1d(np.union1d(sentences, document_ends), [0])
    step = limit // 4
    wide = np.flatnonzero(np.diff(ends) > step)
    inner = [np.arange(ends[i] + step, ends[i + 1], step) for i in wide]
    places = np.union1d(ends, np.concatenate([np.empty(0, np.int64), *inner]))
    costs = np.full(len(places), OTHER_CUT)
    costs[np.searchsorted(places, ends)] = SENTENCE_CUT
    costs[np.searchsorted(places, document_ends)] = 0
    return places, costs


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it begins there, and its sequence and place in that.

    Each partition packs its rows in their order, so nothing is shuffled and a
    lost task is simply done again.  A document is its tokens and an end mark; a
    null text has the end mark only.  The tokenizer must ignore case and white space.  Sequences end between documents or
    sentences, chosen for the least padding, with a price on cut documents; only
    very long sentences are cut within.  Repeated rows are packed each, and an
    empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = StructType([StructField(id_col, id_type), *(StructField(name, LongType()) for name in numbers)])

    def stretches(batches: Iterator[pa.RecordBatch], tokens: WordTokens) -> Iterator[tuple[pa.Array, list[bytes]]]:
        names, held, size = [], [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [_words(t) for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                tokens.learn(set(chain.from_iterable(texts)))
                names.append(part.column("id"))
                held += map(tokens.encode, texts)
                size += sum(map(len, held[-len(texts) :])) // 4
                if size >= STRETCH:
                    yield pa.concat_arrays(names), held
                    names, held, size = [], [], 0
        if held:
            yield pa.concat_arrays(names), held

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokens:
            _tokens[tokenizer_path] = WordTokens(tokenizer_path)
        tokens = _tokens[tokenizer_path]
        first_sequence = TaskContext.get().partitionId() << 33
        gc.disable()  # nothing here makes reference cycles, and looking for them takes a tenth of the time
        for names, held in stretches(batches, tokens):
            stream = b"".join(held)
            edges = np.cumsum([0, *map(len, held)]) // 4
            places, costs = possible_cuts(np.frombuffer(stream, dtype="<u4"), edges[1:], tokens.ends_sentence, limit)
            cuts = np.array([0, *choose_cuts(places, costs, limit)])
            # A piece begins wherever a document or a sequence does.
            begins = np.union1d(edges, cuts)
            doc, sequence = (np.searchsorted(e, begins[:-1], side="right") - 1 for e in (edges, cuts))
            sums = [crc32(stream[a:b]) for a, b in zip((4 * begins[:-1]).tolist(), (4 * begins[1:]).tolist())]
            columns = (
                begins[:-1] - edges[doc], np.diff(begins), np.array(sums), np.diff(edges)[doc], first_sequence + sequence, begins[:-1] - cuts[sequence]
            )
            first_sequence += len(cuts) - 1
            yield pa.RecordBatch.from_arrays([names.take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)], [id_col, *numbers])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(per_partition, schema)
