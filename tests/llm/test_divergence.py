"""The audit of sources against whole sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stylescout.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "lang string, source string, text string"


def audit(rows, listed):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = set()
    for lang, documents in holders.items():
        kept = [t for t, n in documents.items() if n >= 3]

        def share(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}

        own = {s: c for (at, s), c in counts.items() if at == lang}
        whole, shares = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for source, p in shares.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in shares.items() if other != source]
            telling = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", telling)):
                order = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(order) if part == "pair" or i < listed}
    return found


@pytest.mark.parametrize("cells", [divergence.SEGMENT_CELLS, 40])
def test_audit_equals_sums_over_all_terms(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "SEGMENT_CELLS", cells)
    rng = random.Random(8)
    # Made-up words, some rare, with capitals, digits and letters beyond ASCII.
    words = [f"{rng.choice(['Ab', 'cd', 'é', 'É', 'x1y'])}{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(60)]
    rows = [(rng.choice(["en", None]), rng.choice(["a", "b", None, "C"]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(120)]
    rows += [("en", "silent", None), ("en", "silent", "1 2 3"), ("xx", "only", "a a a"), ("yy", "p", "a"), ("yy", "q", ""), ("en", "long", "ab " * 20000)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), terms_listed=15)
    assert {tuple(r) for r in found.collect()} == audit(rows, 15)
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_ranges_are_one_node():
    counts = np.array([[0, 1, 0, 1, 5, 0, 0, 0], [0, 1, 0, 1, 0, 1, 0, 1]])
    trees = divergence.CountTrees(counts)
    assert len(trees.children[0][0]) == 3  # (0, 1), (5, 0) and (0, 0), however often they occur
    left, right, times = trees.leaf_pairs(0, 1)
    pairs = Counter(zip(counts[0].tolist(), counts[1].tolist()))
    assert dict(zip(zip(trees.leaf_counts[left].tolist(), trees.leaf_counts[right].tolist()), times.tolist())) == pairs
