"""Manifests against a plain Merkle tree, on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from stylescout.llm import manifest
from stylescout.session import fresh_path

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root over ``nodes``, and for each the nodes before and after it at every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i // 3 * 3
            way.append((nodes[first:i], nodes[i + 1 : first + 3]))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def expected(rows: list[tuple], now: dict[int, tuple]) -> dict[int, tuple]:
    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    grown = [grow([leaf_of(r) for r in by_source[s]]) for s in sources]
    root, above = grow([top for top, _ in grown])
    found = {}
    for source, (top, ways), over in zip(sources, grown, above):
        for row, way in zip(by_source[source], ways):
            folded = leaf_of(now[row[0]]) if row[0] in now else None
            for before, after in [*way, *over] if folded else ():
                folded = digest(*before, folded, *after)
            beside = "".join(n for before, after in [*way, *over] for n in (*before, *after)) if folded else None
            found[row[0]] = (leaf_of(row), top, root, beside, folded, folded == root)
    return found


@pytest.mark.parametrize("shared", [2, 6])
@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 1, 10], [30, 4, 1, 9, 28]])
def test_rows_lead_to_the_root_unless_they_changed(spark, monkeypatch, sizes, shared):
    monkeypatch.setattr(manifest, "SHARED_STEP", shared)
    monkeypatch.setattr(manifest, "CLIMB_SQL", manifest.CLIMB_SQL.replace("least(step + 1, 6)", f"least(step + 1, {shared})"))
    rng = random.Random(sum(sizes))
    names = [None, "", "b", "B", "é"]
    sources = [s for s, n in zip(names, sizes) for _ in range(n)]
    rng.shuffle(sources)
    rows = [(i, s, rng.choice([None, "", "text", "ünï: 3", "x" * 5000])) for i, s in enumerate(sources)]
    now = {r[0]: (*r[:2], "changed") if r[0] % 3 == 1 else r for r in rows if r[0] % 7 != 6}
    path = fresh_path(spark, "manifest")
    manifest.write_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), COLUMNS, path)
    checked = manifest.verify(spark.createDataFrame(list(now.values()), SCHEMA), COLUMNS, path).collect()
    text = lambda b: None if b is None else b.hex()
    assert {r["doc_id"]: (*map(text, r[1:6]), r["verified"]) for r in checked} == expected(rows, now)


def test_empty_tables_repeated_ids_and_rows_without_a_leaf(spark):
    path = fresh_path(spark, "manifest")
    empty = spark.createDataFrame([], SCHEMA)
    manifest.write_manifest(empty, COLUMNS, path)
    assert manifest.verify(empty, COLUMNS, path).count() == 0
    assert [r["verified"] for r in manifest.verify(spark.createDataFrame([(1, "a", "b")], SCHEMA), COLUMNS, path).collect()] == [False]
    repeated = spark.createDataFrame([(1, "a", "b"), (1, "a", "b"), (1, "a", "c"), (None, None, None), (None, "a", None)], SCHEMA)
    path = fresh_path(spark, "manifest")
    manifest.write_manifest(repeated, COLUMNS, path)
    assert [r["verified"] for r in manifest.verify(repeated, COLUMNS, path).collect()] == [True] * 5
