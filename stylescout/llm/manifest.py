"""A manifest that proves every row of a data set: a Merkle tree over each source's rows, and one over the sources.

A row's digest is a leaf.  Every three consecutive nodes become the digest of
theirs, until one is left.  All nodes are stored, each with its children and its
place, so that a row can be checked against the root with nothing but the digests
beside its way up.

Checking is a recursive query: every row climbs from its leaf to the root, two
steps at a time, folds its digest into those beside it, and notes them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path, materialize
from .joins import bytes_at_most

# How many consecutive nodes become one.
FAN = 3

# A node this many steps up or higher is stored once for every run of FAN ** SHARED_STEP leaves below it:
# so many rows at most ever join one row, even at the root.  An even number, as steps are taken in pairs.
SHARED_STEP = 6

STEPS = "tree long, step int, block long, children binary, place int"

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns in order, each as its length in bytes, a colon and its value; ``-`` for a null."""

    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


def as_text(digests: Column | str) -> Column:
    """One digest, or several in a row, as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def _power(exponent: Column | str) -> Column:
    return F.pow(F.lit(FAN), exponent).cast("long")


def _numbered(df: DataFrame, name: str, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 0, 1, ... in ``order`` within each ``group``, counted by as many tasks as sort the rows."""
    tagged = df.orderBy(*group, *order).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    rows = materialize(tagged, "manifest-order")
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    parts = parts.select(*group, "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place") - F.col("_first")
    return rows.join(parts, [*group, "_part"]).select(*df.columns, number.alias(name))


def _build_levels(nodes: DataFrame, path: str) -> int:
    """Write all nodes above ``nodes`` to ``path``, a folder for each ``level`` from 1 on; returns how many levels there are.

    Nodes have their ``tree``, the ``width`` of their level in it, their ``spot`` there and a ``digest``.
    """
    level = 0
    while not (wide := nodes.filter("width > 1")).isEmpty():
        level += 1
        runs = wide.groupBy("tree", F.floor(F.col("spot") / FAN).alias("spot")).agg(
            F.ceil(F.max("width") / FAN).alias("width"), F.sort_array(F.collect_list(F.struct("spot", "digest"))).alias("run")
        )
        joined = F.aggregate("run", F.lit(b""), lambda before, node: F.concat(before, node["digest"]))
        above = runs.select("tree", "width", "spot", joined.alias("children"))
        above.withColumn("digest", F.unhex(F.sha2(as_text("children"), 256))).write.parquet(f"{path}/level={level}")
        nodes = nodes.sparkSession.read.parquet(f"{path}/level={level}")
    return level


def _steps(nodes: DataFrame | None, above: DataFrame | None, tops: DataFrame, heights: int) -> DataFrame | None:
    """What a row meets on its way up, by ``tree``, ``step`` and ``block``: the ``children`` it is among, and where its branch stands there.

    A block is the run of leaves below a node, or of those below its share of the
    rows.  ``place`` is null within the source, where it follows from the row's own.
    """
    last = lambda step: F.floor((F.col("leaves") - 1) / _power(F.least(step, F.lit(SHARED_STEP))))
    found = []
    if nodes is not None:
        shares = _power(F.greatest(F.col("level") - SHARED_STEP, F.lit(0)))
        blocks = F.sequence(F.col("spot") * shares, F.least((F.col("spot") + 1) * shares - 1, last(F.col("level"))))
        within = nodes.join(tops.select("tree", "leaves"), "tree")
        found.append(within.select("tree", F.col("level").alias("step"), F.explode(blocks).alias("block"), "children", F.lit(None).cast("int").alias("place")))
    if above is not None:
        ways = tops.withColumn("up", F.explode(F.sequence(F.lit(1), F.lit(heights)))).withColumn("node", F.floor(F.col("tree") / _power("up")))
        step = F.col("height") + F.col("up")
        place = F.floor(F.col("tree") / _power(F.col("up") - 1)) % FAN
        blocks = F.explode(F.sequence(F.lit(0).cast("long"), last(step)))
        over = ways.join(above.select(F.col("level").alias("up"), F.col("spot").alias("node"), "children"), ["up", "node"])
        found.append(over.select("tree", step.alias("step"), blocks.alias("block"), "children", place.cast("int").alias("place")))
    return found[0].union(found[-1]) if len(found) > 1 else found[0] if found else None


def _paired(steps: DataFrame) -> DataFrame:
    """Steps 1, 3, 5, ..., each with the ``next_children`` and ``next_place`` of the step after it; null above the root."""
    steps = materialize(steps, "manifest-steps")
    block = F.when(F.col("step") < SHARED_STEP, F.floor(F.col("block") / FAN)).otherwise(F.col("block"))
    first = steps.filter("step % 2 = 1").withColumn("next_step", F.col("step") + 1).withColumn("next_block", block)
    after = steps.filter("step % 2 = 0").select(
        "tree", F.col("step").alias("next_step"), F.col("block").alias("next_block"), F.col("children").alias("next_children"), F.col("place").alias("next_place")
    )
    return first.join(after, ["tree", "next_step", "next_block"], "left").drop("next_step", "next_block")


def write_manifest(docs: DataFrame, columns: Sequence[str], path: str, id_col: str = "doc_id", source_col: str = "source") -> None:
    """Write the trees over the rows of ``docs`` to ``path``, a new folder.

    A leaf is the digest of a row's ``columns``.  Leaves stand in order of ``id_col``
    within their source, and sources in order of their names, a null first.  Rows
    that share an id are leaves each, in order of their digests.  The only row of a
    source is that source's root, and the root of an only source that of all.  An
    empty table has neither leaves nor a root.
    """
    spark = docs.sparkSession
    # A name for every source, in the same order, so that null can be joined on.
    source = docs[source_col].cast("string")
    named = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    rows = materialize(docs.select(docs[id_col].alias("id"), named.alias("named"), row_digest([docs[c] for c in columns]).alias("digest")), "row-digests")
    trees = materialize(_numbered(rows.groupBy("named").agg(F.count("*").alias("width")), "tree", ["named"]), "manifest-trees")
    _numbered(rows.join(trees, "named").drop("named"), "spot", ["id", "digest"], ["tree", "width"]).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    def read(name: str, levels: int) -> DataFrame | None:
        return spark.read.parquet(f"{path}/{name}") if levels else None

    nodes = read("nodes", _build_levels(leaves, f"{path}/nodes"))
    single = leaves.select("tree", "width", "digest", F.lit(0).alias("level"))
    tops = single if nodes is None else single.union(nodes.select("tree", "width", "digest", "level"))
    sizes = trees.select("tree", F.col("width").alias("leaves"))
    tops.filter("width = 1").join(sizes, "tree").select("tree", "leaves", "digest", F.col("level").alias("height")).write.parquet(f"{path}/sources")
    tops = spark.read.parquet(f"{path}/sources")
    one_tree = F.lit(0).cast("long").alias("tree")
    levels = _build_levels(tops.select(one_tree, F.lit(tops.count()).alias("width"), F.col("tree").alias("spot"), "digest"), f"{path}/above")
    above = read("above", levels)
    root = tops if above is None else above.filter("width = 1")
    root.select("digest").write.parquet(f"{path}/root")
    steps = _steps(nodes, above, tops, levels)
    if steps is None:
        steps = spark.createDataFrame([], STEPS)
    _paired(steps).withColumn("shared", F.col("step") > SHARED_STEP).write.partitionBy("shared").parquet(f"{path}/steps")


CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT tree, spot, step, digest, CAST('' AS BINARY) AS beside FROM {{starts}}
  UNION ALL
  SELECT tree, spot, step + 2,
    coalesce(unhex(sha2(lower(hex(concat(next_before, folded, next_after))), 256)), folded),
    concat(before, after, coalesce(concat(next_before, next_after), CAST('' AS BINARY)))
  FROM (
    SELECT *, unhex(sha2(lower(hex(concat(before, digest, after))), 256)) AS folded
    FROM (
      SELECT {{hint}} c.tree, c.spot, c.step, c.digest,
        substring(s.children, 1, 32 * coalesce(s.place, c.place)) AS before,
        substring(s.children, 33 + 32 * coalesce(s.place, c.place)) AS after,
        substring(s.next_children, 1, 32 * coalesce(s.next_place, c.next_place)) AS next_before,
        substring(s.next_children, 33 + 32 * coalesce(s.next_place, c.next_place)) AS next_after
      FROM (
        SELECT *,
          spot div CAST(pow({FAN}, step) AS BIGINT) % {FAN} AS place,
          spot div CAST(pow({FAN}, step + 1) AS BIGINT) % {FAN} AS next_place,
          spot div CAST(pow({FAN}, least(step + 1, {SHARED_STEP})) AS BIGINT) AS block
        FROM climb
      ) c JOIN {{steps}} s ON s.tree = c.tree AND s.step = c.step + 1 AND s.block = c.block
    )
  )
)
SELECT * FROM climb"""


def climb(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """``starts``, and a row for every two further steps of theirs that ``steps`` has: the digest there, and those ``beside`` it before.

    Rows move to the nodes they meet, unless all these are few enough to go to the rows.
    """
    spark = starts.sparkSession
    hint = "/*+ BROADCAST(s) */" if bytes_at_most(steps, 2 * F.octet_length("children") + 80) else ""
    path = fresh_path(spark, "manifest-climb")
    limit = spark.conf.get(ROW_LIMIT)
    # The limit guards against queries without an end; a climb ends at the root.
    spark.conf.set(ROW_LIMIT, -1)
    try:
        spark.sql(CLIMB_SQL.replace("{hint}", hint), starts=starts, steps=steps).write.parquet(path)
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    return spark.read.parquet(path)


def verify(docs: DataFrame, columns: Sequence[str], path: str, id_col: str = "doc_id") -> DataFrame:
    """Check the rows of ``docs`` against the manifest at ``path``, which was written over the same ``columns``.

    One row per leaf: the stored ``leaf``, its source's root ``subroot`` and the
    ``root``, the digests ``beside`` its way up, and ``folded_root``, which the row as
    it is now leads to.  ``verified`` tells whether that is the root.  Digests are
    binary.  A row that is missing leads nowhere, and a row without a leaf has
    nothing but its id; neither is verified.  Rows that share an id are compared in
    order of their digests.
    """
    spark = docs.sparkSession
    number = lambda: F.row_number().over(Window.partitionBy("id").orderBy("digest")).alias("copy")
    leaves = spark.read.parquet(f"{path}/leaves").select("*", number())
    now = docs.select(docs[id_col].alias("id"), row_digest([docs[c] for c in columns]).alias("digest")).select(
        F.col("id").alias("now_id"), F.col("digest").alias("now"), number().alias("now_copy")
    )
    same = leaves["id"].eqNullSafe(now["now_id"]) & (leaves["copy"] == now["now_copy"])
    met = materialize(leaves.join(now, same, "full").select(F.coalesce("id", "now_id").alias("id"), "tree", "spot", F.col("digest").alias("leaf"), "now"), "manifest-rows")
    steps = spark.read.schema(f"{STEPS}, next_children binary, next_place int, shared boolean").parquet(f"{path}/steps")
    present = met.filter("tree is not null and now is not null").select("tree", "spot", F.lit(0).alias("step"), F.col("now").alias("digest"))
    lower = climb(present, steps.filter("not shared"))
    upper = climb(lower.filter(F.col("step") == SHARED_STEP).drop("beside"), steps.filter("shared"))
    climbed = lower.union(upper.filter(F.col("step") > SHARED_STEP))
    ways = climbed.groupBy("tree", "spot").agg(
        F.sort_array(F.collect_list(F.struct("step", "beside"))).alias("way"), F.max_by("digest", "step").alias("folded_root")
    )
    beside = F.aggregate("way", F.lit(b""), lambda before, step: F.concat(before, step["beside"]))
    root = (spark.read.parquet(f"{path}/root").first() or [None])[0]
    sources = spark.read.parquet(f"{path}/sources").select("tree", F.col("digest").alias("subroot"))
    return met.join(sources, "tree", "left").join(ways, ["tree", "spot"], "left").select(
        F.col("id").alias(id_col),
        "leaf",
        "subroot",
        F.lit(root).cast("binary").alias("root"),
        beside.alias("beside"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.lit(root).cast("binary"), F.lit(False)).alias("verified"),
    )
