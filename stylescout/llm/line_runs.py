"""Line deduplication by winnowing: runs of lines that stood somewhere before are deleted.

Runs of ``run`` lines are the unit: any longer repeat is made of them.  Of every
such window the line with the least hash is its fingerprint, so equal windows
choose the same line, and a repeat of ``run`` lines always shares a fingerprint
with its first place.  A line of ``RUN_WORDS`` words is a run by itself and makes
a window of its own, since headers, footers and licence lines repeat between
other lines.  Shorter ones, such as a bracket or a "Yes.", are deleted only in
company.  Only fingerprints that occur again are looked at further: they are
extended both ways to the windows around them, and windows that have an earlier
equal are deleted.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .text import WHITE_SPACE, WORD, free_name, let, text_or_empty

# The shortest run that is deleted, in lines; a line of so many words is one by itself.
RUN = 2
RUN_WORDS = 3


def _lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _is_run(line: Column) -> Column:
    """Whether a line has ``RUN_WORDS`` words; no more of it is read than those."""
    return line.rlike(f"^(?:{WHITE_SPACE})?+(?:{WORD}+{WHITE_SPACE}+){{{RUN_WORDS - 1}}}{WORD}")


def _windows(hashes: Column, alone: Column, run: int) -> Column:
    """For each window of ``run`` lines, and each line that is a run ``alone``: its place and size, its least line hash and its own hash."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (run - 1), F.lit(0)))
    blank = F.xxhash64(F.lit(""))
    least = lambda values: F.array_min(F.array(*(F.nullif(v, blank) for v in values)))

    def window(line: Column, size: int, fingerprint: Column, own: Column) -> Column:
        return F.struct(line.alias("line"), F.lit(size).alias("size"), fingerprint.alias("fingerprint"), own.alias("window"))

    windows = F.transform(
        starts,
        lambda _, i: window(
            i, run, least([F.get(hashes, i + k) for k in range(run)]), F.xxhash64(*(F.get(hashes, i + k) for k in range(run)))
        ),
    )
    # Hashed once more, a single line's fingerprint is not that of the windows around it.
    single = F.transform(hashes, lambda line, i: F.when(F.get(alone, i), let(F.xxhash64(line), lambda h: window(i, 1, h, h))))
    # Where each line is a run by itself, the window would find nothing more.
    covered = lambda i: reduce(and_, (F.get(alone, i + k) for k in range(run)))
    # Empty lines alone are layout, not a repeated passage.
    return F.concat(F.filter(windows, lambda w: w["fingerprint"].isNotNull() & ~covered(w["line"])), F.array_compact(single))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN) -> DataFrame:
    """One row per text that repeats earlier lines: ``id``, ``text_hash`` and the numbers of the repeated lines.

    Earlier means in a document with a smaller id, or further up in the same one.
    """

    def read(lines: Column) -> Column:
        return F.struct(F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"), F.transform(lines, _is_run).alias("alone"))

    document = docs.select(
        docs[id_col].alias("id"),
        F.xxhash64(text_or_empty(docs[text_col])).alias("text_hash"),
        let(_lines(docs[text_col]), read).alias("lines"),
    )
    windows = F.explode(_windows(F.col("lines.hashes"), F.col("lines.alone"), run)).alias("w")
    windows = materialize(document.select("id", "text_hash", windows).select("id", "text_hash", "w.*"), "line-windows")
    place = F.struct("id", "line", "text_hash")
    again = (
        windows.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(F.col("first") < F.col("last")).select("fingerprint")
    )
    shared = windows.join(again, "fingerprint", "left_semi")
    firsts = shared.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(F.col("first") < F.col("last"))
    return (
        shared.join(firsts.select("window", "first"), "window")
        .filter(place > F.col("first"))
        .groupBy("id", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("size") - 1)))).alias("lines"))
    )


def delete_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, length_col: str | None = None
) -> DataFrame:
    """All rows and columns of ``docs``, with repeated runs of lines deleted from the texts, and ``n_removed``.

    ``length_col`` names a column that holds the texts' lengths, to be kept right.
    A run has ``run`` lines or more, or one of ``RUN_WORDS`` words or more.  The
    first place of a run, by id and then by line, keeps it.  A text that was
    all repeated becomes empty; a null text stays null and holds no lines.  Rows
    equal in id and text are one document and change alike.  A null id comes
    before all others.
    """
    runs = repeated_runs(docs, id_col, text_col, run)
    removed = free_name(docs.columns, "n_removed")
    same = docs[id_col].eqNullSafe(runs["id"]) & (F.xxhash64(text_or_empty(docs[text_col])) == runs["text_hash"])

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), runs["lines"])
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    kept = let(_lines(docs[text_col]), rest)
    changed = runs["lines"].isNotNull()
    row = docs.join(runs, same, "left").select(
        *(docs[c] for c in docs.columns if c != text_col),
        F.when(changed, kept).otherwise(docs[text_col]).alias(text_col),
        F.coalesce(F.size(runs["lines"]), F.lit(0)).cast("long").alias(removed),
    )
    if length_col:
        length = F.when(F.col(removed) > 0, F.length(text_col)).otherwise(F.col(length_col))
        row = row.withColumn(length_col, length.cast(docs.schema[length_col].dataType))
    return row.select(*docs.columns, removed)
