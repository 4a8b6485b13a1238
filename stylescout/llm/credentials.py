"""Secret scan: credentials in texts, and weaker candidates that only count beside their complementary parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import text_or_empty


# What is reported wherever it occurs: an assignment to a secret's name, an access key id, a long hexadecimal run.
# Each has a pattern, the group that holds the value and the value's least length.
CERTAIN = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# What is reported only where the other parts of a credential lie within reach: an account or client name,
# an opaque key of forty characters, and the address of a service.
CANDIDATES = {
    "identifier": (r"(?i:\b(user(?:name)?|login|account|client_?id))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@_.-]+)", 2, 3),
    "opaque": (r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"(?:https?|ftps?|sftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+", 0, 0),
}

# A text without any of these strings cannot match the kind's pattern, which saves most of the search.
NEEDS = {"assign": (":", "="), "access": ("AKIA",), "identifier": (":", "="), "endpoint": ("://",)}

ROLES = {"access": "name", "identifier": "name", "assign": "secret", "hex": "secret", "opaque": "secret", "endpoint": "place"}

KINDS = [*CERTAIN, *CANDIDATES]

# Parts within this many characters of each other belong to one credential.
REACH = 400


def _matches(text: Column, kind: str) -> Column:
    """One struct per match of a kind: the lengths of the gap before it, of the match and of the value."""
    pattern, group, _ = (CERTAIN | CANDIDATES)[kind]
    possible = F.lit(kind not in NEEDS)
    for needed in NEEDS.get(kind, ()):
        possible = possible | F.contains(text, F.lit(needed))

    def found(gaps: Column) -> Column:
        whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        return F.transform(
            F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), whole.alias("whole"), value.alias("value")),
            lambda m, i: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                i.alias("place"),
                F.length(m["gap"]).alias("gap"),
                F.length(m["whole"]).alias("length"),
                F.length(m["value"]).alias("value"),
            ),
        )

    # The text is split once; matches are extracted only where it fell apart.
    pieces = F.transform(F.array(F.when(possible, F.split(text, pattern))), lambda gaps: F.when(F.size(gaps) > 1, found(gaps)))
    return F.coalesce(F.element_at(pieces, 1), F.array())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """One row per document with ``spans``: every secret's kind, start and end, in order.

    Positions count characters from 0, ends exclusive.  The kinds in ``CERTAIN``
    are always reported.  The others join by interval: a candidate that overlaps
    no certain secret is reported if parts of the other roles lie within
    ``reach`` of it, a name or key if its counterpart does, the address of a
    service only if both do.  An opaque key within an address is part of that.

    Rows equal in id and text are one document.  A null text counts as empty, and
    a document without secrets has no spans.
    """
    text = text_or_empty(docs[text_col])
    parts = F.concat(*(_matches(text, kind) for kind in KINDS))
    document = ["id", "text_hash"]
    rows = (
        docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_hash"), parts.alias("parts"))
        # All that follows groups by document: rows move once, without their texts.
        .repartition(*document)
        .dropDuplicates(document)
        .select(*document, F.explode_outer("parts").alias("part"))
        .select(*document, "part.*")
    )
    before = Window.partitionBy(*document, "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit((CERTAIN | CANDIDATES)[k][2]) for k in KINDS)), F.col("kind") + 1)
    spans = (
        rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("kind", F.when(F.col("value") >= least, F.col("kind")))
    )
    certain = F.col("kind") < len(CERTAIN)
    around = Window.partitionBy(*document).orderBy("start")
    near, earlier = around.rangeBetween(-reach, reach), around.rangeBetween(Window.unboundedPreceding, 0)
    following = around.rangeBetween(0, Window.unboundedFollowing)
    # A long name in an address is no key.
    in_address = (F.col("kind") == KINDS.index("opaque")) & (F.max(F.when(F.col("kind") == KINDS.index("endpoint"), F.col("end"))).over(earlier) > F.col("start"))
    spans = spans.withColumn("kind", F.when(~F.coalesce(in_address, F.lit(False)), F.col("kind")))

    def present(role: str) -> Column:
        kinds = [i for i, k in enumerate(KINDS) if ROLES[k] == role]
        return F.coalesce(F.max(F.col("kind").isin(kinds)).over(near), F.lit(False))

    next_start = F.min(F.when(certain, F.col("start"))).over(following)
    overlaps = F.coalesce(F.max(F.when(certain, F.col("end"))).over(earlier) > F.col("start"), F.lit(False)) | F.coalesce(
        next_start < F.col("end"), F.lit(False)
    )
    role = F.element_at(F.array(*(F.lit(ROLES[k]) for k in KINDS)), F.col("kind") + 1)
    linked = (
        F.when(role == "name", F.col("has_secret"))
        .when(role == "secret", F.col("has_name"))
        .otherwise(F.col("has_name") & F.col("has_secret"))
    )
    reported = (
        spans.select(
            *document, "kind", "start", "end", overlaps.alias("overlaps"), present("name").alias("has_name"), present("secret").alias("has_secret")
        )
        .withColumn("reported", certain | (~F.col("overlaps") & linked))
        .withColumn("span", F.struct("start", "kind", "end"))
    )
    return (
        reported.groupBy(*document)
        .agg(F.sort_array(F.collect_list(F.when(F.col("reported"), F.col("span")))).alias("spans"))
        .select(
            F.col("id").alias(id_col),
            F.transform(
                "spans",
                lambda s: F.struct(
                    F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
                ),
            ).alias("spans"),
        )
    )
