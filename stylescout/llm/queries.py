"""The corpus operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import credentials, divergence, line_runs, mixing, neighbours, packing, passages, pseudonyms, quality, sharding, simhash

SHARDS = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key comes from the session's ``spark.stylescout.pseudonym.key``; without
    one, pseudonyms can be traced back by whoever reads this file.
    """
    key = spark.conf.get("spark.stylescout.pseudonym.key", "no-key-set")
    return pseudonyms.pseudonymise(_documents(spark, data_dir), key)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where secrets stand in it, how many of each certain kind, and a digest of those."""
    found = credentials.find_secrets(_documents(spark, data_dir))
    certain = F.filter("spans", lambda s: s["kind"].isin(*credentials.CERTAIN))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.CERTAIN),
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier one or further up, and how many lines went."""
    return line_runs.delete_repeated_runs(_documents(spark, data_dir).select("doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the measures that the quality rules look at, the rules it breaks, and whether it is kept."""
    return quality.judge(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its place in the training sequences of at most 4096 tokens."""
    return packing.pack(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its source's target in the training mix, the words taken of it, and when training first meets it."""
    return mixing.curriculum(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "position", "source"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the least id among the documents it is linked to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard and slot, dealt out so that every shard holds the same mixture of sources."""
    placed = sharding.interleave(_documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "fraction"
    )


def passage_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words go because an earlier document has the passage, and a digest of the rest."""
    cut = passages.remove_repeated_passages(_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector of ``embeddings``, the 20 others nearest to it by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors["vec_id"] % 20 == 0)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: how far the other sources are from it in their words, and its own most telling terms."""
    return divergence.source_divergence(_documents(spark, data_dir))
