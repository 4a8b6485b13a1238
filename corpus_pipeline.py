"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

``run(spark, data_dir)`` takes the ``documents`` table of a folder through
``STAGES``.  Each stage works on all that the one before kept; its result is
written as Parquet in the folder that ``spark.checkpoint.dir`` names, and read
again.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylescout.llm import line_runs, mixing, packing, quality, simhash
from stylescout.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier one has; ``n_chars`` follows the text."""
    return line_runs.delete_repeated_runs(docs, length_col="n_chars").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training stream: documents in order, each as often as its source's target asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up the training sequences, numbered in the order in which ``docs`` are stored.

    Spark reads files in order of their size; their names and rows tell the order in which they were written.
    """
    file = F.col("_metadata.file_name")
    docs = docs.orderBy(F.length(file), file, "_metadata.row_index")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
