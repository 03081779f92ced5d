"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is
written as Parquet and read again before the next stage, so a lost executor never
costs more than the stage it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from khata.llm.exact_copies import without_copies
from khata.llm.fingerprints import without_near_copies
from khata.llm.packing import pack_documents, read_added_tokens, read_ranks
from khata.llm.quality import good_documents
from khata.llm.source_mix import in_mixed_order
from khata.llm.tables import documents, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each set of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of nearly equal fingerprints."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target weights, and number them along it."""
    return in_mixed_order(docs, with_position=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens that follow the mixed order."""
    return pack_documents(docs, read_ranks(), order_col="mix_position", added=read_added_tokens())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``.

    Null and empty texts count as equal, so one of them stays at most. Empty tables
    give an empty result.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
