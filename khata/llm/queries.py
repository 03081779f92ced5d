"""Corpus jobs over the landed tables, with production settings."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.llm import curve_shards as curve
from khata.llm import exact_copies as copies
from khata.llm import (
    fingerprints,
    nearest_vectors,
    packing,
    passages,
    pseudonyms,
    quality,
    source_mix,
    url_rules,
    web_archive,
)
from khata.llm.tables import documents
from khata.session import working_dir

SHARDS = 16

#: Which parts of the crawled sites are wanted.
CRAWL_RULES = [
    url_rules.UrlRule("com", "/", allow=True),
    url_rules.UrlRule("example.com", "/en/", allow=False),
    url_rules.UrlRule("www.example.com", "/en/", allow=True),
    url_rules.UrlRule("net", "/es/", allow=False),
    url_rules.UrlRule("net", "/fr/", allow=False),
]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_vectors.nearest_vectors(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents written as shards along a curve over source, language and size, and what the shard files hold.

    Row counts of shards differ by at most one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    placed = curve.curve_shards(documents(spark, base).withColumn("size", size), ["source", "lang", "size"], SHARDS)
    path = f"{working_dir(spark)}/document-shards-{uuid.uuid4().hex}"
    curve.write_shards(placed.drop("size"), path)
    return spark.read.schema(placed.drop("size").schema).parquet(path).select(
        "doc_id", size.alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve_cell")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return quality.score_documents(documents(spark, base), _table(spark, base, "labels"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of documents with nearly the same one."""
    return fingerprints.fingerprint_groups(documents(spark, base))


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each set of equal texts, and the hash of every text."""
    return copies.exact_copies(documents(spark, base), hash_all=True)


def pseudonymous_documents(spark: SparkSession, base: str) -> DataFrame:
    """All texts with personal numbers and dates replaced; the key is made for this run and not kept."""
    return pseudonyms.pseudonymise_documents(documents(spark, base), secrets.token_bytes(32))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their place in an order that mixes the sources evenly, large sources toned down."""
    return source_mix.mix_sources(documents(spark, base))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1024, each piece with the checksum of its ids."""
    packed = packing.pack_documents(documents(spark, base), packing.read_ranks(), added=packing.read_added_tokens())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_captures(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to WARC files and indexed from them.

    Pages carry no capture time; their ids rise in crawl order and stand for seconds.
    """
    return web_archive.archived_pages(_table(spark, base, "pages"), F.timestamp_seconds("page_id"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and the hash of what stays."""
    return passages.without_repeats(documents(spark, base))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the crawl rules allow or block each page, and which rule says so."""
    return url_rules.judge_urls(_table(spark, base, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")
