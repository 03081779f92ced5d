"""Exact duplicate texts by progressive refinement.

Texts are equal when they are identical after each run of ASCII white space
becomes one space. Texts are told apart by length first, then by a hash of
their first characters; only texts that still have a possible twin are hashed
whole. All steps are built-in functions, and a text never enters a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from khata.llm.tables import saved

PREFIX_CHARS = 256
#: Marks of possible twins: a bitmap of 2^23 bits, 1 MB whatever the corpus size.
MARKS = 1 << 23


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mark(length: str, head: str) -> Column:
    return F.pmod(F.xxhash64(length, head), F.lit(MARKS)) + 1


def _is_marked(marks: Column, place: Column) -> Column:
    """Whether bit ``place`` is set in a bitmap; a missing bitmap has no bits."""
    byte = F.conv(F.hex(F.substring(marks, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document: ``<id>, keep_id, group_size, kept, text_sha256``.

    The smallest id of equal texts stays. A null text counts as empty, and all
    empty texts are equal. A null id never stays while a copy has an id; rows
    that repeat an id are kept or dropped together. Other columns are ignored.
    ``text_sha256`` is the hash of the one-spaced text: null for a text with no
    twin, unless ``hash_all`` asks for those hashes too.
    """
    text = one_spaced(F.col(text_col))
    measured = docs.select(
        F.col(id_col).alias("__id"), text.alias("__text")
    ).select("__id", "__text", F.octet_length("__text").alias("__length"),
             F.xxhash64(F.substring("__text", 1, PREFIX_CHARS)).alias("__head"))

    # Length and first characters come from one read, so one shuffle refines by both.
    twins = measured.groupBy("__length", "__head").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(
        _mark("__length", "__head").alias("__m"))
    marks = twins.groupBy(F.bitmap_bucket_number("__m").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__m")).alias("__marks"))

    place = F.bitmap_bit_position(_mark("__length", "__head"))
    checked = measured.withColumn("__bucket", F.bitmap_bucket_number(_mark("__length", "__head"))).join(
        F.broadcast(marks), "__bucket", "left"
    ).select("__id", "__text", _is_marked(F.col("__marks"), place).alias("__twin"))
    digest = F.sha2("__text", 256)
    hashed = saved(checked.select(
        "__id", "__twin", (digest if hash_all else F.when(F.col("__twin"), digest)).alias("__sha")), "text-hashes")

    # Copies meet first in partial counts; the groups are written, so that a group
    # with very many copies can still be split when the rows are joined to it.
    groups = saved(
        hashed.where("__twin").groupBy("__sha").agg(F.min("__id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"), "copy-groups")
    rows = hashed.select("__id", "__sha", F.when(F.col("__twin"), F.col("__sha")).otherwise(
        F.concat(F.lit("-"), F.coalesce(F.col("__id").cast("string"), F.lit("")))).alias("__key"))
    grouped = rows.join(groups.withColumnRenamed("__sha", "__key"), "__key", "left")
    alone = F.col("group_size").isNull()
    return grouped.select(
        F.col("__id").alias(id_col),
        F.when(alone, F.col("__id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("__id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("__sha").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no smaller id holds, with all their columns; rows without an id stay."""
    dropped = exact_copies(docs, id_col, text_col).where("not kept").select(id_col)
    # The dropped ids grow with the corpus, so the plan never counts on broadcasting them.
    return docs.join(dropped.hint("merge"), id_col, "left_anti").select(docs.columns)
