"""SimHash fingerprints, and groups of documents whose fingerprints nearly agree.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most one bit
of their upper or of their lower half. So each half is a table keyed by its 32
bits; a fingerprint looks up its half and the halves one bit away, and all
fingerprints that meet under a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khata.llm.components import component_roots
from khata.llm.tables import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints compared in one step; larger sets are compared in pairs of parts.
PART = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set when over half of the shingle hashes have it.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle make one shingle; a text with none has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    count = max(1, len(tokens) - words + 1)
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.fromiter((digest(s, seed) for s in map(b" ".join, shingles)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, print`` per document; the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, print long")


def linking_pairs(prints: np.ndarray, bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable in steps of at most ``bits`` bits: a spanning forest.

    Each fingerprint is compared with those not reached yet, so memory stays
    linear and at most one link per fingerprint comes out.
    """
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= bits
            for other in left[near]:
                links.append((at, other))
                reached.append(other)
            left = left[~near]
    return links


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between ids of different fingerprints, enough to connect all that lie within ``bits``.

    ``prints`` holds ``id, print`` with no fingerprint twice; ``bits`` is at most 3.
    """
    if not 0 <= bits <= 3:
        raise ValueError("two half tables with a ball of one bit find up to 3 differing bits")
    halves = F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.col("print").bitwiseAND((1 << 32) - 1).alias("key")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("print", 32).alias("key"))))
    table = prints.select("id", "print", halves.alias("h")).select("id", "print", "h.half", "h.key")
    # Of two keys one bit apart, the one with the 0 looks up the other.
    ball = F.filter(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.expr("1L") * F.pow(F.lit(2), i).cast("long")),
                    lambda bit: F.col("key").bitwiseAND(bit) == 0)
    probes = table.withColumn("bit", F.explode(ball)).select("id", "print", "half", (F.col("key") + F.col("bit")).alias("key"))
    known = table.select("half", "key").distinct()
    hits = probes.join(known.hint("shuffle_hash"), ["half", "key"], "left_semi")
    met = saved(table.union(hits.select(table.columns)), "fingerprint-matches")
    sizes = met.groupBy("half", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A large set is dealt into parts, and each pair of parts is compared by itself.
    parts = F.ceil(F.col("n") / PART).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    sets = (
        met.join(sizes, ["half", "key"]).withColumn("parts", parts).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("half", "key", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("print").alias("prints"))
        .where("size(ids) > 1").select("ids", "prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            ids, prints = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
            ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
            for start, end in zip(np.r_[0, ends[:-1]], ends):
                own = ids[start:end]
                for i, j in linking_pairs(prints[start:end].view(np.uint64), bits):
                    a.append(own[i])
                    b.append(own[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return sets.mapInArrow(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``<id>, fingerprint, component_id`` per document.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest id reachable over links. Equal fingerprints
    are compared once for all their documents. A null text counts as empty, and
    empty texts link like others. A null id belongs to its fingerprint's group.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    firsts = saved(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = component_roots(near_links(firsts.where("id IS NOT NULL"), bits))
    groups = saved(firsts.join(roots, firsts["id"] == roots["node"], "left").select(
        "print", F.coalesce("root", "id").alias("component_id")), "fingerprint-groups")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are the smallest id of their fingerprint group, with all their columns."""
    dropped = fingerprint_groups(docs, id_col, text_col).where(f"{id_col} <> component_id").select(id_col)
    # The dropped ids grow with the corpus, so the plan never counts on broadcasting them.
    return docs.join(dropped.hint("merge"), id_col, "left_anti").select(docs.columns)
