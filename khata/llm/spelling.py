"""Groups spelling variants of a vocabulary under the frequent word they come from.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found with bit sets over the vocabulary, one per
position and letter: while a word is read letter by letter, a few word-parallel
operations keep track of all entries that agree with it so far and of all that
differ by one error so far.

Words are compared in small blocks. Cut the shorter of two near words into three
segments: the error lies in one of them, and the letters outside it are the same
in both words. Words with equal letters outside a segment therefore share a block.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khata.llm.tables import saved

WORD = "[A-Za-zÀ-ÿ]+"
SEGMENTS = 3
#: Letters that the words of one block hold together, about.
BLOCK_LETTERS = 100_000
#: At most this many blocks are told apart; beyond, they grow and are split.
MOST_BLOCKS = 1 << 18
FOUND = "word string, n_near long, form_n long, form string"


def word_runs(docs: DataFrame, min_letters: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, word``: every run of letters in the texts, A-Z in lower case, with repeats.

    Runs shorter than ``min_letters`` are left out. Null texts have no words.
    """
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("word"))
    return runs.where(F.length("word") >= min_letters).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs, if often enough."""
    long_enough = words.where(F.length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """For each position and letter, the set of words that hold the letter there, one bit a word."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.array([len(w) for w in words])
        width = int(self.lengths.max())
        # Letters are numbered from 1; 0 is the space behind a word's end.
        codes = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.int64) + 1
        codes[np.arange(width) >= self.lengths[:, None]] = 0
        alphabet, self.letters = np.unique(codes, return_inverse=True)
        self.letters = self.letters.reshape(codes.shape)
        self.alphabet, self.space = len(alphabet), alphabet[0] == 0

    def bits(self, members: np.ndarray) -> np.ndarray:
        """Rows of truth values over the words as rows of 64-bit numbers."""
        packed = np.packbits(members, axis=-1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])).view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """One bit set per letter."""
        members = np.zeros((self.alphabet, len(self.lengths)), bool)
        if 0 <= position < self.letters.shape[1]:
            members[self.letters[:, position], np.arange(len(self.lengths))] = True
            if self.space:
                members[0] = False
        return self.bits(members)


def near_sets(index: PositionIndex, reads: np.ndarray, shorter: int, segment: int) -> np.ndarray:
    """For each word numbered in ``reads`` (all of one length) the set of its near words, as bits.

    Only pairs whose shorter word has ``shorter`` letters count, and only those
    whose first difference lies in the given segment, so that no pair is found
    in two places.
    """
    length = int(index.lengths[reads[0]])
    start, end = shorter * segment // SEGMENTS, shorter * (segment + 1) // SEGMENTS
    everyone = index.bits(np.ones(len(index.lengths), bool))
    none_wrong = np.repeat(everyone[None], len(reads), axis=0)
    replaced = extra = missing = np.zeros_like(none_wrong)
    agree_at = {0: none_wrong}
    before, here, after = index.at(-1), index.at(0), index.at(1)
    for i in range(length):
        letter = index.letters[reads, i]
        same = here[letter]
        if length == shorter:
            # One letter replaced; or one letter more in the other word, which then runs one place ahead.
            replaced = (replaced & same) | (none_wrong & ~same)
            missing = (missing | none_wrong) & after[letter]
        else:
            # One letter more in this word: the other runs one place behind.
            extra = none_wrong | (extra & before[letter])
        none_wrong = none_wrong & same
        agree_at[i + 1] = none_wrong if i + 1 in (start, end) else None
        before, here, after = here, after, index.at(i + 2)
    if length == shorter:
        near = (replaced & index.bits(index.lengths == length)) | ((missing | none_wrong) & index.bits(index.lengths == length + 1))
    else:
        near = extra & index.bits(index.lengths == shorter)
    near = near & agree_at[start]
    return near if segment == SEGMENTS - 1 else near & ~agree_at[end]


def _near_words(block: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, for the words of one block."""
    rows = block.to_pandas()
    crossed = (rows["low"] != rows["high"]).any()
    out = [(np.empty(0, object), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object))]
    for (shorter, segment), group in rows.groupby(["shorter", "segment"]):
        # The first bit of a set is then the most frequent word, the smaller of equals.
        group = group.sort_values(["n", "word"], ascending=[False, True])
        words, counts, part = group["word"].to_numpy(), group["n"].to_numpy(), group["part"].to_numpy()
        if len(words) < 2:
            continue
        index = PositionIndex(list(words))
        for length in (shorter, shorter + 1):
            for own in np.unique(part):
                reads = np.flatnonzero((index.lengths == length) & (part == own))
                if not len(reads):
                    continue
                near = near_sets(index, reads, shorter, segment)
                if crossed:
                    near = near & index.bits(part != own)
                total = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
                reads, near, total = reads[total > 0], near[total > 0], total[total > 0]
                column = (near != 0).argmax(axis=1)
                first = near[np.arange(len(near)), column]
                best = column * 64 + np.bitwise_count((first & -first) - np.uint64(1))
                out.append((words[reads], total, counts[best], words[best]))
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), types)], names=["word", "n_near", "form_n", "form"])


def _last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. Chains end, as every form is more frequent than its word."""
    links = saved(links, "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each word of ``counts`` (``word, n``).

    ``n_near`` counts the near words. ``form`` is the most frequent of them (of
    equals the first in code-point order), if it is at least ``ratio`` (2 or more)
    times as frequent as the word; else it is null. ``root`` is where forms of
    forms end, or the word itself, so words with one root are one group. Counts
    of repeated words are added up; null and empty words are left out, other
    columns ignored. A block with many words is compared part by part, in tasks
    of bounded size.
    """
    words = saved(counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    length = F.length("word")
    keyed = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("shorter")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))
    head = F.floor(F.col("shorter") * F.col("segment") / SEGMENTS).cast("int")
    tail = F.col("shorter") - F.floor(F.col("shorter") * (F.col("segment") + 1) / SEGMENTS).cast("int")
    outside = F.xxhash64("shorter", "segment", F.substring("word", F.lit(1), head), F.right("word", tail))
    letters = words.agg(F.coalesce(F.sum(length), F.lit(0)) * 2 * SEGMENTS).first()[0]
    blocks = min(MOST_BLOCKS, letters // BLOCK_LETTERS + 1)
    keyed = keyed.withColumn("block", F.pmod(outside, F.lit(blocks)).cast("int"))

    # One row per block at most, so never more than MOST_BLOCKS.
    parts = F.ceil(F.sum(length) / (2 * BLOCK_LETTERS)).cast("int")
    large = keyed.groupBy("block").agg(parts.alias("parts")).where("parts > 1")
    split = keyed.join(F.broadcast(large), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Every two parts meet once, and so does each part with itself.
    met = split.select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                       "part", "shorter", "segment", "word", "n")
    found = met.groupBy("block", "low", "high").applyInArrow(_near_words, FOUND)

    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    near = found.withColumn("n", F.lit(None).cast("long")).unionByName(words, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    near = saved(near.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                             F.when(frequent, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form is not null").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
