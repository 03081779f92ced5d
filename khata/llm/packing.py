"""Pack tokenised documents into fixed windows with little padding.

Documents longer than a window are cut into whole windows and a rest. For the
histogram of rests, all pairs and triples of lengths that fill a window exactly
are enumerated, non-negative least squares says how often to repeat each, and
what rounding leaves over is packed greedily.

Pieces are packed in long stretches of the order in which documents are to be
seen, and sequences are numbered along it, so a mix of sources that holds for the
documents holds for the sequences too. The tasks share the stretches among them.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from khata.llm.tables import numbered, saved

WINDOW = 1024
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text encoded in one step.
STEP_BYTES = 4_000_000
#: Pieces packed together: enough for full sequences, few enough for one task.
STRETCH = 1 << 17


@lru_cache(1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the byte length of each id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, start + 1, ...`` one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def encode_texts(texts: list[bytes], ranks: bytes, added: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids per text.

    ``added`` names strings that are one token wherever they stand; what lies
    between them is encoded by itself.
    """
    if not added:
        return _encode(texts, ranks)
    ids_of = {token.encode(): i for token, i in added.items()}
    cut = re.compile(b"(" + b"|".join(map(re.escape, sorted(ids_of, key=len, reverse=True))) + b")")
    parts = [cut.split(text) for text in texts]
    if all(len(p) == 1 for p in parts):
        return _encode(texts, ranks)
    # Every second part is an added token: it is encoded as nothing, then its id is put in.
    ids, counts = _encode([b"" if i % 2 else part for p in parts for i, part in enumerate(p)], ranks)
    found = [(i % 2, ids_of.get(part, 0)) for p in parts for i, part in enumerate(p)]
    token, token_id = (np.array(c) for c in zip(*found))
    ids = np.insert(ids, np.cumsum(counts)[token == 1], token_id[token == 1].astype(np.uint32))
    return ids, np.add.reduceat(counts + token, np.cumsum([0, *map(len, parts)])[:-1])


def _encode(texts: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of texts without added tokens.

    No token crosses a space before a visible character, so texts are cut there
    and each different word is encoded once.
    """
    encoding, sizes = _encoding(ranks)
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    first = (np.cumsum(lengths) - lengths)[lengths > 0]
    follows = data[1:]
    cuts = (data[:-1] == 32) & (((follows > 32) & (follows < 127)) | (follows == 0xC3))
    cuts[first] = True
    start = np.flatnonzero(cuts)
    if not len(start):
        return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
    size = np.diff(np.r_[start, len(data) - 1])
    # Words are told apart by a polynomial hash; the first word of a text and very long ones stand alone.
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(data) - 1, base)])
    sums = np.r_[np.uint64(0), np.cumsum((data[:-1].astype(np.uint64) + np.uint64(977)) * powers[:-1])]
    back = powers[len(data) - 1 - start]
    names = (sums[start + size] - sums[start]) * back
    names ^= names >> np.uint64(31)
    alone = size > 64
    alone[np.searchsorted(start, first)] = True
    names[alone] = np.arange(alone.sum(), dtype=np.uint64)
    _, index, word = np.unique(names, return_index=True, return_inverse=True)
    apart = np.isin(start[index], first)
    order = np.argsort(apart, kind="stable")
    index, place = index[order], np.argsort(order)
    inner, outer = np.split(index, [len(index) - apart.sum()])
    # Words that begin with a space keep their borders when joined, so one call encodes them all.
    joined = data[_ranges(start[inner], size[inner])].tobytes().decode()
    ids = np.array(encoding.encode_ordinary(joined), np.uint32)
    counts = np.diff(np.searchsorted(np.r_[0, np.cumsum(sizes[ids])], np.r_[0, np.cumsum(size[inner])]))
    heads = [encoding.encode_ordinary(data[s:s + n].tobytes().decode()) for s, n in zip(start[outer], size[outer])]
    ids = np.concatenate([ids, *(np.array(h, np.uint32) for h in heads)])
    counts = np.r_[counts, [len(h) for h in heads]].astype(np.int64)
    at = np.cumsum(counts) - counts
    word = place[word]
    per_word = counts[word]
    ends = np.r_[0, np.cumsum(per_word)][np.searchsorted(start, np.r_[0, np.cumsum(lengths)])]
    return ids[_ranges(at[word], per_word)], np.diff(ends)


def pieces(docs: DataFrame, ranks: bytes, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
           order_col: str | None = None, added: dict[str, int] | None = None) -> DataFrame:
    """Each document's ids plus a closing 0, cut at multiples of ``window``; ``__order`` is the document's place."""
    schema = f"{id_col} long, start long, length long, ids binary, doc_tokens long, __order long"
    names = [id_col, "start", "length", "ids", "doc_tokens", "__order"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            group = np.cumsum([len(t) for t in texts]) // STEP_BYTES
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                ids, counts = encode_texts([texts[i] for i in own], ranks, added)
                rows: list[tuple] = []
                at = 0
                for i, n in zip(own, counts):
                    whole = np.r_[ids[at:at + n], np.uint32(0)].astype("<u4")
                    at += n
                    name, place = batch.column(0)[i].as_py(), batch.column(2)[i].as_py()
                    rows += [(name, s, len(whole[s:s + window]), whole[s:s + window].tobytes(), n + 1, place)
                             for s in range(0, n + 1, window)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col(id_col).cast("long"), F.encode(text_col, "utf-8"),
                       F.col(order_col or id_col).cast("long").alias("__order")).mapInArrow(run, schema)


def repeat_counts(fills: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often each fill should repeat so that lengths add up to the histogram.

    ``fills`` has one row of lengths per fill, 0 where it has fewer. Solved by
    accelerated projected gradients; ``histogram[0]`` is not counted.
    """
    n = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, x, n) for column in fills.T)
        total[0] = 0
        return total

    def back(r: np.ndarray) -> np.ndarray:
        r[0] = 0
        return r[fills].sum(axis=1)

    steep = np.ones(len(fills))
    for _ in range(12):
        steep = back(used(steep))
        scale = np.linalg.norm(steep)
        steep /= scale
    x = ahead = np.zeros(len(fills))
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(ahead - back(used(ahead) - histogram) / (1.05 * scale), 0)
        faster = (1 + (1 + 4 * speed**2) ** 0.5) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fills and how often each is used, so that every piece counted in ``histogram`` has one place.

    ``histogram[n]`` counts the pieces of length n; its last index is the window.
    """
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    there = np.flatnonzero(left)
    a, b = (x.ravel() for x in np.meshgrid(there, np.r_[0, there]))
    c = window - a - b
    sound = (a >= b) & (b >= c) & (c >= 0) & ((left[np.maximum(c, 0)] > 0) | (c == 0)) & ((b > 0) | (c == 0))
    fills = np.stack([a, b, c], axis=1)[sound]
    if len(fills):
        wanted = repeat_counts(fills, left.astype(float))
        for i in np.argsort(-wanted, kind="stable"):
            times = int(np.ceil(wanted[i] - 0.25))
            if times <= 0:
                break
            fill = [int(n) for n in fills[i] if n]
            times = min(times, *(int(left[n]) // fill.count(n) for n in fill))
            if times:
                plan.append((tuple(fill), times))
                for n in fill:
                    left[n] -= times
    while left.any():
        room, fill, free = window, [], left.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            fill.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= fill[-1]
        times = min(int(left[n]) // fill.count(n) for n in fill)
        plan.append((tuple(fill), times))
        for n in fill:
            left[n] -= times
    return plan


def place_pieces(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, for pieces given in the order in which they are to be seen.

    The repeats of every fill are spread evenly over the order, and pieces of one
    length take their places in turn, so those of a sequence come from near each
    other. Sequences are numbered by the mean place of their pieces.
    """
    parts, first = [], 0
    for i, (fill, times) in enumerate(packing_plan(np.bincount(lengths, minlength=window + 1))):
        # Fills start apart from each other, or rare ones would all meet in the middle.
        when = (np.arange(times) + (i + 1) * 0.6180339887 % 1) / times
        for n, offset in zip(fill, np.cumsum((0, *fill))):
            parts.append((np.full(times, n), when, first + np.arange(times), np.full(times, offset)))
        first += times
    size, when, sequence, offset = (np.concatenate(c) for c in zip(*parts))
    slots, order = np.lexsort((when, size)), np.argsort(lengths, kind="stable")
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequences[order], offsets[order] = sequence[slots], offset[slots]
    means = np.bincount(sequences, np.arange(len(lengths))) / np.bincount(sequences)
    return np.argsort(np.argsort(means, kind="stable"))[sequences], offsets


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a byte-level vocabulary; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_added_tokens(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> dict[str, int]:
    """Strings that the vocabulary's JSON file adds as whole tokens, such as the end-of-text mark, and their ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   order_col: str | None = None, stretch: int = STRETCH, added: dict[str, int] | None = None) -> DataFrame:
    """One row per piece: ``<id>, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids, four bytes each, lowest byte first. Every
    document's ids, closed by a 0, lie in exactly one piece each; pieces fill a
    sequence from offset 0 without gaps. Strings in ``added`` become their one id;
    without it, they are ordinary text. Sequences follow the whole numbers in
    ``order_col``, by default the id. Null and empty texts are the 0 alone. Other
    columns are ignored; rows that repeat an id are packed each.
    """
    cut = saved(pieces(docs, ranks, window, id_col, text_col, order_col, added).withColumn("__piece", F.monotonically_increasing_id()),
                "pieces", compression="zstd")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("__at")
        sequences, offsets = place_pieces(table["length"].to_numpy(), window)
        return pa.table({"__piece": table["__piece"], "__stretch": table["__stretch"], "__sequence": sequences, "offset": offsets})

    # Places are found without the ids, which move once, to meet them.
    ranked = numbered(cut.select("__piece", "length", "__order", id_col, "start"), [F.col("__order"), F.col(id_col), F.col("start")], "__at")
    placed = saved(
        ranked.select("__piece", "length", "__at", F.expr(f"__at div {stretch}").alias("__stretch")).groupBy("__stretch")
        .applyInArrow(place, "__piece long, __stretch long, __sequence long, offset long"), "places")
    # One row per stretch.
    before = Window.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("__stretch").agg((F.max("__sequence") + 1).alias("__n")).select(
        "__stretch", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    places = placed.join(F.broadcast(starts), "__stretch").select(
        "__piece", (F.col("__first") + F.col("__sequence")).alias("sequence_id"), "offset")
    return cut.join(places.hint("shuffle_hash"), "__piece").drop("__piece", "__order")
