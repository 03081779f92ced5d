"""Passages that an earlier document already holds, by prefix doubling on sampled positions.

The name of 2n bytes at a position is made from the names of n bytes there and n
bytes on, so names of 16 and then 50 bytes cost a few steps each. Not every
position is sorted: of all 16-byte names in a 50-byte string the smallest stands
for it, and equal strings have the same one. Spark first finds which of these
names occur in two documents. Only strings with such a name go on, and are sorted
by it and document to find who held each 50-byte string first.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khata.llm.tables import partition_count, saved

#: Length in bytes from which a repeated passage counts.
PASSAGE = 50
GRAM = 16
#: First bits of a name that mark it as found in two documents: a map of 16 MB for
#: any corpus. Names that share them only cost time, as every 50-byte string is
#: compared in the end.
MARK_BITS = 27
#: First bits of a name that are counted: a bucket, and a place in it that takes two bytes.
BUCKET_BITS, PLACE_BITS = 17, 16
FLUSH_NAMES = 4_000_000
STEP_BYTES = 2_000_000


def names(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name of the ``size`` bytes from each position, by doubling; ``size`` is at least 16."""
    known = data.astype(np.uint64)
    for step in (1, 2, 4):
        known = known[:-step] | known[step:] << np.uint64(8 * step)
    have = 8
    while have < size:
        step = min(have, size - have)
        pair = known[:-step] * np.uint64(0x9E3779B97F4A7C15)
        pair ^= pair >> np.uint64(29)
        pair += known[step:]
        pair *= np.uint64(0xBF58476D1CE4E5B9)
        pair ^= pair >> np.uint64(32)
        known, have = pair, have + step
    return known


def leading_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with one smallest 16-byte name: ``name, first, past the last``.

    ``data`` holds texts one after another, ``ends`` where each ends; no string crosses texts.
    """
    nothing = np.empty(0, np.int64)
    if len(data) < PASSAGE:
        return nothing.astype(np.uint64), nothing, nothing
    least, width = names(data, GRAM), 1
    while width < PASSAGE - GRAM + 1:
        step = min(width, PASSAGE - GRAM + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    begins = np.r_[0, ends[:-1]]
    fits = ends - begins >= PASSAGE
    begins, stops = begins[fits], ends[fits] - PASSAGE + 1
    new = np.r_[True, least[1:] != least[:-1]]
    new[begins] = True
    inside = np.zeros(len(least) + 1, np.int8)
    inside[begins] += 1
    inside[stops] -= 1
    first = np.flatnonzero(new & (np.cumsum(inside[:-1]) > 0))
    past = np.minimum(np.r_[first[1:], len(least)], stops[np.searchsorted(begins, first, "right") - 1])
    # Smallest names crowd at the low end; turned by an odd factor, they fill the whole range.
    return least[first] * np.uint64(0xD6E8FEB86659FD93), first, past


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a batch in steps of bounded size: ``row numbers, bytes of their texts, where each ends``."""
    texts = [t.as_py() or b"" for t in batch.column(2)]
    step = np.cumsum([len(t) for t in texts]) // STEP_BYTES
    for s in np.unique(step):
        rows = np.flatnonzero(step == s)
        yield rows, np.frombuffer(b"".join(texts[i] for i in rows), np.uint8), np.cumsum([len(texts[i]) for i in rows])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def shared_names(texts: DataFrame) -> np.ndarray:
    """Bitmap of the leading names that at least two documents hold.

    Tasks send the names of their documents as sorted two-byte places per bucket.
    """
    counted = BUCKET_BITS + PLACE_BITS

    def places(names_of: list[np.ndarray], texts_of: list[np.ndarray]) -> pa.RecordBatch:
        name, text = np.concatenate(names_of) >> np.uint64(64 - counted), np.concatenate(texts_of)
        order = np.lexsort((text, name))
        name, text = name[order], text[order]
        once = np.r_[True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])][:len(name)]
        name = name[once]
        bucket, size = np.unique(name >> np.uint64(PLACE_BITS), return_counts=True)
        data = (name & np.uint64((1 << PLACE_BITS) - 1)).astype("<u2")
        column = pa.Array.from_buffers(pa.binary(), len(bucket), [
            None, pa.py_buffer(np.r_[0, np.cumsum(2 * size)].astype(np.int32)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), column], ["bucket", "places"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name_parts, text_parts, seen, have = [], [], 0, 0
        for batch in batches:
            for rows, data, ends in _steps(batch):
                name, first, _ = leading_runs(data, ends)
                name_parts.append(name)
                text_parts.append(seen + np.searchsorted(ends, first, "right"))
                seen, have = seen + len(rows), have + len(name)
                if have > FLUSH_NAMES:
                    yield places(name_parts, text_parts)
                    name_parts, text_parts, have = [], [], 0
        if have:
            yield places(name_parts, text_parts)

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buckets come in order; only the last one of a batch can go on in the next.
        held = np.empty(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            ready = held
            if batch is not None and batch.num_rows:
                column = batch.column(1)
                ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
                low = np.frombuffer(column.buffers()[2], "<u2")[ends[0] // 2:ends[-1] // 2]
                bucket = np.repeat(batch.column(0).to_numpy().astype(np.int64), np.diff(ends) // 2)
                every = np.r_[held, bucket << PLACE_BITS | low]
                last = every >> PLACE_BITS == bucket[-1]
                ready, held = every[~last], every[last]
                # A name needs to be held twice at most.
                found, count = np.unique(held, return_counts=True)
                held = np.repeat(found, np.minimum(count, 2))
            name, count = np.unique(ready, return_counts=True)
            bits = np.unique(name[count > 1] >> counted - MARK_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(bits + 1)], ["bit"])

    sent = texts.mapInArrow(send, "bucket int, places binary").repartition(partition_count(texts.sparkSession), "bucket")
    maps = sent.sortWithinPartitions("bucket").mapInArrow(twice, "bit long").groupBy(
        F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    marks = np.zeros(((1 << MARK_BITS) // 32768, 4096), np.uint8)
    for bucket, bits in zip(maps["bucket"].to_pylist(), maps["bits"].to_pylist()):
        marks[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, text_key, spans``: byte ranges that hold a 50-byte string of a document with a smaller id.

    ``texts`` has ``id, text_key`` and the text's bytes. Ranges may overlap.
    """
    marks = texts.sparkSession.sparkContext.broadcast(shared_names(texts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = marks.value
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            for rows, data, ends in _steps(batch):
                name, first, past = leading_runs(data, ends)
                bit = (name >> np.uint64(64 - MARK_BITS)).astype(np.int64)
                keep = known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                name, first, size = name[keep], first[keep], (past - first)[keep] + PASSAGE - 1
                text = np.searchsorted(ends, first, "right")
                strings = pa.Array.from_buffers(pa.binary(), len(name), [
                    None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(data[_ranges(first, size)])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((name >> np.uint64(24)).astype(np.int64)), pa.array(ids[rows[text]]), pa.array(keys[rows[text]]),
                     pa.array(first - np.r_[0, ends][text]), strings], ["name", "id", "text_key", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by name and id, so the first holder of a string has the smallest
        # id. What is kept from batch to batch is each string of the last name once.
        held, holders = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            name, ids, keys, starts = (batch.column(i).to_numpy() for i in range(4))
            column = batch.column(4)
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            offsets -= offsets[0]
            counts = np.diff(offsets) - PASSAGE + 1
            row = np.repeat(np.arange(len(name)), counts)
            string = names(data, PASSAGE)[_ranges(offsets[:-1], counts)]
            every, owner = np.r_[held, string], np.r_[holders, ids[row]]
            distinct, at, inverse = np.unique(every, return_index=True, return_inverse=True)
            repeated = owner[at][inverse[len(held):]] < ids[row]
            same = name == name[-1]
            last = np.unique(inverse[len(held):][same[row]])
            if same.all():
                last = np.union1d(last, inverse[:len(held)])
            held, holders = distinct[last], owner[at][last]
            edge = np.r_[True, row[1:] != row[:-1]]
            begin = np.flatnonzero(repeated & (edge | ~np.r_[False, repeated[:-1]]))
            end = np.flatnonzero(repeated & (np.r_[edge[1:], True] | ~np.r_[repeated[1:], False]))
            own = row[begin]
            base = starts[own] - (np.cumsum(counts) - counts)[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[own]), pa.array(keys[own]), pa.array(base + begin), pa.array(base + end + PASSAGE)],
                ["id", "text_key", "start", "stop"])

    strings = texts.mapInArrow(cut, "name long, id long, text_key int, start long, bytes binary")
    ordered = strings.repartition(partition_count(texts.sparkSession), "name").sortWithinPartitions("name", "id")
    found = ordered.mapInArrow(compare, "id long, text_key int, start long, stop long")
    return found.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_bytes: bool = False) -> DataFrame:
    """``<id>, n_bytes, n_removed, n_spans, kept_sha256`` per document; ``with_bytes`` adds ``kept``, the bytes that stay.

    A byte goes when a 50-byte string over it also starts in a document with a
    smaller id; strings are those of the input. Null texts are empty. Rows
    without an id come after all others, and rows that share an id do not count
    as earlier than each other; they are told apart by a 16-bit hash of the text.
    Other columns are ignored.
    """
    body = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                        F.pmod(F.xxhash64(text_col), F.lit(1 << 16)).cast("int").alias("text_key"), body.alias("bytes"))
    spans = saved(repeated_spans(texts), "repeated-spans")

    shape = {**dict.fromkeys((id_col, "n_bytes", "n_removed", "n_spans"), pa.int64()), "kept_sha256": pa.string()}
    if with_bytes:
        shape["kept"] = pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id, text, spans in zip(*batch.columns):
                data = np.frombuffer(text.as_py(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, stop = (c.to_numpy() for c in spans.values.flatten())
                    depth = np.bincount(start, minlength=len(depth)) - np.bincount(stop, minlength=len(depth))
                gone = np.cumsum(depth)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((None if id.as_py() == (1 << 63) - 1 else id.as_py(), len(data), int(gone.sum()),
                             int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0,
                             hashlib.sha256(kept).hexdigest(), kept)[:len(shape)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), shape.values())], list(shape))

    # Spans grow with the corpus, so the plan never counts on broadcasting them.
    joined = texts.join(spans.hint("merge"), ["id", "text_key"], "left").select("id", "bytes", "spans")
    return joined.mapInArrow(run, f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * with_bytes)
