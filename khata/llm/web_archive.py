"""Web pages as WARC archives, and a globally ordered index of their captures.

Pages are written as WARC files in which every record is compressed by itself.
Reading them back gives one sorted run of index entries per file. The runs are
range-partitioned by key, and each partition merges its parts of the runs with a
loser tree. An entry says where its record lies, so that one record can be read
without the rest of its file.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khata.llm.tables import partition_count, saved
from khata.session import working_dir

#: Payloads from this size on are stored once; later and earlier captures refer to it.
REVISIT_BYTES = 1000
#: A file is closed before its compressed records pass this size; a larger record has a file of its own.
FILE_BYTES = 128 << 20
#: The text writer ends every row with a separator. An empty gzip member holds nothing, so readers pass over it.
SEPARATOR = gzip.compress(b"", mtime=0)
READ_BYTES = 1 << 14
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, file string, offset long, length long")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, without scheme or www."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def write_archive(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", revisit_bytes: int = REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` to a new folder, as gzip members in files of ``file_bytes`` at most.

    Of equal payloads of at least ``revisit_bytes``, the largest id is stored as a
    response and the others as revisits that name it. Null payloads are empty,
    null URLs blank, null times the start of 1970.
    """
    body = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7f]+", "%20").alias("url"),
        F.date_format(F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"),
        body.alias("body"), F.octet_length(body).alias("size"), F.sha1(F.encode(body, "utf-8")).alias("digest"))
    # Written first, so that a payload with very many captures can be split in the join.
    stored = saved(rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(stored, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = "<urn:page:%s>"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    lines = [
        F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: " + name, F.coalesce(F.col("id").cast("string"), F.lit(""))),
        F.concat(F.lit("WARC-Date: "), "at"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.format_string(
            "WARC-Refers-To: " + name + "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            F.col("first").cast("string"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = size = 0
        for batch in batches:
            volumes, members = [], []
            for text in batch.column(0):
                members.append(gzip.compress(text.as_py(), 6, mtime=0))
                more = len(members[-1]) + len(SEPARATOR)
                if size and size + more > file_bytes:
                    volume, size = volume + 1, 0
                size += more
                volumes.append(volume)
            yield pa.RecordBatch.from_arrays([pa.array(volumes, pa.int32()), pa.array(members, pa.binary())], ["volume", "member"])

    ordered = rows.sortWithinPartitions("url", "at", "id").select(F.encode(record, "utf-8").alias("record"))
    # The writer passes the bytes of a string on as they are.
    ordered.mapInArrow(compress, "volume int, member binary").select("volume", F.col("member").cast("string")).write.partitionBy(
        "volume").options(lineSep=SEPARATOR.decode("latin-1"), encoding="ISO-8859-1", compression="none").text(path)


def members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that holds anything."""
    view, at = memoryview(data), 0
    while at < len(data):
        start, unzip, parts = at, zlib.decompressobj(31), []
        while not unzip.eof:
            piece = view[at:at + READ_BYTES]
            if not piece:
                raise EOFError(f"the record at {start} is cut off")
            parts.append(unzip.decompress(piece))
            at += len(piece) - len(unzip.unused_data)
        if any(parts):
            yield start, at - start, b"".join(parts)


def stored_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one capture, from the ``length`` bytes at ``offset`` of its ``file``."""
    return next(records(gzip.decompress(data)))


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = {k.lower(): v.strip() for k, _, v in (
            line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
        size = int(fields["content-length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 8 + size


def _entry(fields: dict[str, str], block: bytes) -> tuple:
    def page(field: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))
        return int(found[1]) if found else None

    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (url_key(fields["warc-target-uri"]), fields["warc-date"], page("warc-record-id"), kind, size, digest,
            page("warc-refers-to"))


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a new entry replays one path."""
    heads = [iter(run) for run in runs]
    current = [next(h, None) for h in heads]
    keys = [None if e is None else _order(e) for e in current]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and keys[a] <= keys[b]

    k = len(runs)
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and current[best] is not None:
        yield current[best]
        current[best] = next(heads[best], None)
        keys[best] = None if current[best] is None else _order(current[best])
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all captures in an archive folder, ordered by URL key, time and page over all partitions.

    Columns: ``url_key, captured_at, page_id, record_type, payload_bytes,
    payload_digest, refers_to``, and ``file, offset, length`` of the compressed
    record. Digests and sizes are taken from the stored payload, for revisits from
    the record's fields.
    """
    names = [f.split()[0] for f in ENTRY.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                run = sorted(((*_entry(*record), file.as_py(), offset, length) for offset, length, member in members(content.as_py())
                              for record in records(member)), key=_order)
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*run), shape)], names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(entry[names.index("file")], []).append(entry)
        for run in runs.values():
            run.sort(key=_order)  # sorted already, unless a shuffle block was fetched out of order
        rows = list(merge_runs(list(runs.values())))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), shape)], names)

    shape = pa.schema([(n, pa.int64() if f.endswith("long") else pa.string()) for n, f in zip(names, ENTRY.split(", "))])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = saved(files.mapInArrow(scan, ENTRY), "capture-runs")
    ranged = runs.repartitionByRange(partition_count(spark), "url_key", "captured_at", "page_id")
    return ranged.mapInArrow(merge, ENTRY)


def archived_pages(pages: DataFrame, captured_at: Column, **columns: str) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder and return its capture index."""
    path = f"{working_dir(pages.sparkSession)}/archive-{uuid.uuid4().hex}"
    write_archive(pages, path, captured_at, **columns)
    return capture_index(pages.sparkSession, path)
