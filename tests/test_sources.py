"""Export files on disk: every encoding the ERP writes reads back to the same text."""

from __future__ import annotations

import codecs
import os

from pyspark.sql import functions as F

from khata.sources import read_table
from khata.sources.documents import read_export_files, validate_responses

ENCODINGS = {
    "utf16le": lambda t: codecs.BOM_UTF16_LE + t.encode("utf-16-le"),
    "utf16be": lambda t: codecs.BOM_UTF16_BE + t.encode("utf-16-be"),
    "utf8bom": lambda t: codecs.BOM_UTF8 + t.encode("utf-8"),
    "utf8": lambda t: t.encode("utf-8"),
}


def test_export_files_round_trip_in_every_encoding(spark, tiny, tmp_path):
    docs = read_table(spark, tiny, "raw_exports").select("doc_id", "body").orderBy("doc_id").collect()
    folder = tmp_path / "exports"
    folder.mkdir()
    names = list(ENCODINGS)
    want = {}
    for i, row in enumerate(docs):
        enc = names[i % len(names)]
        name = f"doc{row.doc_id}_{enc}.xml"
        (folder / name).write_bytes(ENCODINGS[enc](row.body))
        want[name] = row.body
    (folder / "notes.txt").write_text("not an export")
    got = {os.path.basename(r.path): r.body for r in read_export_files(spark, str(folder)).collect()}
    assert got == want


def test_validation_of_files_matches_validation_of_the_table(spark, tiny, tmp_path):
    table = read_table(spark, tiny, "raw_exports")
    folder = tmp_path / "exports"
    folder.mkdir()
    for row in table.select("doc_id", "body").collect():
        (folder / f"{row.doc_id}.xml").write_bytes(ENCODINGS["utf16le"](row.body))
    from_files = validate_responses(read_export_files(spark, str(folder))).select(
        F.regexp_extract(F.col("path"), r"/(\d+)\.xml$", 1).cast("long").alias("doc_id"), "status", "error"
    )
    from_table = validate_responses(table).select("doc_id", "status", "error")
    assert sorted(from_files.collect()) == sorted(from_table.collect())
