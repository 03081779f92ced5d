"""Vouchers read from export XML equal the landed rows they were written from."""

from __future__ import annotations

from xml.sax.saxutils import escape, quoteattr

from khata.operators import vouchers as V
from khata.sources import read_table
from khata.sources.documents import (
    BATCH_FIELDS,
    BILL_FIELDS,
    COST_CENTRE_FIELDS,
    INVENTORY_FIELDS,
    LEDGER_ENTRY_FIELDS,
    VOUCHER_FIELDS,
    scan_vouchers,
)


def _leaves(row, fields):
    return "".join(f"<{tag}>{escape(row[name])}</{tag}>" for name, tag in fields.items() if row[name] is not None)


def _list(items, tag, render):
    return "".join(f"<{tag}>{render(x)}</{tag}>" for x in (items or []))


def _entry(e):
    return (
        _leaves(e, LEDGER_ENTRY_FIELDS)
        + _list(e["bill_allocations"], "BILLALLOCATIONS.LIST", lambda b: _leaves(b, BILL_FIELDS))
        + _list(e["cost_centre_allocations"], "CATEGORYALLOCATIONS.LIST", lambda c: _leaves(c, COST_CENTRE_FIELDS))
    )


def _line(i):
    return _leaves(i, INVENTORY_FIELDS) + _list(
        i["batch_allocations"], "BATCHALLOCATIONS.LIST", lambda b: _leaves(b, BATCH_FIELDS)
    )


def _voucher(r) -> str:
    attrs = "".join(f" {k}={quoteattr(r[c])}" for k, c in (("GUID", "guid_attr"), ("REMOTEID", "remote_id")) if r[c] is not None)
    body = _leaves(r, VOUCHER_FIELDS)
    body += "".join(f"<{e['list_tag']}>{_entry(e)}</{e['list_tag']}>" for e in (r["ledger_entries"] or []))
    body += "".join(f"<{i['list_tag']}>{_line(i)}</{i['list_tag']}>" for i in (r["inventory_entries"] or []))
    body += _list(r["bill_allocations"], "BILLALLOCATIONS.LIST", lambda b: _leaves(b, BILL_FIELDS))
    return f"<TALLYMESSAGE><VOUCHER{attrs} VCHTYPE={quoteattr(r['voucher_type'])}>{body}</VOUCHER></TALLYMESSAGE>"


def _norm(v):
    """Empty and missing lists read the same; struct fields compared by name."""
    if isinstance(v, list):
        return tuple(_norm(x) for x in v) or None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _documents(spark, landed):
    rows = landed.dropDuplicates(["doc_id", "position"]).collect()
    by_doc: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
    docs = []
    for doc_id, vs in by_doc.items():
        vs.sort(key=lambda r: r["position"])
        body = "<ENVELOPE><BODY><DATA>" + "".join(_voucher(r) for r in vs) + "</DATA></BODY></ENVELOPE>"
        docs.append((doc_id, vs[0]["fetched_at"], body))
    frame = spark.createDataFrame(docs, "doc_id long, fetched_at timestamp, body string")
    return frame, rows


def test_scanned_vouchers_equal_the_landed_rows(spark, tiny):
    landed = read_table(spark, tiny, "vouchers")
    docs, rows = _documents(spark, landed)
    scanned = scan_vouchers(docs)
    assert scanned.columns == landed.columns
    # positions in a rendered document are renumbered from 0 in landed order
    renumber = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["position"])):
        renumber[(r["doc_id"], r["position"])] = sum(1 for k in renumber if k[0] == r["doc_id"])
    want = sorted(
        tuple(_norm(r[c]) if c != "position" else renumber[(r["doc_id"], r["position"])] for c in landed.columns)
        for r in rows
    )
    got = sorted(tuple(_norm(r[c]) for c in landed.columns) for r in scanned.collect())
    assert len(got) == len(want)
    assert got == want


def test_voucher_facts_from_documents_equal_facts_from_the_table(spark, tiny):
    landed = read_table(spark, tiny, "vouchers")
    docs, _ = _documents(spark, landed)
    cols = ["voucher_key", "voucher_type", "date", "party", "revision", "subtotal", "tax", "total", "is_cancelled"]
    from_docs = sorted(V.voucher_facts(scan_vouchers(docs)).select(*cols).collect())
    from_table = sorted(V.voucher_facts(landed).select(*cols).collect())
    assert from_docs == from_table
