"""Landed export documents: cleaning, validation and master-record scans.

Each landed document is one row ``(doc_id, entity, window_from, window_to,
fetch_seq, fetched_at, body)``. Documents are independent, so every step here
is a narrow, per-row transformation that parallelises over as many documents
as land; nothing is collected to the driver. XML is read with built-in
``from_xml`` (for well-formedness) and regular expressions over the cleaned
text (for records and fields), all on the JVM.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khata.functions import blank_to_null

# Record tag of each master entity, as the ERP names it.
ENTITY_TAGS = {
    "company": "COMPANY",
    "units": "UNIT",
    "currencies": "CURRENCY",
    "voucher_types": "VOUCHERTYPE",
    "stock_categories": "STOCKCATEGORY",
    "cost_categories": "COSTCATEGORY",
    "godowns": "GODOWN",
    "cost_centres": "COSTCENTRE",
}

# Code points that XML 1.0 forbids: controls other than tab, newline and carriage return, and two non-characters.
_FORBIDDEN = [c for c in range(32) if chr(c) not in "\t\n\r"] + [0xFFFE, 0xFFFF]
_FORBIDDEN_CHARS = "[" + "".join(f"\\x{{{c:x}}}" for c in _FORBIDDEN) + "]"
# Decimal and hexadecimal references to them.
_FORBIDDEN_REFS = f"&#0*(?:{'|'.join(map(str, _FORBIDDEN))});|&#[xX]0*(?i:{'|'.join(f'{c:x}' for c in _FORBIDDEN)});"
# An ampersand that starts neither a predefined entity nor a numeric reference.
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos);|#[0-9]+;|#[xX][0-9a-fA-F]+;)"

_UNKNOWN_REQUEST = r"(?i)(unknown request[^<]*|could not find[^<]*)"


def read_export_files(spark: SparkSession, path: str, glob: str = "*.xml") -> DataFrame:
    """One text row per landed export file: ``(path, fetched_at, body)``.

    The ERP writes UTF-16 with a byte-order mark by default, and UTF-8 when
    asked; both may sit in one folder. A file starting with a UTF-16 mark (in
    either byte order) is decoded as UTF-16, anything else as UTF-8 with a
    leading UTF-8 mark dropped. The binary file source lists and reads the
    files in parallel, one row per file, so many small responses form one
    input; ``fetched_at`` is the file's modification time.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    mark = F.hex(F.substring("content", 1, 2))
    utf16 = mark.isin("FFFE", "FEFF")
    body = F.when(utf16, F.decode("content", "UTF-16")).otherwise(
        F.regexp_replace(F.decode("content", "UTF-8"), "^\uFEFF", "")
    )
    return raw.select("path", F.col("modificationTime").alias("fetched_at"), body.alias("body"))


def entity_tag(entity: Column) -> Column:
    """Record tag (``UNIT``, ``GODOWN``...) of an entity name, NULL when it has none."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(ENTITY_TAGS.items())])
    return mapping[entity]


def sanitize_body(body: Column) -> Column:
    """Remove what XML 1.0 forbids and escape bare ampersands.

    Tab, newline, carriage return and characters above U+FFFF are kept.
    """
    t = F.regexp_replace(body, _FORBIDDEN_CHARS, "")
    # Ampersands go first: taking a reference out of ``&#&#4;4;`` would leave another one.
    t = F.regexp_replace(t, _BARE_AMPERSAND, "&amp;")
    return F.regexp_replace(t, _FORBIDDEN_REFS, "")


def sanitize_documents(docs: DataFrame) -> DataFrame:
    """The documents with their bodies made parseable."""
    return docs.withColumn("body", sanitize_body(F.col("body")))


def xml_text(c: Column) -> Column:
    """Text of an element: predefined entities decoded, trimmed, blank as NULL."""
    t = c
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return blank_to_null(t)


_CORRUPT_SCHEMA = T.StructType([T.StructField("_corrupt_record", T.StringType())])


def validate_responses(docs: DataFrame) -> DataFrame:
    """Mark each document accepted (``ok``) or ``failed`` with the reason.

    A document fails when its cleaned body is not well-formed XML, when a
    STATUS element holds anything but 1, when it holds a LINEERROR, or when it
    carries an unknown-request or could-not-find-report message. No STATUS, or
    an empty DATA, is fine. Adds ``status``, ``error`` and the cleaned ``body``.
    """
    clean = docs.withColumn("body", sanitize_body(F.col("body")))
    parsed = F.from_xml(
        F.col("body"), _CORRUPT_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    every_status = F.regexp_extract_all(F.col("body"), F.lit(r"(?s)<STATUS(?:\s[^>]*)?>(.*?)</STATUS>"), 1)
    status = F.get(F.filter(every_status, lambda s: F.trim(s) != "1"), 0)
    line_error = F.regexp_extract(F.col("body"), r"(?s)<LINEERROR>(.*?)</LINEERROR>", 1)
    has_line_error = F.col("body").rlike(r"<LINEERROR[\s>/]")
    message = F.regexp_extract(F.col("body"), _UNKNOWN_REQUEST, 1)
    malformed = parsed["_corrupt_record"].isNotNull()
    bad_status = status.isNotNull()
    error = (
        F.when(malformed, F.lit("malformed"))
        .when(has_line_error, F.coalesce(xml_text(line_error), F.lit("line error")))
        .when(bad_status, F.concat(F.lit("status "), F.trim(status)))
        .when(message != "", F.trim(message))
    )
    return clean.withColumn("error", error).withColumn(
        "status", F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("failed"))
    )


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Documents that passed validation, with cleaned bodies."""
    return validate_responses(docs).filter(F.col("status") == "ok").drop("status", "error")


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Documents that failed validation, for the rejects table."""
    return validate_responses(docs).filter(F.col("status") == "failed")


_CHILD_RE = r"(?s)<([A-Za-z_][A-Za-z0-9_.]*)(?:\s[^>]*)?>(.*?)</\1>"


def _first_fields(tags: Column, values: Column) -> Column:
    """Map of tag to trimmed text, keeping the first of a repeated tag."""
    pairs = F.arrays_zip(tags.alias("t"), values.alias("v"))
    indexed = F.transform(pairs, lambda p, i: F.struct(p["t"].alias("t"), p["v"].alias("v"), i.alias("i")))
    firsts = F.filter(indexed, lambda x: F.array_position(tags, x["t"]) == x["i"] + 1)
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["t"], xml_text(x["v"]))))


def regroup_flat_records(docs: DataFrame) -> DataFrame:
    """Cut flat runs of sibling tags into one record per ``<TNAME>`` tag.

    For entity tag T, each ``<TNAME>`` opens a record and the following
    ``<TX>`` siblings up to the next ``<TNAME>`` are its field X; tags before
    the first ``<TNAME>`` are dropped; the first of a repeated field wins.
    Documents with a COLLECTION element use the nested layout and give no
    rows. Returns ``(doc_id, record_no, field, value)``.
    """
    tagged = sanitize_documents(docs).select(
        "doc_id", entity_tag(F.col("entity")).alias("tag"), "body"
    ).filter(F.col("tag").isNotNull() & ~F.col("body").rlike(r"<COLLECTION[\s>/]"))
    chunk_re = F.concat(F.lit("(?s)<"), F.col("tag"), F.lit("NAME>.*?(?=<"), F.col("tag"), F.lit("NAME>|$)"))
    chunks = tagged.select(
        "doc_id", "tag", F.posexplode(F.regexp_extract_all(F.col("body"), chunk_re, 0)).alias("record_no", "chunk")
    )
    fields = chunks.select(
        "doc_id", "record_no", "tag",
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all(F.col("chunk"), F.lit(_CHILD_RE), 1).alias("t"),
                F.regexp_extract_all(F.col("chunk"), F.lit(_CHILD_RE), 2).alias("v"),
            )
        ).alias("i", "p"),
    )
    fields = fields.filter(F.col("p.t").startswith(F.col("tag"))).select(
        "doc_id",
        F.col("record_no").cast("int").alias("record_no"),
        F.expr("substring(p.t, length(tag) + 1)").alias("field"),
        xml_text(F.col("p.v")).alias("value"),
        "i",
    ).filter(F.col("field") != "")
    return (
        fields.groupBy("doc_id", "record_no", "field")
        .agg(F.min_by("value", "i").alias("value"))
    )


def _flat_records(docs: DataFrame) -> DataFrame:
    flat = regroup_flat_records(docs)
    return flat.groupBy("doc_id", "record_no").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields")
    ).select(
        "doc_id", "record_no",
        F.col("fields")["NAME"].alias("_attr_name"),
        F.lit(None).cast("string").alias("_attr_guid"),
        "fields",
    )


def _nested_records(docs: DataFrame) -> DataFrame:
    elem_re = F.concat(F.lit("(?s)<"), F.col("tag"), F.lit(r"((?:\s[^>]*?)?)(?:/>|>(.*?)</"), F.col("tag"), F.lit(">)"))
    tagged = docs.select("doc_id", entity_tag(F.col("entity")).alias("tag"), "body").filter(
        F.col("tag").isNotNull()
        & (F.col("body").rlike(r"<COLLECTION[\s>/]") | ~F.col("body").contains(F.concat(F.lit("<"), F.col("tag"), F.lit("NAME>"))))
    )
    elems = tagged.select(
        "doc_id",
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all(F.col("body"), elem_re, 1).alias("a"),
                F.regexp_extract_all(F.col("body"), elem_re, 2).alias("b"),
            )
        ).alias("record_no", "e"),
    )
    inner = F.col("e.b")
    return elems.select(
        "doc_id",
        F.col("record_no").cast("int").alias("record_no"),
        xml_text(F.regexp_extract(F.col("e.a"), r'(?:^|\s)NAME="([^"]*)"', 1)).alias("_attr_name"),
        xml_text(F.regexp_extract(F.col("e.a"), r'(?:^|\s)GUID="([^"]*)"', 1)).alias("_attr_guid"),
        _first_fields(
            F.regexp_extract_all(inner, F.lit(_CHILD_RE), 1),
            F.regexp_extract_all(inner, F.lit(_CHILD_RE), 2),
        ).alias("fields"),
    )


def scan_master_records(docs: DataFrame) -> DataFrame:
    """Master records of accepted documents in either layout.

    A document in the flat layout gives the records of
    :func:`regroup_flat_records`; any other gives each element
    named by the entity's tag at any depth, once. ``name`` is the NAME
    attribute, else the NAME child; ``guid`` the GUID attribute, else child.
    Records without a name are dropped. The receivables report is not a
    master and is left out.
    """
    ok = accepted_documents(docs.filter(F.col("entity") != "outstanding"))
    meta = ok.select("doc_id", "entity", "fetched_at", "fetch_seq")
    recs = _flat_records(ok).unionByName(_nested_records(ok))
    out = recs.join(meta, "doc_id").select(
        "doc_id",
        "record_no",
        "entity",
        F.coalesce(F.col("_attr_name"), F.col("fields")["NAME"]).alias("name"),
        F.coalesce(F.col("_attr_guid"), F.col("fields")["GUID"]).alias("guid"),
        "fields",
        "fetched_at",
        "fetch_seq",
    )
    return out.filter(F.col("name").isNotNull())


# --- vouchers in export documents -------------------------------------------------

# Voucher elements anywhere in a document; VOUCHERTYPENAME and the like do
# not match because the tag name must end at white space or ">".
_VOUCHER_RE = r"(?s)<VOUCHER(?:\s[^>]*)?>.*?</VOUCHER>"
# The two ledger-entry list tags and the two stock-line list tags, in the
# ERP's names. Each pair is read as one list in document order, keeping the tag.
LEDGER_LIST_TAGS = ("ALLLEDGERENTRIES.LIST", "LEDGERENTRIES.LIST")
INVENTORY_LIST_TAGS = ("ALLINVENTORYENTRIES.LIST", "INVENTORYENTRIES.LIST")

# Landed voucher column for each child tag of VOUCHER.
VOUCHER_FIELDS = {
    "guid": "GUID",
    "alter_id": "ALTERID",
    "vch_date": "DATE",
    "voucher_type": "VOUCHERTYPENAME",
    "voucher_number": "VOUCHERNUMBER",
    "party_name": "PARTYLEDGERNAME",
    "party_gstin": "PARTYGSTIN",
    "party_pincode": "PARTYPINCODE",
    "party_city": "PARTYCITY",
    "buyer_state": "STATENAME",
    "amount": "AMOUNT",
    "narration": "NARRATION",
    "is_cancelled": "ISCANCELLED",
    "is_optional": "ISOPTIONAL",
    "is_post_dated": "ISPOSTDATED",
}
# Where a voucher without the child tag may carry the value: an attribute (with
# a leading underscore) or a tag of its buyer.
VOUCHER_FALLBACKS = {
    "voucher_type": "_VCHTYPE",
    "voucher_number": "_VCHNUMBER",
    "party_gstin": "BASICBUYERPARTYGSTIN",
    "party_pincode": "BASICBUYERPINCODE",
    "buyer_state": "BASICBUYERSTATE",
}
BILL_FIELDS = {"name": "NAME", "bill_type": "BILLTYPE", "amount": "AMOUNT", "credit_period": "BILLCREDITPERIOD"}
COST_CENTRE_FIELDS = {"category": "CATEGORY", "cost_centre": "COSTCENTRE", "amount": "AMOUNT"}
LEDGER_ENTRY_FIELDS = {
    "ledger_name": "LEDGERNAME",
    "amount": "AMOUNT",
    "is_party_ledger": "ISPARTYLEDGER",
    "is_deemed_positive": "ISDEEMEDPOSITIVE",
    "gst_tax_type": "GSTTAXTYPE",
}
INVENTORY_FIELDS = {
    "stock_item": "STOCKITEMNAME",
    "godown": "GODOWNNAME",
    "billed_qty": "BILLEDQTY",
    "actual_qty": "ACTUALQTY",
    "rate": "RATE",
    "amount": "AMOUNT",
    "discount": "DISCOUNT",
}
BATCH_FIELDS = {
    "batch_name": "BATCHNAME",
    "godown": "GODOWNNAME",
    "billed_qty": "BILLEDQTY",
    "amount": "AMOUNT",
    "mfd_on": "MFDON",
    "expiry_date": "EXPIRYDATE",
}
# Stand-in element names for the merged ledger and stock lists.
_LEDGER_ITEM = "KHATALEDGERENTRY"
_STOCK_ITEM = "KHATASTOCKLINE"


def _text_fields(fields: dict[str, str]) -> list[T.StructField]:
    return [T.StructField(tag, T.StringType()) for tag in fields.values()]


def _voucher_schema() -> T.StructType:
    bill = T.StructType(_text_fields(BILL_FIELDS))
    centre = T.StructType(_text_fields(COST_CENTRE_FIELDS))
    batch = T.StructType(_text_fields(BATCH_FIELDS))
    entry = T.StructType(
        [T.StructField("_TAG", T.StringType())] + _text_fields(LEDGER_ENTRY_FIELDS) + [
            T.StructField("BILLALLOCATIONS.LIST", T.ArrayType(bill)),
            T.StructField("CATEGORYALLOCATIONS.LIST", T.ArrayType(centre)),
        ]
    )
    line = T.StructType(
        [T.StructField("_TAG", T.StringType())] + _text_fields(INVENTORY_FIELDS)
        + [T.StructField("BATCHALLOCATIONS.LIST", T.ArrayType(batch))]
    )
    return T.StructType(
        [T.StructField("_GUID", T.StringType()), T.StructField("_REMOTEID", T.StringType())]
        + _text_fields(VOUCHER_FIELDS) + _text_fields(VOUCHER_FALLBACKS) + [
            T.StructField(_LEDGER_ITEM, T.ArrayType(entry)),
            T.StructField(_STOCK_ITEM, T.ArrayType(line)),
            T.StructField("BILLALLOCATIONS.LIST", T.ArrayType(bill)),
        ]
    )


def _merge_lists(xml: Column, tags: tuple[str, ...], item: str) -> Column:
    """Rename each list tag in ``tags`` to ``item`` carrying the tag as an attribute."""
    names = "|".join(t.replace(".", r"\.") for t in tags)
    opened = F.regexp_replace(xml, f"<({names})>", f'<{item} TAG="$1">')
    return F.regexp_replace(opened, f"</(?:{names})>", f"</{item}>")


def _struct_of(x: Column, fields: dict[str, str]) -> Column:
    return F.struct(*[x[tag].alias(name) for name, tag in fields.items()])


def scan_vouchers(docs: DataFrame) -> DataFrame:
    """One landed voucher row per VOUCHER element of each document, at any depth.

    ``docs`` holds ``doc_id``, ``fetched_at`` and a sanitised ``body``. The
    rows have the columns of the landed voucher table, every leaf kept as the
    text the ERP sent (surrounding spaces included), so every voucher job
    runs on them unchanged. ``position`` is the element's 0-based place in its
    document. Type, number and party details that have no tag of their own come
    from the voucher's attributes or its buyer tags. Ledger entries of both list tags form one list in document
    order with the tag in ``list_tag``, and likewise for stock lines. Each
    document is parsed on its own, so the work spreads over documents.
    """
    found = docs.select(
        "doc_id", "fetched_at", F.posexplode(F.regexp_extract_all("body", F.lit(_VOUCHER_RE), 0)).alias("position", "xml")
    )
    xml = _merge_lists(_merge_lists(F.col("xml"), LEDGER_LIST_TAGS, _LEDGER_ITEM), INVENTORY_LIST_TAGS, _STOCK_ITEM)
    parsed = found.select(
        "doc_id", F.col("position").cast("int").alias("position"), "fetched_at",
        F.from_xml(xml, _voucher_schema(), {"ignoreSurroundingSpaces": "false"}).alias("v"),
    )
    v = F.col("v")

    def bills(c: Column) -> Column:
        return F.transform(c, lambda b: _struct_of(b, BILL_FIELDS))

    entries = F.transform(
        v[_LEDGER_ITEM],
        lambda e: F.struct(
            e["_TAG"].alias("list_tag"),
            *[e[tag].alias(name) for name, tag in LEDGER_ENTRY_FIELDS.items()],
            bills(e["BILLALLOCATIONS.LIST"]).alias("bill_allocations"),
            F.transform(e["CATEGORYALLOCATIONS.LIST"], lambda c: _struct_of(c, COST_CENTRE_FIELDS)).alias(
                "cost_centre_allocations"
            ),
        ),
    )
    lines = F.transform(
        v[_STOCK_ITEM],
        lambda i: F.struct(
            i["_TAG"].alias("list_tag"),
            *[i[tag].alias(name) for name, tag in INVENTORY_FIELDS.items()],
            F.transform(i["BATCHALLOCATIONS.LIST"], lambda b: _struct_of(b, BATCH_FIELDS)).alias("batch_allocations"),
        ),
    )

    def field(name: str, tag: str) -> Column:
        if name not in VOUCHER_FALLBACKS:
            return v[tag].alias(name)
        found = F.when(blank_to_null(v[tag]).isNotNull(), v[tag])
        return F.coalesce(found, v[VOUCHER_FALLBACKS[name]], v[tag]).alias(name)

    header = [field(name, tag) for name, tag in VOUCHER_FIELDS.items()]
    return parsed.select(
        "doc_id", "position", "fetched_at",
        v["_GUID"].alias("guid_attr"), header[0], v["_REMOTEID"].alias("remote_id"), *header[1:],
        entries.alias("ledger_entries"), lines.alias("inventory_entries"),
        bills(v["BILLALLOCATIONS.LIST"]).alias("bill_allocations"),
    )
