"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import uuid
import zlib
from datetime import date, timedelta
from urllib.parse import unquote, urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from khata.llm import (curve_shards, exact_copies, fingerprints, nearest_vectors, packing, passages, pseudonyms, quality,
                       queries, source_mix, web_archive)
from khata.llm.tables import saved
from khata.session import working_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, position int, id string"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 8))) for _ in range(words))


#: Made up for the tests: copies, a near copy, blanks, a null, a very long text, and columns named like results.
TEXTS = [sentence(1), sentence(2), sentence(1), sentence(1).replace(" ", "\n\t", 3), "", None, " \n", "x", sentence(3, 30_000),
         sentence(2, 60) + " " + sentence(4, 8), sentence(2), "é ü 漢字 " + sentence(5), sentence(6, 400), sentence(6, 399) + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i == 3 else f"s{i % 3 and 1}", None, "clash", i, "clash")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def rows_by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_nearest_vectors_match_brute_force(spark):
    make = np.random.default_rng(3)
    vectors = make.standard_normal((900, 16)).astype(np.float32)
    vectors[100:160] = vectors[7]  # one vector many times
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(1000 + i, v, "clash") for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest_vectors.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5, block=300).collect()
    wide, hits = vectors.astype(float), 0
    for query in range(0, 900, 20):
        scores = (wide * wide[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 45 and len(found) == 5 * 45
    assert nearest_vectors.nearest_vectors(df.where("vec_id >= 1000"), F.lit(True)).count() == 0


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbouring_cells(spark, dims):
    cells = list(itertools.product(range(8), repeat=dims))
    df = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(dims)))
    at = sorted((r[-1], tuple(r[:-1])) for r in df.select("*", curve_shards.curve_index([F.col(c) for c in df.columns], 3)).collect())
    assert [p for p, _ in at] == list(range(8**dims))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in itertools.pairwise(at))


def test_text_columns_count_by_their_whole_value(spark):
    site = F.concat(F.lit("https://www.example.org/crawl/"), F.format_string("%02d", F.col("doc_id") % 32))
    rows = spark.range(3200).withColumnRenamed("id", "doc_id").withColumn("site", site)
    shards = curve_shards.curve_shards(rows, ["site"], 16).groupBy("shard").agg(F.count_distinct("site").alias("sites"), F.count("*").alias("n")).collect()
    assert len(shards) == 16 and all((r.sites, r.n) == (2, 200) for r in shards)


def test_shards_are_even_and_gapless(docs):
    rows = curve_shards.curve_shards(docs, ["source", "lang", "n_chars"], 4).collect()
    shards = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == len(TEXTS) and sorted(map(len, shards)) == [3, 3, 4, 4]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert curve_shards.curve_shards(docs.where("false"), ["source"], 4).count() == 0


def test_shard_and_mix_jobs_move_whole_documents(spark, docs, tmp_path):
    docs.drop("shard", "position", "id").write.parquet(f"{tmp_path}/documents.parquet")
    sharded = queries.document_shards(spark, str(tmp_path))
    assert any("/shard=" in f for f in sharded.inputFiles())
    want = {i: ((t or "").encode(), t) for i, t in enumerate(TEXTS)}
    assert {i: (r.size, r.text_crc32) for i, r in rows_by_id(sharded).items()} == {
        i: (len(b) + 1, zlib.crc32(b)) for i, (b, _) in want.items()}
    mixed = rows_by_id(queries.mixed_documents(spark, str(tmp_path)))
    assert {i: r.text for i, r in mixed.items()} == {i: t for i, (_, t) in want.items()}


def test_quality_on_held_out_rows(spark):
    clean = [(i, sentence(i, 40), 1) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in sentence(i + 5000, 40).split()), 0) for i in range(100)]
    rows = [*clean, *junk, (5000, None, None), (5001, "", 1)]
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    found = rows_by_id(quality.score_documents(df, labels))
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    test = [r for r in rows if found[r[0]].held_out and r[1] and r[2] is not None]
    assert all(found[r[0]].held_out == (zlib.crc32(str(r[0]).encode()) % 5 == 0) for r in rows)
    assert np.mean([found[r[0]].predicted == r[2] for r in test]) > 0.97
    assert {r.doc_id for r in quality.good_documents(df, labels).collect()} == {i for i, r in found.items() if r.predicted}
    assert quality.score_documents(df, labels.where("false")).count() == len(rows)


def test_fingerprint_groups_match_all_pairs(docs):
    found = rows_by_id(fingerprints.fingerprint_groups(docs))
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    root = {i: i for i in found}
    for _ in found:
        for a, b in itertools.permutations(found, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = min(root[a], root[b])
    assert {i: r.component_id for i, r in found.items()} == root
    assert found[4].fingerprint == "0" * 16 and root[5] == root[6] == 4 and root[2] == 0
    kept = fingerprints.without_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())
    assert fingerprints.fingerprint_groups(docs.where("false")).count() == 0


def test_links_connect_dense_and_chained_fingerprints(spark):
    dense = [sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(0, 64, 9), n)]
    chain = [((1 << 3 * i) - 1) ^ (0b1010101 << 50) for i in range(8)]
    prints = sorted(set(dense + chain))
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, print long")
    from khata.llm.components import component_roots

    roots = {r.node: r.root for r in component_roots(fingerprints.near_links(df)).collect()}
    want = {i: i for i in range(len(prints))}
    for _ in range(12):
        for a, b in itertools.permutations(want, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                want[a] = min(want[a], want[b])
    assert {i: roots.get(i, i) for i in want} == want


def test_exact_copies(docs):
    found = rows_by_id(exact_copies.exact_copies(docs, hash_all=True))
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), i == ids[0])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {ids[0] for ids in groups.values()}
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_pseudonyms_keep_format_and_links(docs, spark):
    # Personal data made up for the test.
    text = ("card 4539578763621486, twice 4539578763621486; no card 4539578763621487. Call +1 (017) 555-7713 on 2021-02-28 "
            "or 31/12/1999, not 2021-02-30; host 10.0.250.7, not 10.0.256.7; mail Ann.34@mail7.example.com")
    key = b"k" * 32
    new, counts = pseudonyms.pseudonymise(text, key)
    assert counts == {"card": 2, "phone": 1, "address": 1, "date": 2, "email": 1, "social": 0, "account": 0}
    assert pseudonyms.pseudonymise(new, key, back=True)[0] == text
    cards = re.findall(r"\d{16}", new)
    assert cards[0] == cards[1] != "4539578763621486" and cards[2] == "4539578763621487"
    assert pseudonyms.luhn_sum(cards[0]) % 10 == 0
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d ", new) and "10.0.256.7" in new and "@mail7.example.com" in new
    assert sorted(pseudonyms.permute(i, 1000, key) for i in range(1000)) == list(range(1000))
    same = rows_by_id(pseudonyms.pseudonymise_documents(docs, key))
    assert {i: r.text for i, r in same.items()} == dict(enumerate(TEXTS))


@pytest.mark.parametrize("year", [1850, 2021])
def test_every_date_gets_a_pseudonym_of_its_own_and_comes_back(year):
    days = [date(year, 1, 1) + timedelta(n) for n in range(365)]
    for layout in ("{0:%Y-%m-%d}", "{0:%d/%m/%Y}", "{0:%m/%d/%Y}", "{0:%d.%m.%Y}", "{0.day}/{0.month}/{0.year}", "{0.month}/{0.day}/{0.year}"):
        texts = {layout.format(d) for d in days}
        new = {t: pseudonyms.pseudonymise(t, b"k" * 32)[0] for t in texts}
        assert len(set(new.values())) == len(texts) and all(len(t) == len(n) for t, n in new.items())
        assert all(pseudonyms.pseudonymise(n, b"k" * 32, back=True)[0] == t for t, n in new.items())


@pytest.mark.parametrize("kind, value", [  # made up for the test
    ("phone", "+44 20 7946 0958"), ("phone", "555.123.4567"), ("phone", "+14155550100"), ("phone", "(020) 7946 0958"), ("social", "219-09-9999"),
    ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "DE89370400440532013000"), ("address", "2001:db8::8a2e:370:7334")])
def test_pseudonyms_of_other_numbers(kind, value):
    new, counts = pseudonyms.pseudonymise(f"see {value}, please", b"k" * 32)
    assert counts[kind] == sum(counts.values()) == 1 and value not in new
    assert pseudonyms.pseudonymise(new, b"k" * 32, back=True)[0] == f"see {value}, please"
    if kind != "address":
        assert re.sub("[0-9A-Z]", "x", new) == re.sub("[0-9A-Z]", "x", f"see {value}, please")


def test_numbers_that_fail_their_check_stay():
    text = "666-12-3456, 219-00-9999, GB83 WEST 1234 5698 7654 32, 12:34:56, 31/31/2021, std::move, 1.2.3"
    assert pseudonyms.pseudonymise(text, b"k" * 32)[0] == text


@pytest.mark.parametrize("shares", [[1], [3, 3, 4], [1, 1, 98], [7, 11, 13, 2]])
def test_each_source_stays_within_a_block_of_its_share(shares):
    order, total = source_mix.cycle_order(shares), sum(shares)
    for s, n in enumerate(shares):
        had = np.cumsum([x == s for x in order])
        assert had[-1] == n and np.all(np.abs(had - n / total * np.arange(1, total + 1)) < 1)


def test_mix_holds_every_row_once(docs, spark):
    many = spark.range(997).selectExpr("id as doc_id", "case when id % 3 = 0 then 'big' when id % 7 = 0 then null else concat('s', id % 4) end as source")
    mixed = source_mix.mix_sources(many, {"big": 1, "s1": 2}, block_rows=4, cycle=20).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(997)) and len({r.doc_id for r in mixed}) == 997
    assert sum(r.source == "s1" for r in mixed[:80]) in range(22, 32)
    kept = source_mix.in_mixed_order(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)
    assert source_mix.mix_sources(docs.where("false")).count() == 0


def test_many_small_sources_leave_a_large_one_its_weight(spark):
    rows = spark.range(24_000).selectExpr("id as doc_id", "case when id < 12000 then 'large' else concat('small', id % 2000) end as source")
    weights = {"large": 2000} | {f"small{i}": 1 for i in range(2000)}
    mixed = source_mix.mix_sources(rows, weights, block_rows=1).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(24_000))
    had = np.cumsum([r.source == "large" for r in mixed])
    assert np.all(np.abs(had - np.arange(1, 24_001) / 2) <= 1)


def test_packing_places_every_token_once(docs):
    ranks = packing.read_ranks()
    encoding, _ = packing._encoding(ranks)
    rows = packing.pack_documents(docs, ranks).collect()
    for i, text in enumerate(TEXTS):
        ids, own = [*encoding.encode_ordinary(text or ""), 0], sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert (bytes(r.ids), r.doc_tokens) == (part.tobytes(), len(ids))
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        own = list(own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) <= 1024
    assert packing.pack_documents(docs.where("false"), ranks).count() == 0


def test_token_ids_are_those_of_the_vocabulary_file():
    mark = "<|endoftext|>"
    texts = [*(t or "" for t in TEXTS), mark, f"a  {mark}b", f"{mark}{mark} end\n", f"x {mark[:-1]}", f"tail \n {mark}  ", ""]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    ids, counts = packing.encode_texts([t.encode() for t in texts], packing.read_ranks(), packing.read_added_tokens())
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want
    assert sum(50256 in w for w in want) == 4


def test_packed_sequences_follow_the_mix(spark):
    rows = [(i, sentence(i, 20 + i * 7 % 150), "hot" if i < 2400 else "rare") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = saved(corpus_pipeline.mix(spark, docs, ""), "mixed")
    packed = corpus_pipeline.pack(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    place = {r.doc_id: r.mix_position for r in mixed.collect()}
    # While both sources last, each stretch of sequences has their share of the mix.
    want = np.mean([i >= 2400 for i, at in place.items() if at < 1600])
    assert 0.25 < want < 0.3
    for at in range(0, 1600, 400):
        assert np.mean([r.doc_id >= 2400 for r in packed[at:at + 400]]) == pytest.approx(want, abs=0.05)


def test_packing_in_stretches_numbers_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, packing.read_ranks(), stretch=5).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 1024


def test_packing_plan_wastes_little():
    histogram = np.r_[0, 40_000 // np.arange(20, 276)]  # more short rests than long ones
    plan = packing.packing_plan(histogram)
    used = np.zeros_like(histogram)
    for fill, times in plan:
        np.add.at(used, list(fill), times)
    assert np.array_equal(used, histogram)
    assert histogram @ np.arange(257) / 256 / sum(t for _, t in plan) > 0.99


def test_repeated_passages_match_brute_force(docs, spark):
    shared = sentence(77, 20)
    rows = [(100, sentence(8, 30) + shared), (101, shared + "é" + shared), (102, "ab" * 90), (103, "b" + "ab" * 70), (104, shared[:49]),
            (105, shared[3:53])]
    df = docs.where("doc_id <> 8").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found, first = rows_by_id(passages.without_repeats(df, with_bytes=True)), {}
    for i, text in sorted((r.doc_id, (r.text or "").encode()) for r in df.collect()):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first.setdefault(text[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        r, kept = found[i], bytes(c for c, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept) == (len(text), sum(gone), kept)
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone))) and r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert passages.without_repeats(df.where("false")).count() == 0


def test_archive_round_trip(spark):
    long = "<p>\r\n\r\nWARC/1.1\r\n</p>é" * 60
    rows = [(1, "http://www.b.example/x y", long), (2, "https://a.example/?q=1", long), (3, None, long), (4, "http://a.example/", None),
            (5, "http://a.example/", "short"), (6, "http://b.example/", "short"), (7, "//[bad", long + "!")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    index = web_archive.archived_pages(pages, F.timestamp_seconds("page_id")).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert keys == sorted(keys) and len(index) == 7
    for r in index:
        payload = (rows[r.page_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
    assert web_archive.archived_pages(pages.where("false"), F.lit(None).cast("timestamp")).count() == 0


def test_one_capture_is_read_through_the_index_alone(spark):
    rows = [(i, f"http://host{i % 7}.example/{i}", sentence(i, 300)) for i in range(60)]
    pages = spark.createDataFrame([*rows, (60, "http://large.example/", sentence(60, 9000))], "page_id long, url string, html string").coalesce(1)
    path = f"{working_dir(spark)}/archive-{uuid.uuid4().hex}"
    web_archive.write_archive(pages, path, F.timestamp_seconds("page_id"), file_bytes=12_000)
    index = web_archive.capture_index(spark, path).collect()
    assert sorted(r.page_id for r in index) == list(range(61))
    ends: dict[str, int] = {}
    for r in index:
        name = unquote(urlsplit(r.file).path)
        with open(name, "rb") as file:
            file.seek(r.offset)
            fields, block = web_archive.stored_record(file.read(r.length))
        assert fields["warc-record-id"] == f"<urn:page:{r.page_id}>"
        assert hashlib.sha1(block.partition(b"\r\n\r\n")[2]).hexdigest() == r.payload_digest
        ends[name] = os.path.getsize(name)
    assert len(ends) > 5 and sorted(ends.values())[-2] <= 12_000


@pytest.mark.parametrize("runs", [[], [[]], [3], [0, 5, 1], [4, 4, 4, 4, 4], [1] * 9])
def test_loser_tree_merges_like_a_sort(runs):
    pick = random.Random(1)
    made = [sorted((str(pick.randint(0, 5)), "t", pick.randint(0, 9)) for _ in range(r or 0)) if r != [] else [] for r in runs]
    assert list(web_archive.merge_runs(made)) == sorted(itertools.chain(*made))


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    junk = [" ".join(w + "$$$" for w in sentence(i + 5000, 40).split()) for i in range(100)]
    good = [sentence(i, 60) for i in range(300)]
    # Made up for the test: an exact copy but for white space, a long text and its copy with one more word, a null text and an empty one.
    texts = [*good, *junk, good[7].replace(" ", "\n"), sentence(400, 900), sentence(400, 900) + " end", None, ""]
    rows = [(i, t, None if i % 11 == 0 else "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(not 300 <= i < 400)) for i in range(len(texts))], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept & set(range(300))) > 290 and len(kept & set(range(300, 400))) < 5
    assert 7 in kept and 401 in kept and not kept & {400, 402} and len(kept & {403, 404}) <= 1
    for i in kept:
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4")
        encoding, _ = packing._encoding(packing.read_ranks())
        assert ids[-1] == 0 and encoding.decode(ids[:-1].tolist()) == (texts[i] or "")


def test_pipeline_on_empty_tables(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
