"""WARC archives, Merkle manifests and fill-in-the-middle texts against plain Python, on small rows made up for these tests."""

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from crashlens.llm import fill_middle, manifest, queries, web_archive

PAGES = "page_id long, url string, html string, key string, id string"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def pages(spark):
    long = "ünï漢😀\r\n\r\n" * 200_000
    texts = ["<p>a</p>", "<p>b</p>\r\n\r\nWARC/1.1", None, "", "<p>a</p>", long, "<p>a</p>", long]
    urls = ["http://www.A.test/x y", "https://b.test:80/?q=1\n2", None, "no host", "http://www.a.test/x y", "http://a.test", "http://a.test.other/", "http://b.test/"]
    return spark.createDataFrame([(i + 10, u, t, "k", None) for i, (u, t) in enumerate(zip(urls, texts, strict=True))], PAGES).repartition(3)


def test_archived_pages_come_back_whole(pages):
    index = web_archive.build_index(web_archive.write_archives(pages))
    got = {int(r.id): r for r in web_archive.read_records(web_archive.find_captures(pages.union(pages), index, id_col="page_id")).collect()}
    first = {}
    rows = sorted(pages.collect())
    assert len(got) == len(rows)
    for row in rows:
        payload = (row.html or "").encode()
        lead = first.setdefault(payload, row)
        r = got[row.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.url == (row.url and row.url.replace("\n", "%0A"))
        if lead is row:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload.decode())
        else:
            assert (r.record_type, r.refers_to, r.refers_to_url, r.payload) == ("revisit", str(lead.page_id), lead.url, None)


def test_small_payloads_are_always_written(pages):
    captures = web_archive.write_archives(pages, min_bytes=9)
    types = {int(r.id): r.record_type for r in web_archive.read_records(captures).collect()}
    assert types == {i: "revisit" if i == 17 else "response" for i in range(10, 18)}


def test_lookups_search_many_blocks(spark):
    many = spark.range(20_000).selectExpr("id page_id", "concat('http://h', id % 7, '.test/', id % 5000) url", "string(id) html").repartition(3)
    index = web_archive.build_index(web_archive.write_archives(many))
    wanted = spark.createDataFrame([("https://h3.test/3",), ("http://H3.test/3",), ("http://h9.test/",), ("http://a.test/",), (None,)], "url string")
    hits = web_archive.read_records(web_archive.find_captures(wanted, index)).collect()
    assert sorted(int(r.payload) for r in hits) == [i for i in range(20_000) if i % 7 == 3 and i % 5000 == 3]
    found = web_archive.find_captures(many, index, id_col="page_id")
    assert found.count() == found.select("archive", "start").distinct().count() == 20_000


def test_an_empty_table_has_an_empty_archive(pages):
    index = web_archive.build_index(web_archive.write_archives(pages.limit(0)))
    assert index.parts == [] and web_archive.find_captures(pages, index).count() == 0


def test_a_changed_payload_is_noticed():
    record = web_archive.record_bytes("1", "http://a.test", b"text", web_archive.NO_DATE)
    assert web_archive.parse_record(record)["payload"] == "text"
    with pytest.raises(ValueError):
        web_archive.parse_record(record.replace(b"text\r\n\r\n", b"test\r\n\r\n"))


def tree(leaves, fanout):
    """Root and proofs, by the definition."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
        nodes = [(sha("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize(("fanout", "block_levels"), [(3, 7), (3, 1), (2, 2), (5, 1)])
def test_manifest_equals_its_definition(spark, fanout, block_levels):
    sizes = {None: 1, "": 3, "a": 100, "b": 28, "z": 1, "ü": 10}
    rows = [(f"{s}{i:03}", s, sha(f"{s} {i}"), "x") for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, tree string, leaf string, size string").repartition(4)
    got = {r.row.id: r for r in manifest.build_manifest(df, "tree", "id", "leaf", fanout, block_levels).withColumn("back", manifest.folded("leaf")).collect()}
    below = {s: tree([leaf for _, t, leaf, _ in rows if t == s], fanout) for s in sizes}
    root, above = tree([below[s][0] for s in sizes], fanout)
    for (s, (subroot, proofs)), top in zip(below.items(), above, strict=True):
        for i, proof in enumerate(proofs):
            r = got[f"{s}{i:03}"]
            assert (r.subroot, r.root, r.back) == (subroot, root, root)
            assert [tuple(p) for p in r.proof] == proof + top
    assert len(got) == len(rows)


def test_manifest_of_one_row_of_none_and_of_repeated_ones(spark):
    df = spark.createDataFrame([(None, None, sha("a"))], "id long, tree string, leaf string")
    (one,) = manifest.build_manifest(df, "tree", "id", "leaf").collect()
    assert one.root == one.subroot == one.leaf and one.proof == []
    assert manifest.build_manifest(df.limit(0), "tree", "id", "leaf").count() == 0
    twice = manifest.build_manifest(df.union(df), "tree", "id", "leaf").collect()
    assert len(twice) == 2 and {r.root for r in twice} == {sha(sha("a") * 2)}


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(None, "ü"), (1, None), (1, "-")], "a long, b string")
    assert [r[0] for r in rows.select(manifest.row_digest([F.col("a"), F.col("b")])).collect()] == [sha("-2:ü"), sha("1:1-"), sha("1:11:-")]


def test_only_documents_that_lose_line_ends_fail_their_proof(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"a{i}" + "\n" * (i % 2), None, f"s{i % 3}", 3) for i in range(60)] + [(60, None, "en", None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    crc = docs.selectExpr("doc_id", "crc32(binary(string(doc_id))) % 2 = 0 and text like '%\n%' altered").collect()
    assert {r.doc_id: not r.verified for r in got} == {r.doc_id: bool(r.altered) for r in crc}


def test_middles_are_cut_at_the_drawn_ranks(spark):
    texts = [f" w{i}  é漢😀\t\n" * (i % 40) + "end" * (i % 3) for i in range(400)] + [None, "", " \n ", "holds <S> already", "word " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("x")).repartition(3)
    got = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored()).collect()
    forms = set()
    for r in got:
        text = texts[r.row.doc_id] or ""
        tokens = TOKEN.findall(text)
        draws = [int(sha(f"42:{r.row.doc_id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
        p, m, s = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
        plain = not text or "<S>" in text or draws[2] % 100 >= 50
        form = "plain" if plain else "spm" if draws[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.n_tokens, r.form, r.output, r.back) == (len(tokens), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(p), len(m)))
        forms.add(form)
    assert len(got) == len(texts) and forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_every_rank_is_found_on_the_express_lanes():
    text = " a  bb\nccc  " * 700
    ends = fill_middle.token_ends(text)
    lanes = fill_middle.build_lanes(ends)
    assert len(lanes) > 2
    assert [fill_middle.seek(lanes, rank) for rank in range(len(ends) + 1)] == [0, *ends]
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == TOKEN.findall(text)
