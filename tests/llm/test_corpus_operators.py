"""Corpus operators on small rows made up for these tests: NULLs, empty and repeated rows, clashing columns."""

import hashlib
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import decontamination, exact_dedup, language_model, licenses, ngram_join, page_text, quality, queries, secrets, subword
from crashlens.llm.url_lists import judge_captures

SCHEMA = "doc_id long, text string, row string, n long, part string"
WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LONG, LONG.replace(" ", "\n\t"), LONG.upper(), " ".join([*WORDS[:59], "other"]), None, "", "  ", "a b", "A  b", "ünï ▁ code 漢字"]
    return spark.createDataFrame([(i, t, "x", i, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts_keep_the_smallest_id(docs, nothing):
    got = {r.row.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    assert got[1].group_size == 2 and not got[1].kept and got[0].kept
    assert got[1].text_sha256 == hashlib.sha256(LONG.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 8
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_a_group_that_spans_tasks_keeps_one_row(spark):
    many = spark.range(400).selectExpr("id doc_id", "'same text' text").repartition(7)
    got = exact_dedup.mark_copies(many).collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 400)} and sum(r.kept for r in got) == 1


def test_similar_sets_form_groups(docs, nothing, monkeypatch):
    for size in (4000, 1):
        monkeypatch.setattr(ngram_join, "TREE_SETS", size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
        assert got == {0: (56, 0), 1: (56, 0), 2: (56, 0), 3: (56, 0), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (1, 9)}
    assert ngram_join.drop_near_duplicates(docs).columns == docs.columns
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_one_row_of_each_similar_group_stays_whatever_the_ids(spark):
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, LONG, "a"), (2, LONG + " end", "b"), (2, other, "c"), (None, other + " end", "d"), (3, "x y", "e"), (3, "X  y", "f"), (None, "p q", "g"), (None, "P q", "h"), (None, None, "i"), (None, None, "j")]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3))
    got = sorted(r.n for r in kept.collect())
    assert kept.columns == ["doc_id", "text", "n"] and len(got) == 6
    assert {"a", "c", "i", "j"} < set(got) and len({"e", "f"} & set(got)) == len({"g", "h"} & set(got)) == 1


def test_benchmark_passages_are_found_in_any_block(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:30])), (2, "A b"), (3, None), (4, " ".join(WORDS[20:32]) + " else")], "item_id long, text string")
    for block in (8_000_000, 1):
        got = {r.row.doc_id: r for r in decontamination.find_matches(docs, items, block_chars=block).collect()}
        assert (got[0].n_words, got[0].n_hit, got[0].item_ids, got[0].longest_match) == (60, 20, ["1"], 20)
        assert got[7].item_ids == got[8].item_ids == ["2"] and got[4].n_words == got[4].n_hit == 0
    assert decontamination.drop_contaminated(docs, items).count() == 4
    assert decontamination.find_matches(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_matches(nothing, items).count() == 0


def test_quality_without_both_classes_is_constant(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {0.5}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_pieces_give_every_text_back(docs, nothing):
    for size in (7, 16_384):
        got = {r.doc_id: r.text for r in subword.decode_pieces(subword.encode_texts(docs, chunk_chars=size)).collect()}
        assert got == {r.doc_id: r.text or "" for r in docs.collect()}
    assert subword.encode_texts(nothing).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_every_document_comes_back_from_its_pieces(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_pieces(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in got} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(bool(r.pieces) == bool(r.text) for r in got)


def test_likelihood_counts_tokens(docs, nothing):
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert got[0].n_tokens == 61 and got[4].n_tokens == got[5].n_tokens == 1 and got[0].base_score < got[7].base_score < 0
    assert language_model.score_texts(nothing).count() == 0


def test_every_pair_of_words_has_an_arc(spark, monkeypatch):
    rows = [(i, f"a{i} b{i} " * 3) for i in range(300)] + [(1000, "a7 b7"), (1001, "a7 b8")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    learned = [t.split() for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    single, pairs = Counter(w for t in learned for w in [*t, ""]), Counter(p for t in learned for p in zip(["", *t], [*t, ""], strict=True))
    followers, mass = Counter(a for a, _ in pairs), single.total() + len(single) + 1

    def chance(a, b):
        root = (single[b] + 1) / mass
        return (max(pairs[a, b] - 0.75, 0) + 0.75 * followers[a] * root) / single[a] if single[a] else root

    for size in (4_000_000, 100):
        monkeypatch.setattr(language_model, "_RANGE_TOKENS", size)
        got = {r.doc_id: r.score for r in language_model.score_texts(texts).collect()}
        for i, text in rows:
            words = text.split()
            assert got[i] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["", *words], [*words, ""], strict=True)))


def test_pairs_are_sent_in_few_bytes_and_give_back_the_word_before():
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(2, 1 << 63, 30_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    words[0] = 1  # the end of a text
    learned, left_out = (rng.integers(0, len(words), 200_000).astype(np.int32) for _ in range(2))
    left_out[:1000] = learned[:1000]
    blocks = pa.table(
        {
            "block": [0, 1],
            "held_out": [[False], [True]],
            "ends": pa.array([[len(learned)], [len(left_out)]], pa.list_(pa.int32())),
            "words": [language_model._pack_sorted(words)] * 2,
            "tokens": [language_model._pack(learned), language_model._pack(left_out)],
        }
    )
    sent = pa.Table.from_batches(language_model._count_pairs(1)(iter(blocks.to_batches())))
    pairs = [Counter(zip([0, *t[:-1].tolist()], t.tolist(), strict=True)) for t in (learned, left_out)]
    size = [sum(len(v) for v in row.values() if isinstance(v, bytes)) for row in sent.to_pylist()]
    assert size[0] < 13 * len(pairs[0]) and size[1] < 7 * len(pairs[1])

    summed = language_model._sum_pairs(sent)
    before, followers = language_model._unpack_sorted(summed["words"][2]), language_model._unpack(summed["n"][2], np.int64)
    assert dict(zip(before.tolist(), followers.tolist(), strict=True)) == Counter(int(words[a]) for a, _ in pairs[0])
    assert language_model._unpack(summed["n"][1], np.int64).sum() == sum(pairs[0][p] for p in pairs[1])


def test_secrets_by_pattern_and_by_novelty(spark):
    # Invented credentials.
    texts = ["token: key secret:abcdefgh", "AKIA0123456789AB AKIA0", None, "the bearer is q7Zk29XvLm41TpRw83 here", "f" * 31 + " " + "0" * 32]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert got == {0: [("assign", 11, 26)], 1: [("access", 0, 16)], 2: [], 3: [("novel", 14, 32)], 4: [("hex", 32, 64)]}


def test_secrets_of_any_characters_on_both_sides(spark):
    # Invented credentials, and ordinary names.
    new = ["the bearer is QwZkXvLmTpRwYhBn", "q7Zk29XvLm41TpRw83 is the API token", "Use xKqWvZjRtYpLmNbG as your password today", "credential (see below): Hq+8sLw/2Zr0Tn5V"]
    known = ["the token is internationalization", "password_reset is the forgot_password token", "the secret of authorization_response", "configuration of the credential"]
    rows = spark.createDataFrame(list(enumerate(new + known)), "doc_id long, text string")
    got = {r.doc_id: [r_text[s.start : s.end] for r_text in [(new + known)[r.doc_id]] for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert got == dict(enumerate([["QwZkXvLmTpRwYhBn"], ["q7Zk29XvLm41TpRw83"], ["xKqWvZjRtYpLmNbG"], ["Hq+8sLw/2Zr0Tn5V"], [], [], [], []]))


def test_license_names_decide(spark):
    rows = spark.createDataFrame([(1, "Text. Licensed under CC BY-NC 4.0. More"), (2, "Released under the MIT License."), (3, None), (4, "my driving license")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(rows).collect()} == {(1, "CC-BY-NC-4.0"), (2, "MIT")}


def test_licenses_that_begin_alike_are_told_apart(spark):
    whole = [(name, text) for name, text in licenses.WORDINGS if name in ("MIT", "MIT-0", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause") and len(text) > 500]
    assert len(whole) == 7
    lines = [(name, f"Some words first. {text} And more of the text.") for name, text in licenses.WORDINGS]
    lines += [(None, "This work is licensed under the GNU Lesser General Public License, version 7."), ("LGPL-2.1", "The tool is licensed under the GNU Lesser General Public License, version 2.1.")]
    lines += [(name, "Copyright 2020 A. Person\n * " + text.replace(". ", ".\n * ").replace("1. ", "- ").replace("COPYRIGHT HOLDER ", "AUTHOR ")) for name, text in whole]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(lines)], "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in licenses.find_licenses(rows).collect()]
    assert sorted(got) == [(i, name) for i, (name, _) in enumerate(lines) if name]


def test_page_text_leaves_out_furniture(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><div class='content'><h1>A&amp;B</h1><p>one  <b>t</b>wo<p>three</div><div id=comments><p>hi</p></div><footer>f</footer>"
    rows = spark.createDataFrame([(1, "http://a.test/1", page), (2, "http://a.test/2", None), (3, None, "<article>x<script>y</script></article>")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.page_text(rows).collect()} == {1: "A&B one two three", 2: "", 3: "x"}


def test_every_layout_and_name_of_a_host_gives_its_text(spark):
    page = "<html><body class='postid-{0} comments-open'><nav>menu</nav><div id=row-{0}><article id=post-{0}><p>text {0}</article></div><div class=ad>buy</div>"
    story = "<html><body><nav>menu</nav><section class=story-{0}><p>a longer story number {0}</section><div id=sidebar>more</div>"
    pages = [(i, f"http://a.test/{i}" if i < 8 else None, (story if i % 4 == 3 else page).format(i)) for i in range(12)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    assert {r.page_id: r.text for r in page_text.page_text(rows).collect()} == {i: f"a longer story number {i}" if i % 4 == 3 else f"text {i}" for i in range(12)}
    cards = page_text.infer_page("<div class=card><div id=a>one</div></div><div class=card><div id=b>two</div></div>")
    assert page_text.expression(cards) == "(<div card>(<div a>#</>)?(<div b>#</>)?</>)+"
    whole = page_text.infer_page(page.format(0))
    for i in range(1, 50):
        whole = page_text.align(whole, page_text.infer_page(page.format(i)))
    assert len(page_text.expression(whole)) < 200


def test_lists_count_as_of_the_fetch(spark):
    changes = spark.sql("select 'l' list_name, p pattern, timestamp(t) changed_at, b listed from values ('bad.test', '2026-01-10', true), ('bad.test', '2026-02-10', false), ('ok.test/x', '2026-01-01', true), (null, '2026-01-01', true) v(p, t, b)")
    captures = spark.sql("select i page_id, u url, timestamp(t) fetched_at from values (1, 'http://www.bad.test/a', '2026-01-09'), (2, 'http://www.bad.test/a', '2026-01-10'), (3, 'http://bad.test', '2026-02-10'), (4, 'https://ok.test/x/y?q', '2026-03-01'), (5, 'https://ok.test/xy', '2026-03-01'), (6, null, '2026-03-01'), (7, 'http://bad.test', null) v(i, u, t)")
    got = {r.page_id: r.blocked for r in judge_captures(captures, changes).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False, 7: False}


def test_texts_made_to_take_long_take_seconds(spark):
    # Made up for this test: texts on which a search that starts anew at each word or tag would take hours.
    hard = ["token a " * 600_000, "token" * 400_000, "secret " + "ab1-" * 500_000, "token=abcdefgh " * 100_000]
    rows = spark.createDataFrame(list(enumerate(hard)), "doc_id long, text string").repartition(4)
    begin = time.monotonic()
    found = {r.doc_id: r.spans for r in secrets.find_secrets(rows).collect()}
    assert [len(found[i]) for i in range(4)] == [0, 0, 0, 100_000]
    pages = ["<div>" * 100_000 + "deep" + "</div>" * 100_000, "<p>text " * 130_000, "<a <a " * 150_000 + "x", "<a '" * 250_000, "<!" * 500_000]
    rows = spark.createDataFrame([(i, f"http://h{i}.test/", p) for i, p in enumerate(pages)], "page_id long, url string, html string").repartition(5)
    texts = {r.page_id: r.text for r in page_text.page_text(rows).collect()}
    assert texts[0] == "deep" and texts[1].count("text") == 130_000
    assert time.monotonic() - begin < 120


def test_each_secret_beside_many_others_is_found(spark):
    # Invented credentials.
    text = "token: abcdefgh1 QwZkXvLmTpRwYhBn token q7Zk29XvLm41TpRw83"
    (row,) = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [
        ("assign", "token: abcdefgh1"), ("novel", "QwZkXvLmTpRwYhBn"), ("novel", "q7Zk29XvLm41TpRw83"),
    ]
