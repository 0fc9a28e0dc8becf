"""Corpus operators against their definitions in plain Python, and the whole pipeline, on random texts made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from crashlens.llm import decontamination, exact_dedup, ngram_join, quality

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io") for c in ("n", "rd", "lim")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    words = (w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(rng.choices(WORDS, k=n)))
    return " ".join(words)


def junk(rng, n):
    return " ".join("".join(rng.choices("#$%&*@!~01XZ", k=rng.randint(1, 12))) for _ in range(n))


def frame(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.fixture(scope="module")
def varied():
    """Texts of which many are equal, similar, empty or share passages."""
    rng = random.Random(3)
    seeds = [prose(rng, rng.choice([1, 3, 5, 12, 30, 90])) for _ in range(60)]
    texts = {}
    for i in range(400):
        words = rng.choice(seeds).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = rng.choice([None, "", " "]) if i % 40 == 7 else rng.choice([" ", "  ", "\n"]).join(words) if i % 3 else " ".join(words)
    return texts


def test_copies(spark, varied):
    groups = defaultdict(list)
    for i, text in varied.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {r.row.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(frame(spark, varied)).collect()} == expected


def test_similar_texts(spark, varied):
    sets = {i: shingles(t, 5) for i, t in varied.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame(spark, varied)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 50


def test_benchmark_passages(spark, varied):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = {i: " ".join(words(varied[i])[2:40]) for i in range(0, 400, 9)} | {1000: "", 1001: None, 1002: WORDS[5]}
    windows = {i: {tuple(w[k : k + 13]) for k in range(max(len(w) - 12, 1))} if (w := words(t)) else set() for i, t in items.items()}
    expected = {}
    for i, text in varied.items():
        own, hit, found = words(text), set(), set()
        for item, wanted in windows.items():
            for size in {len(w) for w in wanted}:
                for k in range(len(own) - size + 1):
                    if tuple(own[k : k + size]) in wanted:
                        hit.update(range(k, k + size))
                        found.add(str(item))
        expected[i] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.contamination(frame(spark, varied), benchmark).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in got} == expected


def test_quality_of_texts_never_learned_from(spark):
    rng = random.Random(5)
    good = {i: i % 3 > 0 for i in range(900)}
    docs = frame(spark, {i: prose(rng, 60) if g else junk(rng, 60) for i, g in good.items()} | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in good.items()], "doc_id long, quality int, toxic int")
    scored = {r.row.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    held_out = [i for i in good if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in scored.items() if r.held_out} >= set(held_out) and len(scored) == 902
    assert sum(scored[i].predicted == good[i] for i in held_out) > 0.97 * len(held_out) > 100
    assert all(0 <= r.score <= 1 for r in scored.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_the_pipeline_keeps_one_clean_text_of_each_kind(spark, tmp_path):
    rng = random.Random(7)
    texts = {i: prose(rng, 120) for i in range(500)}
    question = " ".join(rng.choices(WORDS, k=40))
    leave = Counter()
    for i in range(500, 700):
        kind = ("junk", "copy", "near copy", "leaked")[i % 4]
        words = texts[i - 500].split(" ")
        texts[i] = {
            "junk": junk(rng, 120),
            "copy": "\n".join(words),
            "near copy": " ".join([*words[:60], "other", *words[61:]]),
            "leaked": f"{prose(rng, 60)} {question} {prose(rng, 60)}",
        }[kind]
        leave[kind] += 1
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 500 or i % 4 != 0), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.pieces for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not [i for i in kept if i >= 500] and len(kept) >= 495 and all(kept.values())
    assert set(leave.values()) == {50}
