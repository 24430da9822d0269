"""Operators across documents against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fieldcure.llm import embedding_dedup, jaccard_join, repeated_passages, suffix_dedup
from fieldcure.operators.components import components

DOCS = "doc_id long, text string, chunk string, keys string"


@pytest.fixture(scope="module")
def texts():
    """Shared passages, periodic texts, copies, blanks."""
    pick = random.Random(5)
    base = [" ".join(pick.choice(["ab", "é", "c", "dd", "xyz"]) for _ in range(150)) for _ in range(5)]
    out = ["ab " * 60, "a" * 250, "xyz" * 34 + "q" + "abc" * 35, "", None, base[0], base[0], " \n\t "]
    for _ in range(120):
        cuts = [(pick.choice(base), pick.randint(0, 250)) for _ in range(pick.randint(1, 4))]
        out.append("".join(b[i:i + pick.randint(20, 260)] for b, i in cuts))
    return out


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "x", "x") for n, t in enumerate(texts)], DOCS)


def groups(links, ids):
    """(number of links, smallest id in reach) of each id."""
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    count = Counter(i for link in links for i in link)
    return {i: (count[i], reach[i]) for i in ids}


@pytest.mark.parametrize("chunk_bytes", [3000, 10_000_000])
def test_repeated_passages(spark, texts, chunk_bytes):
    words = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(documents(spark, texts), chunk_bytes=chunk_bytes).collect()}
    for n, w in enumerate(words):
        gone = {k for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert {k for s in found[n].removed for k in range(s.start, s.end)} == gone
        assert found[n].kept == " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("sizes", [{"chunk_bytes": 3000, "batch": 500, "most_indexed": 2000}, {}])
def test_text_seen_earlier(spark, texts, sizes):
    found = {r.doc_id: r for r in suffix_dedup.remove_seen(documents(spark, texts), **sizes).collect()}
    seen = set()
    for n, t in enumerate(texts):
        data, gone = (t or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert found[n].n_bytes == len(data) and bytes(found[n].kept) == bytes(b for k, b in enumerate(data) if k not in gone)


@pytest.mark.parametrize("sizes", [{}, {"most": 2}, {"most": 2, "depth": 1}])
def test_alike_documents(spark, sizes):
    pick = random.Random(6)
    made = ["", None, "two words", "Two, words!", "one"]
    for _ in range(12):
        base = [pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 3) for _ in range(120)]
        for _ in range(pick.randint(1, 6)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(120)] = "new"
            made.append(" ".join(copy))
    sets = {}
    for n, t in enumerate(made):
        w = (t or "").lower().replace(",", "").replace("!", "").split()
        sets[n] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_links, r.class_id) for r in jaccard_join.near_duplicates(documents(spark, made), recall=0.99999, **sizes).collect()}
    assert found == groups(links, sets)


def test_alike_documents_in_a_large_family(spark):
    pick, made = random.Random(11), []
    shared = [f"s{n}" for n in range(104)]
    for pair in range(300):
        own = [f"p{pair}x{n}" for n in range(40)]
        made += [" ".join(shared + own + [f"{side}{pair}x{n}" for n in range(17)]) for side in "ab"]
    order = pick.sample(range(len(made)), len(made))
    found = jaccard_join.near_duplicates(documents(spark, [made[n] for n in order]), most=30).collect()
    # Each text has 157 runs of five words and shares 140 with its partner, 100 with any other.
    assert sum(r.n_links != 1 for r in found) / len(found) <= 0.002


def test_documents_without_ids_stay_unless_repeated(spark):
    rows = [(None, "one text of its own"), (None, "another text"), (None, "another text"), (7, "a text with an id"), (None, "A text, with an id"), (8, "a text with an id")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[1], rows[3]} and len(kept) == 3


@pytest.mark.parametrize("sizes", [{}, {"block": 20, "margin": 0.2237}])
def test_alike_vectors(spark, sizes):
    make, rows = np.random.default_rng(7), []
    for _ in range(60):
        base = make.normal(size=64)
        rows += [(base + make.normal(size=64) * make.choice([0, 0.1, 0.3, 0.5])).astype(np.float32).tolist() for _ in range(make.integers(1, 9))]
    rows += [None, [], [0.0] * 64, [float("nan")] * 64, [1.0] * 3, rows[0]]
    unit = {n: np.array(r) / np.linalg.norm(r) for n, r in enumerate(rows) if r and len(r) == 64 and np.isfinite(r).all() and any(r)}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>"), **sizes).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == groups(links, range(len(rows)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_alike_vectors_are_missed_across_borders(spark):
    make = np.random.default_rng(9)
    rows = (make.normal(size=(3000, 3)) @ make.normal(size=(3, 16))).astype(np.float32)
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    found = embedding_dedup.near_duplicates(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_vectors_of_two_lengths_and_without_ids(spark):
    a, b = [1.0, 2.0, 3.0], [1.0, 2.0, 3.0, 4.0, 5.0]
    rows = [(1, a), (2, a), (3, b), (4, [2.0, 4.0, 6.0]), (5, [1.0, 2.1, 3.0, 4.0, 5.0]), (None, b), (None, [-1.0, 2.0, 0.0]), (None, [-2.0, 4.0, 0.1]), (None, None)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(tuple(r)[:3] for r in found if r.vec_id) == [(1, 2, 1), (2, 2, 1), (3, 2, 3), (4, 2, 1), (5, 2, 3)]
    assert Counter(tuple(r)[1:] for r in found if r.vec_id is None) == {(2, 3, False): 1, (1, None, True): 1, (1, None, False): 1, (0, None, True): 1}


def test_text_without_ids_counts_as_later(spark):
    pick = random.Random(12)
    passage, other = ("".join(pick.choice("abcdefgh ") for _ in range(n)) for n in (300, 120))
    rows = [(9, "x" + passage), (None, passage[:200] + "tail"), (None, other), (None, other), (None, None), (3, passage[150:])]
    found = suffix_dedup.remove_seen(spark.createDataFrame(rows, "doc_id long, text string"), chunk_bytes=200).collect()
    assert Counter((r.doc_id, r.kept.decode()) for r in found) == {(3, passage[150:]): 1, (9, "x" + passage[:150]): 1, (None, "tail"): 1, (None, other): 1, (None, ""): 2}


def test_components_of_stars_whose_links_are_spread(spark):
    links = [*((500, n) for n in range(400, 480)), (3, 470), *((n, 900) for n in range(600, 640)), (950, 951)]
    plain = spark.conf.get("fieldcure.hotKeyRows", None)
    spark.conf.set("fieldcure.hotKeyRows", "10")
    try:
        found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    finally:
        spark.conf.set("fieldcure.hotKeyRows", plain) if plain else spark.conf.unset("fieldcure.hotKeyRows")
    assert found == {i: c for i, (_, c) in groups(links, {i for link in links for i in link}).items()}


def test_components_of_a_long_chain(spark):
    order = random.Random(8).sample(range(200), 200)
    links = [*zip(order, order[1:]), (300, 301), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 300: 300, 301: 300}


def test_further_runs_shuffle_only_sets_of_large_nodes(spark, monkeypatch):
    # Made-up texts: 30 are alike but for one word, 300 share nothing.
    pick = random.Random(4)
    base = [f"w{n}" for n in range(60)]
    texts = [" ".join([*base[:n], "x", *base[n + 1:]]) for n in range(30)] + [" ".join(f"u{pick.random()}" for _ in range(20)) for _ in range(300)]
    seen, leaves = [], jaccard_join.leaves

    def watched(sets, *rest):
        seen.append((sets.count(), "Exchange" in sets._jdf.queryExecution().toString()))
        return leaves(sets, *rest)

    monkeypatch.setattr(jaccard_join, "leaves", watched)
    found = jaccard_join.near_duplicates(documents(spark, texts), most=5).collect()
    assert sum(r.n_links > 0 for r in found) == 30
    assert seen[0][0] == 330 and len(seen) > 1
    assert all(sets <= 30 and not shuffled for sets, shuffled in seen[1:])


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert repeated_passages.remove_repeats(docs).count() == suffix_dedup.remove_seen(docs).count() == jaccard_join.near_duplicates(docs).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
