"""Periodic runs, repeated passages and ranked search against brute force, on small tables made up by the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import lexical_search, periodic_runs, repeated_passages

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up(rng: random.Random, vocabulary: int, n: int) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows() -> list[tuple]:
    """NULL and repeated ids, repeated rows, empty and wordless texts, and one very long text."""
    rng = random.Random(7)
    text = " ".join(made_up(rng, 50, 60))
    return [(None, text), (None, text), (1, text), (1, text), (1, "other " + text), (2, None), (3, ""), (4, " \n\t"), (5, "é" * 60_000),
            (6, "a b c " * 9_000), (7, "ÅB x1 --")]


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all pairs of words."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("tile_steps", [64, 2])
def test_periodic_runs_against_all_pairs(spark, tile_steps):
    rng, texts = random.Random(1), [["a"] * 3000, (["a"] * 30 + ["b"]) * 40]
    for _ in range(200):
        vocabulary, words = rng.choice([1, 2, 3, 30]), []
        for _ in range(rng.randint(0, 5)):
            unit = made_up(rng, vocabulary, rng.choice([1, 2, 5, 9, 17, 40]))
            words += unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
        texts.append(words)
    docs = spark.createDataFrame([(i, "\n".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.collapse_runs(docs, tile_steps=tile_steps).collect():
        words, runs = texts[row.doc_id], all_runs(texts[row.doc_id])
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_run_with_most_periods_is_named(spark):
    # 10 periods of 3, then 10 of 5: the first of equally many counts.
    text = " ".join(["a b c"] * 10 + ["d e f g h"] * 10)
    docs = spark.createDataFrame([(1, text), (2, "no run here")], "doc_id long, text string")
    best, none = sorted(periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect())
    assert tuple(best)[:6] == (1, 2, 0, 30, 3, 10_000) and tuple(none)[:6] == (2, 0, None, None, None, None)


def expected_passages(rows: list[tuple], window: int) -> Counter:
    first: dict[tuple, float] = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    out = Counter()
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (math.inf if i is None else i):
                gone.update(range(k, k + window))
        out[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("window", [13, 5, 30])
def test_repeated_passages_against_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "SHEET_BYTES", 4000)   # several sheets and shelves
    monkeypatch.setattr(repeated_passages, "SHELF_BYTES", 9000)
    rng = random.Random(2)
    shared, rows = [made_up(rng, 300, 40) for _ in range(6)], odd_rows()
    for i in range(10, 200):
        words = []
        for _ in range(rng.randint(0, 6)):
            start = rng.randint(0, 30)
            words += made_up(rng, 900, rng.randint(0, 12)) + rng.choice(shared)[start:start + rng.randint(5, 30)]
        rows.append((i, " ".join(words)))
    out = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window, carried=["doc_id"])
    assert Counter(map(tuple, out.collect())) == expected_passages(rows, window)


def test_levels_at_most_double():
    for window in (1, 7, 8, 13, 50, 1000):
        lengths = repeated_passages.levels(window)
        assert lengths[-1] == window and all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


def folded(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected_ranks(rows: list[tuple], items: list[tuple], most: int) -> Counter:
    docs = [(i, Counter(folded(t))) for i, t in rows]
    n, all_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df, out = Counter(t for _, c in docs for t in c), Counter()
    for item, text in items:
        found = []
        for i, terms in docs:
            m = 75 + (25 * sum(terms.values()) * n) // all_terms
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t in folded(text) if t in terms)
            if score > 0:
                found.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(found)[:most], 1):
            out[item, rank, None if i == math.inf else i, -score] += 1
    return out


@pytest.mark.parametrize("items_at_once", [1000, 3])
def test_ranks_against_all_scores(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", items_at_once)   # one block of queries, and several
    rng = random.Random(4)
    rows = odd_rows() + [(i, " ".join(made_up(rng, rng.choice([40, 400]), rng.randint(0, 90)))) for i in range(10, 300)]
    rows += [(i, "W1 w2, w3") for i in range(300, 340)]   # ties
    items = [(k, " ".join(made_up(rng, 400, rng.randint(1, 12)))) for k in range(8)] + [(20, "w1 W2"), (21, None), (22, "åb x1"), (23, "Åb"), (None, "w5")]
    ranked = lexical_search.rank_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([*items, items[0]], "item_id long, text string"), most=7)
    assert Counter(map(tuple, ranked.collect())) == expected_ranks(rows, items, 7)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame(odd_rows(), "doc_id long, text string").select(
        "*", *[F.lit(1).alias(c) for c in ("runs", "kept", "row", "sheet", "run_key", "n_words", "doc_key", "item", "hashes")])
    others = ["row", "sheet", "run_key", "doc_key", "item", "hashes"]
    runs, passages = periodic_runs.collapse_runs(docs), repeated_passages.drop_repeated_passages(docs)
    assert set(runs.columns) == {*docs.columns, "collapsed"} and set(passages.columns) == {*docs.columns, "n_removed"}
    for out in (runs, passages):
        assert {tuple(r) for r in out.select(others).collect()} == {(1,) * 6} and out.count() == len(odd_rows())
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 1
    none = docs.limit(0)
    assert periodic_runs.collapse_runs(none).count() == repeated_passages.drop_repeated_passages(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == lexical_search.rank_documents(docs, items.limit(0)).count() == 0
