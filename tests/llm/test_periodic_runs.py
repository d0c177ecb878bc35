"""Runs of repeated words against the definition, tried on every period."""

from __future__ import annotations

import time

import numpy as np
import pytest

from granary.llm.periodic_runs import all_runs, periodic_runs, run_report


def plain(words, repeats=4, least=6):
    """Every maximal stretch per period; a stretch counts with its smallest period only."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, repeats * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def runs_of(texts):
    sizes = np.array([len(t) for t in texts], np.int64)
    got = all_runs(np.array([w for t in texts for w in t], np.int64), sizes, 4, 6)
    return [list(map(tuple, got.loc[got["text"] == k, ["start", "length", "period"]].to_numpy().tolist())) for k in range(len(texts))]


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_random_texts(letters):
    draw = np.random.default_rng(letters)
    texts = [draw.integers(0, letters, draw.integers(0, 90)).tolist() for _ in range(400)]
    for text in texts[::3]:  # with a periodic part
        unit = draw.integers(0, letters, draw.integers(1, 25)).tolist()
        text[5:5] = (unit * 9)[:len(unit) * draw.integers(3, 8) + draw.integers(0, 3)]
    assert runs_of(texts) == [plain(t) for t in texts]


def test_copies_and_long_periods():
    draw = np.random.default_rng(9)
    unit = draw.integers(0, 5, 700).tolist()
    text = draw.integers(0, 5, 50).tolist() + unit * 5 + [7] + unit[:300]
    assert runs_of([text, text, [], text[::-1]]) == [plain(text), plain(text), [], plain(text[::-1])]


def test_very_long_texts_take_little_time():
    began = time.time()
    assert runs_of([[0] * 300_000]) == [[(0, 300_000, 1)]]
    assert runs_of([list(range(1000)) * 300]) == [[(0, 300_000, 1000)]]
    assert time.time() - began < 60


def test_rows(spark):
    docs = spark.createDataFrame([
        (1, "a b a b\ta b a b a c"), (2, None), (3, ""), (4, " \n "), (None, "x x x x x x\x0bx"), (1, "a b a b\ta b a b a c"),
        (5, "no break　here　no break"), (6, "A a A a A a A a")], "doc_id long, text string")
    got = sorted(map(tuple, periodic_runs(docs.withColumn("runs", docs.doc_id)).collect()), key=repr)
    assert got == sorted([
        (1, 10, [(0, 9, 2)], "a b c"), (1, 10, [(0, 9, 2)], "a b c"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
        (None, 7, [(0, 7, 1)], "x"), (5, 3, [], "no break　here　no break"), (6, 8, [(0, 8, 2)], "A a")], key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    text = "a b a b a b a b - c c c c c c c - d d d d d d d"
    row = run_report(spark.createDataFrame([(1, text), (2, "z")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 7, 1, 7000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert row[1]["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of nothing
