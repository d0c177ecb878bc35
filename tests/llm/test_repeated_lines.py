"""Shared lines against a plain version over all documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from granary.llm.repeated_lines import SeenTwice, drop_repeated_lines, shared_line_report

LONG = "a line that is long enough to count"
WHITE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least=20, documents=3):
    """Kept text and number of dropped lines per row."""
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rank = lambda d: (d is not None, d or 0)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or len(holders[key(x)]) < documents or max(holders[key(x)], key=rank) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted(map(tuple, drop_repeated_lines(spark, docs).collect()), key=repr)


def test_equals_plain_version_on_odd_rows(spark):
    rows = [
        (1, LONG), (2, f"\t{LONG.upper()} \nown"), (3, f"x\n{LONG}\n{LONG}\n"), (4, None), (5, ""), (None, LONG),
        (6, "twice only, in two documents"), (7, "twice only, in two documents\r\nrest"),
        (8, "É" + "x" * 18), (9, "É" + "x" * 18), (10, "É" + "x" * 18),  # 19 code points, 20 bytes
        (11, "É" + "x" * 19), (12, "é" + "x" * 19), (13, "É" + "x" * 19), (14, "É" + "X" * 19),
        (15, "\n".join(["padding line of some length"] * 3000)), (16, "padding line of some length"), (17, "padding line of some length"),
        (1, LONG), (18, "repeated row, which is one document"), (18, "repeated row, which is one document"), (19, "repeated row, which is one document"),
        (20, "same id, other text: a long line"), (20, "same id, other text: a long line\nmore"), (21, "same id, other text: a long line"), (22, "same id, other text: a long line"),
    ]
    assert result(spark, rows) == plain(rows)


def test_hot_line_and_random_lines(spark):
    draw = np.random.default_rng(5)
    lines = [f"line number {i:05d} of the corpus" for i in range(300)]
    rows = [(i, "\n".join([lines[0]] * (i % 3 == 0) + [lines[k] for k in draw.integers(0, 300, 4)])) for i in range(900)]
    assert result(spark, rows) == plain(rows)


def test_no_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(spark, empty).count() == 0
    docs = spark.createDataFrame([(i, LONG, i, "k", 7) for i in range(4)], "doc_id long, text string, key long, `a.b` string, n_lines int")
    got = drop_repeated_lines(spark, docs)
    assert got.columns == ["doc_id", "text", "key", "a.b", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(0, "", 0, "k", 1, 1), (1, "", 1, "k", 1, 1), (2, "", 2, "k", 1, 1), (3, LONG, 3, "k", 1, 0)]


def test_filters_never_miss_a_repeat():
    found = np.arange(2000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    own = SeenTwice(1 << 14)
    own.add(found)
    own.add(found[::2])
    assert own.has(own.twice, own.places(found[::2])).all()
    assert own.has(own.twice, own.places(found[1::2])).mean() < 0.9


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_report_over_the_given_documents(spark, request, name):
    folder = request.getfixturevalue(name)
    from hashlib import sha256

    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = sorted(((d, n, gone, sha256(t.encode()).hexdigest()) for d, t, n, gone in plain(rows)), key=repr)
    assert sorted(map(tuple, shared_line_report(spark, folder).collect()), key=repr) == expected
