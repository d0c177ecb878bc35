"""Alignment of two tokenizers against a plain version over byte ranges."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm.common import saved
from granary.llm.token_alignment import align_documents, alignment_report, diagonal_stretches, link_statistics


def byte_of():
    """Bytes behind the characters that byte-level vocabularies print."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(texts):
    """Groups and overlapping pairs of every text, each found by looking at the tokens' byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    known = byte_of()
    out = []
    for text in texts:
        text = text or ""
        a = first.encode(" " + text, add_special_tokens=False)
        bytes_a = [bytes(known[c] for c in t) for t in a.tokens]
        b = second.encode(text)
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not (b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()):
            out.append(([], [], [], []))
            continue
        ranges = lambda parts: [(end - len(p), end) for p, end in zip(parts, np.cumsum(list(map(len, parts))).tolist(), strict=True)]
        ra, rb = ranges(bytes_a), ranges(bytes_b)
        meet = sorted({end for _, end in ra} & {end for _, end in rb})
        groups, low = [], 0
        for high in meet:
            own = [",".join(str(i) for i, (s, e) in zip(ids, r, strict=True) if s >= low and e <= high) for ids, r in ((a.ids, ra), (b, rb))]
            groups.append("|".join(own))
            low = high
        links = [(i, j) for i, (s, e) in zip(a.ids, ra, strict=True) for j, (t, f) in zip(b, rb, strict=True) if s < f and t < e]
        out.append((a.ids, b, groups, links))
    return out


def plain_report(rows):
    found = plain_alignment([t for _, t in rows])
    held = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return sorted(((doc, len(a), len(b), len(groups), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links),
                    sha256(";".join(groups).encode()).hexdigest() if a else "")
                   for (doc, _), (a, b, groups, links) in zip(rows, found, strict=True)), key=repr)


TEXTS = [
    "The quick brown fox.", "", None, " ", "  two  spaces\n\n\tand tabs ", "ünïcödé 世界 🙂 é", "mark ▁ inside", "<|endoftext|> <s> </s> <unk> <0x41>",
    "supercalifragilisticexpialidocious antidisestablishmentarianism", "x", "The quick brown fox.", "1234567 89.10,11", "ﬁ ½ \x00 ﻿", "don't we'll I'VE",
]


def test_equals_plain_version_on_odd_texts(spark):
    rows = list(enumerate(TEXTS)) + [(None, "null id"), (0, TEXTS[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit(1))
    aligned = saved(spark, align_documents(docs.repartition(3)), "test")
    got = {(r.doc_id, r.groups) for r in aligned.collect()}
    assert got == {(doc, ";".join(groups)) for (doc, _), (_, _, groups, _) in zip(rows, plain_alignment([t for _, t in rows]), strict=True)}
    expected = [r[:7] for r in plain_report(rows)]
    for common in (1 << 18, 3, 0):  # most or all counts come from the join
        stats = link_statistics(spark, aligned, common).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        assert sorted(map(tuple, stats.collect()), key=repr) == expected
    assert align_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_over_the_given_documents(spark, odd, name):
    folder = odd.replace("odd", name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = [tuple(r) for r in alignment_report(spark, folder).collect()]
    assert len(got) == len(rows)
    short = [r for r in rows if len(r[1] or "") < 3000]  # the plain version takes n squared steps
    ids = {doc for doc, _ in short}
    part = lambda report: sorted(((*r[:5], r[7]) for r in report if r[0] in ids), key=repr)
    assert part(got) == part(plain_report(short))


def test_stretches_meet_at_every_common_end():
    draw = np.random.default_rng(3)
    for size in [1, 2, 5, 40, 3000] * 10:
        keep = draw.random((2, size)) < draw.choice([0.3, 0.9, 0.99, 1.0])
        keep[:, -1] = True
        a, b = (np.flatnonzero(k) + 1 for k in keep)
        stretches, groups = diagonal_stretches(a, b)
        ends = [a[i + k] for i, _, n in stretches for k in range(n)] + a[groups[:, 1]].tolist()
        other = [b[j + k] for _, j, n in stretches for k in range(n)] + b[groups[:, 3]].tolist()
        assert sorted(ends) == sorted(other) == sorted(set(a) & set(b))


def test_very_long_texts(spark):
    rows = [(1, " " * 1_200_000), (2, "a" * 300_000), (3, "word " * 100_000)]
    got = {r.doc_id: r for r in align_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.n_a > 0 and r.n_b > 0 for r in got.values())
    assert got[3].n_groups == 100_001
