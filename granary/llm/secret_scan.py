"""Secrets in texts, by fixed patterns and by Markov models of their characters.

Everything runs as SQL expressions inside the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import free_name, hash_sample, read_table

#: Kind, pattern, the group whose length counts, its least length, and strings of which every
#: match holds one (looked for first, as that is far cheaper); in the order of ties.
BASE = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, ("=", ":")),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, ("AKIA",)),
    ("hex", r"[0-9a-f]{32,}", 0, 32, ("",)),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SPANS = "array<struct<start:int,end:int,word:string>>"


def matches(text: Column, pattern: str, needs: tuple[str, ...] = ("",)) -> Column:
    """Start, end (code points, end exclusive) and text of all matches, leftmost first.

    The text between the matches gives their places; it is cut out only if there are any.
    """
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["word"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(
            F.struct(start.alias("start"), end.alias("end"), x["word"].alias("word")))).alias("found"))

    none = F.array().cast(SPANS)
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(words))
    found = F.aggregate(F.arrays_zip(gaps.alias("gap"), words.alias("word")),
                        F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    likely = reduce(Column.__or__, [F.contains(text, F.lit(x)) for x in needs])
    return F.when(likely & F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def train_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each pair of following characters, random strings over identifiers.

    ``samples`` has ``token`` and ``random`` (boolean). Two first-order models are counted;
    characters outside ``ALPHABET`` share one place. The driver receives one count per pair
    of places and model. Pairs that neither model has seen weigh nothing.
    """
    size = len(ALPHABET) + 1
    place = lambda c: F.instr(F.lit(ALPHABET), c)
    pair = lambda i: F.struct(place(F.substring("token", i, 1)).alias("a"), place(F.substring("token", i + 1, 1)).alias("b"))
    rows = (samples.where(F.length("token") > 1)
            .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), pair)).alias("x"))
            .groupBy("random", "x").count().collect())
    counts = {side: [[smoothing] * size for _ in range(size)] for side in (True, False)}
    for r in rows:
        counts[r["random"]][r["x"]["a"]][r["x"]["b"]] += r["count"]
    return [math.log(counts[True][a][b] / sum(counts[True][a])) - math.log(counts[False][a][b] / sum(counts[False][a]))
            for a in range(size) for b in range(size)]


def labelled_samples(docs: DataFrame, about: int = 4000) -> DataFrame:
    """Random strings and ordinary identifiers to learn from, about ``about`` documents' worth.

    Identifiers are the longer tokens of sampled texts, without what the base patterns find.
    Random strings are digests of the document numbers, in base 64 and in capital hex.
    """
    sample = hash_sample(docs.select("doc_id", "text"), "doc_id", about)
    text = F.coalesce("text", F.lit(""))
    for _, pattern, *_ in BASE:
        text = F.regexp_replace(text, pattern, " ")
    identifiers = sample.select(F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_-]{6,}"), F.lit(0))).alias("token"),
                                F.lit(False).alias("random"))
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    strings = F.array(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), F.base64(F.unhex(F.substring(F.sha1(digest.cast("binary")), 1, 36))),
                      F.upper(F.substring(digest, 1, 32)))
    return identifiers.unionByName(sample.select(F.explode(strings).alias("token"), F.lit(True).alias("random")))


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 1.5, column: str = "secrets") -> DataFrame:
    """``docs`` with a column (``secrets``): kind, start and end of each secret, by start, then kind.

    Base patterns are matched one kind at a time, and matches whose value is too short are
    dropped. Of the other long tokens, those that are likelier as a random string than as an
    identifier by at least ``least_ratio`` nats per character are added as kind ``random``.
    Null texts hold no secrets. An existing column of that name is replaced.
    """
    size = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    place = lambda word, i: F.instr(F.lit(ALPHABET), F.substring(word, i, 1))

    def ratio(word: Column) -> Column:
        at = F.sequence(F.lit(1), F.length(word) - 1)
        return F.aggregate(at, F.lit(0.0), lambda s, i: s + F.get(table, place(word, i) * size + place(word, i + 1)))

    def labelled(found: Column, kind: str, rank: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     x["end"].alias("end"), F.lit(kind).alias("kind")))

    def long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        return lambda x: F.length(F.regexp_extract(x["word"], pattern, group)) >= least

    text = F.coalesce("text", F.lit(""))
    base = []
    for rank, (kind, pattern, group, least, needs) in enumerate(BASE):
        base.append(labelled(F.filter(matches(text, pattern, needs), long_enough(pattern, group, least)), kind, rank))
    found = docs.withColumn(column, F.concat(*base))
    free = lambda x: ~F.exists(column, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    random = F.filter(matches(text, CANDIDATE), lambda x: free(x) & (ratio(x["word"]) >= least_ratio * F.length(x["word"])))
    return found.withColumn(column, F.array_sort(F.concat(column, labelled(random, "random", len(BASE)))))


def mask_secrets(docs: DataFrame, ratios: list[float], mark: str = "[SECRET]") -> DataFrame:
    """The documents, each secret (overlapping ones together) replaced by ``mark``.

    Only ``text`` changes, and ``n_chars`` with it if there is such a column.
    """
    column = free_name(docs, "secrets")
    def cut(done: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= done["at"], F.concat(F.substring(F.col("text"), done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], F.coalesce(gap, F.lit(""))).alias("text"))

    clean = F.aggregate(column, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    found = find_secrets(docs, ratios, column=column)
    found = found.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size(column) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per base kind, a digest of the base spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_markov(labelled_samples(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind, *_ in BASE],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
