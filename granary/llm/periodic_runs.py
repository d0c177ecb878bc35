"""Stretches of text that repeat the same words again and again.

Runs are found on the words of whole texts. How far two places of a text agree is answered by a
few direct comparisons and, where those don't settle it, by the sorted suffixes at the places
of a difference cover. These answers, asked at the points of a grid for every period, give all
runs in about n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import slices

#: Any distance is, modulo PERIOD, the difference of two members of COVER.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
#: So many words are compared one by one before the suffixes are asked.
FEW = 4
GRID_POINTS = 1 << 21
IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: For each distance, the member of COVER from which it leads to another.
START = np.array([next(c for c in COVER if (c + d) % PERIOD in COVER) for d in range(PERIOD)])


def end_to_end(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The word numbers of all texts, each text followed by a number found nowhere else, and more such at the end."""
    marks = np.cumsum(sizes + 1) - 1
    fresh = (words.max() + 1 if len(words) else 0) + np.arange(len(sizes) + 2 * PERIOD + FEW)
    out = np.zeros(len(words) + len(fresh), np.int64)
    own = np.ones(len(out), bool)
    own[marks] = own[len(words) + len(sizes):] = False
    out[own], out[~own] = words, fresh
    return out


def equal_words(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """Number of equal words from ``i`` and from ``j`` on, counted one by one up to ``most``."""
    most = np.broadcast_to(most, i.shape)
    found = np.zeros(len(i), np.int64)
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[words[i[live] + found[live]] == words[j[live] + found[live]]]
        found[live] += 1
        live = live[found[live] < most[live]]
    return found


class CommonLengths:
    """Number of equal words from two places of the same text on.

    ``words`` is laid out by ``end_to_end``; ``text`` says for every place which text it is in.
    Only the suffixes that start at places of the difference cover are sorted, within their text
    and only in the texts ``wanted``.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, wanted: np.ndarray):
        self.words = words
        self.at = np.flatnonzero(IN_COVER[np.arange(len(text)) % PERIOD] & wanted[text])
        self.number = np.zeros(len(text), np.int32)
        self.number[self.at] = np.arange(len(self.at))
        self.sort(text)
        lengths = self.neighbours(text)
        self.least = [lengths]
        while (step := 1 << len(self.least)) <= len(lengths):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-(step >> 1)], last[step >> 1:]))

    def sort(self, text: np.ndarray) -> None:
        """Sorts by text, then by PERIOD words, then by ranks found so far, of twice as many words each time.

        ``ranks[k]`` is equal for suffixes whose first PERIOD * 2**k words are.
        """
        self.order = np.arange(len(self.at))
        rank = np.zeros(len(self.at), np.int64)
        tied = self.refine(rank, self.order.copy(), text[self.at])
        for k in range(PERIOD):
            tied = self.refine(rank, tied, self.words[self.at + k])
        self.ranks = [rank.copy()]
        while len(tied):
            ahead = self.at + (PERIOD << len(self.ranks) - 1)
            key = np.zeros(len(self.at), np.int64)
            items = self.order[tied]
            key[items] = self.ranks[-1][self.number[ahead[items]]]
            tied = self.refine(rank, tied, key)
            self.ranks.append(rank.copy())
        self.rank = rank

    def refine(self, rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Sorts the suffixes at the positions ``tied`` of the order by ``key`` within their rank; returns what is tied still."""
        if not len(tied):
            return tied
        items = self.order[tied]
        items = items[np.lexsort((key[items], rank[items]))]
        self.order[tied] = items
        first = np.ones(len(items), bool)
        first[1:] = (rank[items[1:]] != rank[items[:-1]]) | (key[items[1:]] != key[items[:-1]])
        rank[items] = np.maximum.accumulate(np.where(first, tied, 0))
        alone = first & np.append(first[1:], True)
        return tied[~alone]

    def neighbours(self, text: np.ndarray) -> np.ndarray:
        """Common length of every sorted suffix and the one before it (0 between texts)."""
        left, right = self.at[self.order[:-1]], self.at[self.order[1:]]
        length = np.zeros(len(left), np.int64)
        live = np.flatnonzero(text[left] == text[right])
        for k in range(len(self.ranks) - 1, -1, -1):
            same = self.ranks[k][self.number[left[live] + length[live]]] == self.ranks[k][self.number[right[live] + length[live]]]
            length[live[same]] += PERIOD << k
        length[live] += equal_words(self.words, left[live] + length[live], right[live] + length[live], PERIOD)
        return np.append(0, length).astype(np.int32)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common lengths of the suffixes at ``i`` and at ``j``, which are different places of the same text."""
        meet = FEW + (START[(j - i) % PERIOD] - i - FEW) % PERIOD
        found = equal_words(self.words, i, j, meet)
        on = np.flatnonzero(found == meet)
        a, b = (self.rank[self.number[x[on] + meet[on]]] for x in (i, j))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            own = level == k
            found[on[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return found


def grid(sizes: np.ndarray, starts: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, in blocks: for every period every (repeats - 1) * period-th word.

    A run of ``repeats`` periods holds at least one such place together with the word one period on.
    """
    periods = sizes // repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (repeats - 1) * period
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID_POINTS, "right")))
        n = points[at:end]
        turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        own = np.repeat(np.arange(at, end), n)
        yield starts[text[own]] + turn * step[own], period[own]
        at = end


def all_runs(words: np.ndarray, sizes: np.ndarray, repeats: int, least: int) -> pd.DataFrame:
    """``text``, ``start``, ``length`` and ``period`` of all runs in texts of ``sizes`` words, whose numbers stand one after the other in ``words``.

    Sorted by text, start and period.
    """
    ahead, back = end_to_end(words, sizes), end_to_end(words[::-1], sizes[::-1])
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    starts, last = np.cumsum(sizes + 1) - sizes - 1, len(text) - 1  # word x is word last - 1 - x of the reversed texts
    wanted = np.zeros(len(sizes), bool)
    for i, period in grid(sizes, starts, repeats):
        on = np.flatnonzero(ahead[i] == ahead[i + period])
        i, period = i[on], period[on]
        after = equal_words(ahead, i, i + period, FEW)
        before = equal_words(back, last - i, last - i - period, FEW)
        wanted[text[i[(np.maximum(before, after) == FEW) | (before + after >= (repeats - 1) * period)]]] = True
    found = [pd.DataFrame({"start": [], "length": [], "period": []}, dtype=np.int64)]
    some = np.flatnonzero(wanted)
    if len(some):
        forward = CommonLengths(ahead, text, wanted)
        backward = CommonLengths(back, text[-1] - np.repeat(np.arange(len(sizes)), sizes[::-1] + 1), wanted)
        for i, period in grid(sizes[some], starts[some], repeats):
            on = np.flatnonzero(ahead[i] == ahead[i + period])
            i, period = i[on], period[on]
            after, before = forward(i, i + period), backward(last - i, last - i - period)
            rows = pd.DataFrame({"start": i - before, "length": before + after + period, "period": period})
            found.append(rows[rows["length"] >= np.maximum(least, repeats * period)].drop_duplicates())
    runs = pd.concat(found).sort_values(["start", "length", "period"]).drop_duplicates(["start", "length"])
    runs.insert(0, "text", text[runs["start"].to_numpy()])
    runs["start"] -= starts[runs["text"].to_numpy()]
    return runs.sort_values(["text", "start", "period"], ignore_index=True)


def periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    A run is a stretch of at least ``least`` words in which every word equals the one a period
    before, for at least ``repeats`` periods; it can't be made longer, and its period is the
    smallest one. ``runs`` has its first word's number, length and period, by start and period.
    ``collapsed`` is the text with one period of every run left, its words joined by one space.
    Words are parted by ASCII white space. A null or empty text has no words. Rows are looked at
    one by one, so repeated rows and null ids make no difference; other columns are left behind.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [(text or b"").split() for text in part.column("text").cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                flat = np.empty(sizes.sum(), object)
                flat[:] = [word for text in texts for word in text]
                runs = all_runs(pd.factorize(flat)[0], sizes, repeats, least)
                for own, rows in runs.groupby("text"):
                    keep = np.ones(sizes[own], bool)
                    for start, length, period in zip(rows["start"], rows["length"], rows["period"], strict=True):
                        keep[start + period:start + length] = False
                    texts[own] = [texts[own][i] for i in np.flatnonzero(keep).tolist()]
                ends = np.searchsorted(runs["text"], np.arange(len(texts) + 1))
                fields = pa.StructArray.from_arrays([pa.array(runs[c], pa.int64()) for c in ("start", "length", "period")], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                     pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repeats (the first of them), and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    better = lambda best, x: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                    lambda best, x: F.when(better(best, x), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    found = found.select("doc_id", "runs", "collapsed", best.alias("best"))
    milli = F.col("best.length") * 1000
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        ((milli - milli % F.col("best.period")) / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
