"""Subword encoding with seeded merge-dropout, and lossless decoding.

Reads SentencePiece BPE models. The same word may be cut in several ways, all of them made
by the model's own merges, so a language model sees more than one spelling of it.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from granary.llm.common import read_table, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CHUNK = re.compile(" +[^ ]*")
CACHED_CHUNKS = 400_000
SHORT = 32
UNKNOWN = "\ufffe"
MIXER, PLACES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
NEVER = 2**31 - 1


class PieceCodec:
    """Encodes and decodes with one model, seed and dropout share.

    The merges of a word are tried one after the other, and each try is skipped with
    probability ``dropout``. The draws follow from a hash of seed, text and the word's place
    in it, so every occurrence has its own, the same on every machine and in every run; with
    ``dropout`` 0 the segmentation is the model's own, which is remembered by word.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        known = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.ids = {own.id_to_piece(i): i for i in known}
        self.by_rank = np.array(sorted(known, key=lambda i: -own.get_score(i)), np.int32)
        self.ranks = {own.id_to_piece(i): rank for rank, i in enumerate(self.by_rank.tolist())}
        merges = sorted((self.ids[piece[:k]] << 32 | self.ids[piece[k:]], rank) for piece, rank in self.ranks.items()
                        for k in range(1, len(piece)) if piece[:k] in self.ids and piece[k:] in self.ids)
        self.pairs, self.pair_ranks = (np.array(x, t) for x, t in zip(zip(*merges, strict=True), (np.int64, np.int32), strict=True))
        self.bytes = {int(own.id_to_piece(i)[3:-1], 16): i for i in ids if own.is_byte(i)}
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[:128] = [self.bytes[c] for c in range(128)]  # unless there is a piece
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = self.ids[SPACE]
        self.raw = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.dropout, self.seed = dropout, seed
        self.log_keep = math.log1p(-dropout) if dropout < 1 else -math.inf
        self.forget()

    def gaps(self, keys: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Number of tries before the next skip, drawn for each key and turn."""
        z = keys + (turns.astype(np.uint64) + np.uint64(1)) * np.uint64(MIXER)
        z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        share = (((z ^ z >> np.uint64(31)) >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52
        return np.minimum(np.log(share) / self.log_keep, NEVER).astype(np.int64)

    def skips(self, key: np.uint64) -> Iterator[int]:
        """All tries that the occurrence with this key skips, in order."""
        at = -1
        for turn in count(0, 64):
            for gap in self.gaps(np.full(64, key), np.arange(turn, turn + 64)).tolist():
                at += gap + 1
                yield at

    def segment(self, chunk: str, skips: Iterable[int] = ()) -> list[int]:
        """Piece numbers of a chunk whose tries ``skips`` (rising numbers) are left out."""
        return self.tried(chunk, skips)[0]

    def tried(self, chunk: str, skips: Iterable[int]) -> tuple[list[int], int]:
        """Piece numbers of one run of spaces and the text that follows it, of any length, and the number of tries.

        An agenda (a heap) holds the possible merges; the best score goes first, then the
        leftmost. A character without a piece, and a literal space mark, is spelled in bytes.
        """
        rank, skips, tries = self.ranks.get, iter(skips), 0
        skip = next(skips, -1)
        parts = [SPACE if c == " " else UNKNOWN if c == SPACE else c for c in chunk]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda = [(r, i, 1, 2) for i in range(len(parts) - 1) if (r := rank(parts[i] + parts[i + 1], NEVER)) < NEVER]
        heapify(agenda)
        while agenda:
            _, i, left, size = heappop(agenda)
            j = after[i]
            if len(parts[i]) != left or j >= len(parts) or left + len(parts[j]) != size:
                continue
            tries += 1
            if tries - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := rank(parts[a] + parts[b], NEVER)) < NEVER:
                    heappush(agenda, (r, a, len(parts[a]), len(parts[a]) + len(parts[b])))
        out: list[int] = []
        for i, part in enumerate(parts):
            if part in self.ids:
                out.append(self.ids[part])
            elif part:
                out += [self.bytes[b] for b in chunk[i].encode()]
        return out, tries

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair merges into; ``NEVER`` where there is none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], np.int32(NEVER))

    def segment_all(self, chunks: list[str]) -> list[bytes]:
        """``segment`` for many short chunks at once, each result as the bytes of its int32 numbers."""
        return [ids for ids, _ in self.tried_all(chunks, [0] * len(chunks))]

    def tried_all(self, chunks: list[str], skipped: list[int]) -> list[tuple[bytes, int]]:
        """``tried`` for many short chunks at once; bit ``t`` of a chunk's ``skipped`` (below 2**64) leaves out try ``t``.

        Every step takes the best merge from the agenda of every chunk that has one left.
        """
        width = max(map(len, chunks))
        points = np.frombuffer("".join([c.ljust(width, "\0") for c in chunks]).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        inside = np.arange(width + 1) < sizes[:, None]
        parts = np.full((len(chunks), width + 1), -1, np.int32)
        parts[:, :width] = self.letters[points].reshape(-1, width)
        spelled = ((parts < 0) & inside).any(axis=1)
        parts[~inside] = -1
        masks, tries, step = np.array(skipped, np.uint64), np.zeros(len(chunks), np.int64), 0
        agenda = self.rank_of(parts[:, :-1], parts[:, 1:])
        out, live = parts.copy(), np.arange(len(chunks))
        columns = np.arange(width + 1, dtype=np.int32)
        while len(live):
            at = agenda.argmin(axis=1)
            row = np.arange(len(live))
            best = agenda[row, at]
            going = best < NEVER
            if not going.all():
                out[live[~going]], tries[live[~going]] = parts[~going], step
                live, parts, masks, agenda, at, best = (x[going] for x in (live, parts, masks, agenda, at, best))
                row = np.arange(len(live))
            dropped = masks & np.uint64(1) > 0
            masks, step = masks >> np.uint64(1), step + 1
            agenda[row[dropped], at[dropped]] = NEVER
            beyond = columns > np.where(dropped, width, at).astype(np.int32)[:, None]
            np.copyto(parts[:, :-1], parts[:, 1:], where=beyond[:, :-1])
            np.copyto(agenda[:, :-1], agenda[:, 1:], where=beyond[:, :-2])
            row, at, best = row[~dropped], at[~dropped], best[~dropped]
            parts[row, -1], agenda[row, -1] = -1, NEVER
            parts[row, at] = self.by_rank[best]
            agenda[row, at] = self.rank_of(parts[row, at], parts[row, at + 1])
            left = at > 0
            row, at = row[left], at[left]
            agenda[row, at - 1] = self.rank_of(parts[row, at - 1], parts[row, at])
        filled = out >= 0
        flat, ends = out[filled].tobytes(), np.cumsum(4 * filled.sum(axis=1)).tolist()
        return [self.packed(c, mask) if odd else (flat[a:b], n) for c, mask, odd, a, b, n in
                zip(chunks, skipped, spelled.tolist(), [0, *ends], ends, tries.tolist(), strict=False)]

    def packed(self, chunk: str, mask: int) -> tuple[bytes, int]:
        ids, tries = self.tried(chunk, [t for t in range(mask.bit_length()) if mask >> t & 1])
        return array("i", ids).tobytes(), tries

    def cut(self, chunks: list[str], skipped: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Pieces and number of tries of short chunks, those of like length together."""
        out, tries = [b""] * len(chunks), np.zeros(len(chunks), np.int64)
        order = np.argsort(np.fromiter(map(len, chunks), np.int64, len(chunks)), kind="stable")
        for at in range(0, len(order), 3000):
            own = order[at:at + 3000]
            found = self.tried_all([chunks[i] for i in own.tolist()], skipped[own].tolist())
            for i, (ids, _) in zip(own.tolist(), found, strict=True):
                out[i] = ids
            tries[own] = [n for _, n in found]
        return out, tries

    def numbered(self, chunks: list[str]) -> np.ndarray:
        """The number of each short chunk in ``words``; new ones are cut with all their merges."""
        if len(self.words) > CACHED_CHUNKS:
            self.forget()
        number = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.words)))[::-1]
        if new:
            pieces, tries = self.cut(new, np.zeros(len(new), np.uint64))
            self.words += new
            self.pieces += pieces
            self.tries = np.append(self.tries, tries)
        return number

    def forget(self) -> None:
        """Start with no remembered words."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.words: list[str] = []
        self.pieces: list[bytes] = []
        self.tries = np.zeros(0, np.int64)

    def encode_all(self, texts: list[str], variant: int | np.ndarray = 0) -> list[np.ndarray]:
        """Piece numbers of whole texts (with the model's leading space), none for an empty one.

        ``variant``, one for all or one for each text, takes part in the draws of skipped merges.
        """
        cut = [CHUNK.findall(" " + text) if text else [] for text in texts]
        chunks, sizes = list(chain.from_iterable(cut)), np.fromiter(map(len, cut), np.int64, len(cut))
        ends = np.cumsum(sizes)
        places = np.arange(len(chunks)) - np.repeat(ends - sizes, sizes)
        keys = np.repeat(np.broadcast_to(np.asarray(variant), len(texts)).astype(np.uint64), sizes)
        keys = (keys ^ np.uint64(xxh64_intdigest(b"", self.seed))) + places.astype(np.uint64) * np.uint64(PLACES)
        short = np.fromiter(map(len, chunks), np.int64, len(chunks)) <= SHORT
        live, alone = np.flatnonzero(short), np.flatnonzero(~short).tolist()
        word = self.numbered(chunks if not alone else [chunks[i] for i in live.tolist()])
        found, which = self.pieces.copy(), np.zeros(len(chunks), np.int64)
        which[live] = word
        if self.dropout:
            tries, skipped, at = self.tries[word], np.zeros(len(live), np.uint64), np.full(len(live), -1)
            for turn in count():
                at = at + 1 + self.gaps(keys[live], np.array([turn]))
                alone += live[(at < tries) & (at >= 64)].tolist()
                on = np.flatnonzero((at < tries) & (at < 64))
                if not len(on):
                    break
                live, word, at = live[on], word[on], at[on]
                skipped = skipped[on] | np.uint64(1) << at.astype(np.uint64)
                order = np.lexsort((skipped, word))  # occurrences that skip the same tries of a word are cut once
                first = np.append(True, (np.diff(word[order]) != 0) | (np.diff(skipped[order]) != 0))
                kind = np.empty(len(order), np.int64)
                kind[order] = np.cumsum(first) - 1
                one = order[first]
                pieces, tries = self.cut([self.words[i] for i in word[one].tolist()], skipped[one])
                which[live], tries = len(found) + kind, tries[kind]
                found += pieces
        for i in alone:
            which[i] = len(found)
            found.append(array("i", self.segment(chunks[i], self.skips(keys[i]) if self.dropout else ())).tobytes())
        which = which.tolist()
        return [np.frombuffer(b"".join(map(found.__getitem__, which[b - n:b])), np.int32) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


_codecs: dict[tuple[int, float, int], PieceCodec] = {}


def codec_for(model: bytes, dropout: float, seed: int) -> PieceCodec:
    """The worker's own codec, kept between tasks so that its cache stays warm."""
    key = (hash(model), dropout, seed)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model, dropout, seed)
    return _codecs[key]


def encode_documents(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 17) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and ``lossless`` (decoding gave back the text) for every row.

    Every occurrence of a word draws its own skipped merges. Null and empty texts have no pieces; repeated rows are encoded alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model, dropout, seed)
        for whole in batches:
            for batch in slices(whole, about=1 << 22):  # words that skip the same tries are cut once in each
                texts = batch.column("text").to_pylist()
                found = codec.encode_all(texts, batch.column("variant").to_numpy())
                sizes = np.fromiter(map(len, found), np.int32, len(found))
                flat = pa.array(np.concatenate(found), pa.int32())
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                same = [codec.decode(ids) == t for ids, t in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, flat), pa.array(sizes), pa.array(same)],
                    names=["doc_id", "pieces", "n_pieces", "lossless"])

    variant = F.xxhash64("doc_id", "text").alias("variant")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), variant).mapInArrow(
        run, "doc_id long, pieces array<int>, n_pieces int, lossless boolean")


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A tokenizer file from ``folder``, or from the one that TOKENIZER_DIR names; tasks get its bytes."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Subword pieces of the whole corpus, with a tenth of all merges dropped."""
    return encode_documents(read_table(spark, folder, "documents"), read_model())
