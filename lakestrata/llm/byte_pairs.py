"""Byte-level BPE: encode and decode whole texts with a public rank file.

Texts are cut into space-led words; each word that a worker has not met before
is split by the tokenizer's pattern, and its pieces are merged together in
numpy. Pieces of similar length share one padded matrix: every round finds each
row's leftmost pair of least rank through a hash table, merges it, and closes
the gap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files, with Unicode white space spelled out.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: A space that may belong to the white space around it; any other space starts a new piece.
JOINED_SPACE = regex.compile(r" (?:\p{White_Space}|\Z)")

_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their concatenation."""

    def __init__(self, ranks: dict[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int32)
        left, merged = np.array(keys, np.int64), np.array(values, np.int32)
        slot, self.probes = self._slot(left), 0
        while len(left):
            self.probes += 1
            free = self.keys[slot] < 0
            self.keys[slot[free]] = left[free]  # of several claims on a slot one wins
            won = self.keys[slot] == left
            self.values[slot[won]] = merged[won]
            left, merged, slot = left[~won], merged[~won], (slot[~won] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the largest int where the pair doesn't merge."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        rest = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        for _ in range(1, self.probes):
            if not len(rest):
                break
            slot[rest] = (slot[rest] + 1) & self.mask
            at = self.keys[slot[rest]]
            hit = at == keys[rest]
            found[rest[hit]] = self.values[slot[rest[hit]]]
            rest = rest[~hit & (at >= 0)]
        return found


class BytePairEncoder:
    """Encodes pieces by ranks; keeps what it has learned about words for the worker's next texts."""

    def __init__(self, ranks: dict[bytes, int], most_words: int = 400_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(ranks)
        self.split = regex.compile(SPLIT)
        self.words: dict[str, tuple[str, int, bytes]] = {}
        self.most_words = most_words

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece."""
        out: list = [None] * len(pieces)
        open_ = []
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is None:
                open_.append(i)
            else:
                out[i] = [whole]
        open_.sort(key=lambda i: len(pieces[i]))
        start = 0
        while start < len(open_):
            width, end = len(pieces[open_[start]]), start
            while end < len(open_) and len(pieces[open_[end]]) <= width + width // 4 and (end - start) * width < 1 << 19:
                end += 1
            rows = open_[start:end]
            for i, ids in zip(rows, self._merge_matrix([pieces[i] for i in rows]), strict=True):
                out[i] = ids
            start = end
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[list[int]]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        column = np.arange(width)
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[column < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), _NONE, np.int32)  # of the pair that starts at each place
        real = column[:-1] < lengths[:, None] - 1
        ranks[:, :-1][real] = self.pairs.find(ids[:, :-1][real], ids[:, 1:][real])
        row_of, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(row_of):
            at = ranks.argmin(axis=1)
            row = np.arange(len(row_of))
            best = ranks[row, at]
            ended = best == _NONE
            if ended.any():
                for r in np.flatnonzero(ended):
                    done[row_of[r]] = ids[r, : lengths[r]].tolist()
                keep = ~ended
                ids, ranks, lengths, row_of, at, best = (x[keep] for x in (ids, ranks, lengths, row_of, at, best))
                row = np.arange(len(row_of))
                if not len(row):
                    break
                width = int(lengths.max())
                ids, ranks = ids[:, :width], ranks[:, :width]
            stay = np.ones(ids.shape, bool)
            stay[row, at + 1] = False  # the right half of the merged pair goes, what follows moves up
            ids[row, at] = best
            ids = ids[stay].reshape(len(row), -1)
            ranks = ranks[stay].reshape(len(row), -1)
            lengths = lengths - 1
            right = np.flatnonzero(at + 1 < lengths)
            ranks[row, at] = _NONE
            ranks[right, at[right]] = self.pairs.find(ids[right, at[right]], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs.find(ids[left, at[left] - 1], ids[left, at[left]])
        return done

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new to this worker."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.most_words:
            self.words.clear()
            new = words
        split = [self.split.findall(w) for w in new]
        pieces = list({p for s in split for p in s})
        ids = dict(zip(pieces, self.merge([p.encode() for p in pieces]), strict=True))
        for word, parts in zip(new, split, strict=True):
            own = [i for p in parts for i in ids[p]]
            self.words[word] = " ".join(map(str, own)), len(own), b"".join([self.tokens[i] for i in own])

    def words_of(self, text: str) -> list[str]:
        """Parts of ``text`` that the split pattern cuts the same way alone as in context.

        A space before a word always starts a new piece. White space in a row
        belongs together, so such a text is cut into pieces at once.
        """
        if JOINED_SPACE.search(text):
            return self.split.findall(text)
        first, *rest = text.split(" ")
        return [first] * bool(first) + [" " + w for w in rest]


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(ranks: dict[bytes, int]) -> BytePairEncoder:
    """One encoder a worker process and vocabulary."""
    key = hash((len(ranks), next(iter(ranks), b"")))
    if key not in _encoders:
        _encoders[key] = BytePairEncoder(ranks)
    return _encoders[key]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text and the bytes they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and a NULL
    text counts as empty (no tokens). Returns one row per row of ``docs``:
    ``doc_id, n_tokens, ids`` (decimal ids joined by one space) and
    ``decoded`` (binary). Repeated rows are encoded each. The rank file is read
    by the driver, so executors need no copy.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start in range(0, len(texts), 256):
                split = [encoder.words_of(t) for t in texts[start:start + 256]]
                encoder.learn(set().union(*split))
                found = [[encoder.words[w] for w in s] for s in split]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(split)),
                    pa.array([sum([x[1] for x in f]) for f in found], pa.int64()),
                    pa.array([" ".join([x[0] for x in f]) for f in found], pa.string()),
                    pa.array([b"".join([x[2] for x in f]) for f in found], pa.binary()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids string, decoded binary"))


def sha256_of_texts(encoded: DataFrame) -> DataFrame:
    """Digests of the ids and of the decoded bytes instead of themselves."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


__all__ = ["BytePairEncoder", "encode_documents", "read_ranks", "sha256_of_texts"]
