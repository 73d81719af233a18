"""Toxicity by support vector machines over a subsequence string kernel.

Two words are alike if they share letter subsequences; gaps cost a factor for
each letter skipped, so ``id-iot`` or ``idxiot`` stay close to the insult they
hide. The kernel against a few landmark words (Nyström's approximation) turns a
word into a short vector for a linear machine. Training sentences carry the
label of their document. Some toxic words, such as those of a language with few
toxic texts, are missed by the first machine; further ones learn them. A text is
judged by its worst word and by how many of its words are telling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import fit_logistic, held_out, labelled_sample, logistic

SUBSEQUENCE = 3
GAP = 0.7
START = "^"  # leads each word, so that words which begin alike are closer
LONGEST = 24  # letters of a word compared at once; longer words are compared in overlapping parts
_SPACED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_][ .*_-]+){2,}[^\W\d_](?!\S)")
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words without outer punctuation, and letters spaced out as one word."""
    text = text.lower()
    words = set(text.replace(",", " ").replace(".", " ").replace("!", " ").replace("?", " ").split())
    words.update(re.sub(r"[\W_]+", "", m.group()) for m in _SPACED_OUT.finditer(text))
    return words


def _codes(words: list[str], width: int) -> np.ndarray:
    flat = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    return flat.reshape(len(words), width)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weighted common subsequences of length ``SUBSEQUENCE`` between the rows of ``a`` and of ``b``.

    ``a`` is (n, width) and ``b`` is (m, width), or (n, width) with a third
    axis to compare row by row; codes of 0 fill up short words.
    """
    pairwise = b.ndim == 2
    shape = (len(a), len(b)) if pairwise else (len(a), 1)
    width = b.shape[1]
    prefix = [np.ones((width + 1, *shape), np.float32)] + [np.zeros((width + 1, *shape), np.float32)
                                                           for _ in range(SUBSEQUENCE - 1)]
    total = np.zeros(shape, np.float32)
    letters = [b[None, :, j] if pairwise else b[:, j] for j in range(width)]
    for i in range(a.shape[1]):
        x = np.where(a[:, i, None] > 0, a[:, i, None], 1)  # a filler letter equals nothing
        match = [(x == y) * np.float32(GAP * GAP) for y in letters]
        for j in range(width):
            total += match[j] * prefix[-1][j]
        for k in range(SUBSEQUENCE - 1, 0, -1):
            run = np.zeros(shape, np.float32)
            prefix[k] *= np.float32(GAP)
            for j in range(width):
                run *= np.float32(GAP)
                run += match[j] * prefix[k - 1][j]
                prefix[k][j + 1] += run
    return total


@dataclass(frozen=True)
class WordMachines:
    """Linear machines over the kernel with landmark words, summed up by letter subsequence.

    ``letters`` are the landmarks' letters, ``pairs`` numbers the letter pairs
    that start a subsequence and ``triples`` has each machine's weight for a
    pair and a third letter. Number 0 stands for what no landmark has.
    """

    letters: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray

    @classmethod
    def of(cls, landmarks: list[str], weights: np.ndarray) -> WordMachines:
        """``weights`` has a row for each landmark and a column for each machine."""
        marks = [_codes([word], len(word)) for word in landmarks]
        letters = np.unique(np.concatenate([m[0] for m in marks]))
        pairs, rows = np.zeros((len(letters) + 1,) * 2, np.int32), [np.zeros((len(letters) + 1, weights.shape[1]))]
        for codes, weight in zip(marks, weights, strict=True):
            own, scale = np.searchsorted(letters, codes[0]) + 1, weight / _norms(codes)
            for i, j in combinations(range(len(own)), 2):
                if not pairs[own[i], own[j]]:
                    pairs[own[i], own[j]] = len(rows)
                    rows.append(np.zeros_like(rows[0]))
                fade = GAP ** np.arange(j - i + 2, len(own) - i + 1)
                np.add.at(rows[pairs[own[i], own[j]]], own[j + 1:], fade[:, None] * scale)
        return cls(letters, pairs, np.array(rows, np.float32))

    def values(self, words: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For coded words and each machine, the weighted sum of the normalised kernel with all landmarks."""
        out = [np.zeros((0, self.triples.shape[2]), np.float32)]
        for codes, norms in words:
            at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
            own = np.where(self.letters[at] == codes, at + 1, 0)
            total, width = np.zeros((len(codes), self.triples.shape[2]), np.float32), codes.shape[1]
            for j in range(1, width - 1):
                fade = np.float32(GAP) ** np.arange(1, width - j, dtype=np.float32)
                for i in range(j):
                    found = self.triples[self.pairs[own[:, i], own[:, j], None], own[:, j + 1:]]
                    total += np.einsum("wkm,k->wm", found, fade * np.float32(GAP ** (j - i + 1)))
            out.append(total / norms[:, None])
        return np.concatenate(out)


@dataclass(frozen=True)
class ToxicityModel:
    """Machines that each know some kinds of toxic words, the value from which a word counts for each, and the calibration."""

    machines: WordMachines
    borders: np.ndarray
    calibration: np.ndarray


def _norms(codes: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(subsequence_kernel(codes, codes[:, :, None])[:, 0], 1e-12))


def kernel_features(words: list[str], landmarks: tuple[str, ...] | list[str]) -> np.ndarray:
    """Normalised kernel of each word with each landmark, from 0 to 1."""
    marks = _codes(list(landmarks), max(map(len, landmarks)))
    own = np.sqrt(np.maximum(np.diag(subsequence_kernel(marks, marks)), 1e-12))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for start in range(0, len(order), 1024):
        rows = order[start:start + 1024]
        codes = _codes([words[i] for i in rows], len(words[rows[-1]]))
        out[rows] = subsequence_kernel(codes, marks) / _norms(codes)[:, None] / own
    return out


def _parts(word: str) -> list[str]:
    """A word without its outer punctuation, led by ``START``; a long one in overlapping parts that cover it."""
    word = START + _EDGE.sub("", word)
    if len(word) <= LONGEST:
        return [word]
    return [word[at:at + LONGEST] for at in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def _coded(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and norms of words that are sorted by length, in parts."""
    codes = [_codes(words[i:i + 1024], len(words[i:i + 1024][-1])) for i in range(0, len(words), 1024)]
    return [(c, _norms(c)) for c in codes]


class Vocabulary:
    """Words made ready for any machines."""

    def __init__(self, words: list[str]):
        parts = [_parts(w) for w in words]
        known = sorted({p for own in parts for p in own if len(p) > SUBSEQUENCE}, key=len)
        place = {p: i for i, p in enumerate(known)}
        self.coded = _coded(known)
        self.part = np.array([place.get(p, -1) for own in parts for p in own], np.int64)
        self.starts = np.cumsum([0] + [len(own) for own in parts])[:-1]

    def values(self, machines: WordMachines) -> np.ndarray:
        """For each word and machine the value of the word's worst part; shorter words than a subsequence have none."""
        found = machines.values(self.coded)
        found = np.vstack([found, np.full(found.shape[1], -np.inf, np.float32)])[self.part]
        return np.maximum.reduceat(found, self.starts) if len(found) else found


class WordScorer:
    """Values of words for each machine; keeps those of words the worker has met."""

    def __init__(self, machines: WordMachines, most: int = 500_000):
        self.machines, self.most = machines, most
        self.rows: dict[str, int] = {}
        self.values = machines.values([])

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.rows)
        if len(self.rows) + len(new) > self.most:
            self.rows.clear()
            self.values, new = self.values[:0], words
        if not new:
            return
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.values = np.concatenate([self.values, Vocabulary(list(new)).values(self.machines)])

    def of_texts(self, split: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Values of the words of all texts, one text after the other, and the number of words of each."""
        self.learn(set().union(*split))
        return self.values[[self.rows[w] for words in split for w in words]], np.array([len(words) for words in split])


def text_features(values: np.ndarray, sizes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How far the worst word of each text lies past each border, and the number and share of words past it."""
    out = np.zeros((len(sizes), len(borders), 3))
    out[:, :, 0] = -1
    some = np.flatnonzero(sizes)
    if len(some):
        starts = (np.cumsum(sizes) - sizes)[some]
        past = values - borders
        out[some, :, 0] = np.maximum.reduceat(past, starts)
        out[some, :, 1] = np.add.reduceat((past > 0).astype(int), starts)
        out[some, :, 2] = 100 * out[some, :, 1] / sizes[some, None]
    return np.clip(out, -1, [1, 3, 5]).reshape(len(sizes), -1)


def _hinge(x: np.ndarray, y: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss and equal weight for both labels."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    x = np.column_stack([x, np.ones(len(x))])
    w, last, pace = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.5 / max((x * x).sum(axis=1).max(), 1e-9)
    for k in range(steps):
        ahead = w + (k / (k + 3)) * (w - last)
        slack = np.maximum(1 - y * (x @ ahead), 0)
        last, w = w, ahead - pace * (1e-4 * ahead - 2 * x.T @ (weight * slack * y))
    return w[:-1], float(w[-1])


def _fit_machine(toxic_texts: list[str], clean: Counter, n_clean: int, common: list[str], coded: list[tuple[np.ndarray, np.ndarray]],
                 landmarks: int) -> tuple[list[str], np.ndarray, np.ndarray] | None:
    """Landmarks, their weights and borders to choose from, for the words that mark ``toxic_texts`` most, if any do.

    Up to three quarters of the landmarks are such words, the others are common
    words. In each of four rounds every toxic sentence is represented by the
    word that the machine so far finds worst. The telling words also take part
    with a character inserted, as writers do to hide them.
    """
    sentences = [[_known_parts(s) for s in _SENTENCE.split(t)] for t in toxic_texts]
    toxic = Counter(w for own in sentences for w in set().union(*own))
    surplus = {w: np.log((n + 0.5) / (len(toxic_texts) + 1)) - np.log((clean[w] + 0.5) / (n_clean + 1)) for w, n in toxic.items()}
    weigh = {w: s * np.sqrt(toxic[w]) for w, s in surplus.items()}
    least = max(weigh.values(), default=0) / 2  # words far less telling than the most telling one are chance
    marking = sorted((w for w in weigh if weigh[w] >= least and toxic[w] > 1), key=lambda w: (-weigh[w], w))[: landmarks * 3 // 4]
    frequent = sorted((i for i, w in enumerate(common) if w not in marking), key=lambda i: (-clean[common[i]], common[i]))
    if not marking or not frequent:
        return None
    marks = marking + [common[i] for i in frequent[: landmarks - len(marking)]]
    base = kernel_features(marks, marks).astype(float)
    values, vectors = np.linalg.eigh((base + base.T) / 2)
    keep = values > 1e-4
    whiten = vectors[:, keep] / np.sqrt(values[keep])  # Nyström map from kernel values to coordinates
    # A sentence starts with its word that is most frequent among toxic and rarest among clean texts.
    candidates = sorted(w for w in toxic if toxic[w] > 1 and surplus[w] > 0.5)
    bad = kernel_features(candidates, marks) @ whiten
    place = {w: i for i, w in enumerate(candidates)}
    options = [o for own in sentences for s in own if (o := [place[w] for w in sorted(s) if w in place])]
    worth = np.array([weigh[w] for w in candidates])
    cut = least  # a sentence without a telling word takes no part
    hidden = [w[:i] + c + w[i:] for w in marking for i in range(2, len(w)) for c in "-x"]
    hidden = kernel_features(hidden, marks) @ whiten
    other = np.zeros(len(common), bool)
    other[frequent] = True
    hard, good = np.array(frequent[:4000]), hidden[:0]
    telling, near = 0.0, None
    for _ in range(4):
        chosen = [max(o, key=lambda i: worth[i]) for o in options]
        chosen = [i for i in chosen if worth[i] >= cut]
        if not chosen:
            break
        good = np.concatenate([good, kernel_features([common[i] for i in hard[len(good):]], marks) @ whiten])
        x = np.concatenate([bad[chosen], hidden, good])
        weights, bias = _hinge(x, np.r_[np.ones(len(chosen) + len(hidden)), -np.ones(len(good))])
        worth, cut = bad @ weights + bias, 0.0
        telling = np.median(kernel_features(marking, marks) @ whiten @ weights)
        near = np.where(other, WordMachines.of(marks, (whiten @ weights)[:, None]).values(coded)[:, 0], -np.inf)
        closest = np.argsort(-near)[:1000]  # clean words that come closest join in
        hard = np.r_[hard, closest[~np.isin(closest, hard)]]
    if near is None:
        return None
    # A border just past the nearest clean word, and others for toxic words that clean texts hold now and then.
    nearest = np.sort(near)[[-1 - len(near) // n for n in (10**9, 8000, 2000, 500)]]
    return marks, whiten @ weights, 0.75 * nearest + 0.25 * telling


def _known_parts(text: str) -> set[str]:
    return {p for w in words_of(text) for p in _parts(w) if len(p) > SUBSEQUENCE}


def fit_toxicity(sample: list[tuple[str, int]], landmarks: int = 32) -> ToxicityModel:
    """Fit on texts with their label: machine after machine, each for the toxic texts that those before it miss.

    The last machine is the one after which no other finds a hundredth of the
    toxic texts more; what is left then has no words in common.
    """
    texts, y = [t for t, _ in sample] or [""], np.array([y for _, y in sample] or [0], float)
    split, clean = [words_of(t) for t in texts], Counter()
    for words, label in zip(split, y, strict=True):
        if not label:
            clean.update({p for w in words for p in _parts(w) if len(p) > SUBSEQUENCE})
    ranked = sorted(clean, key=lambda w: (-clean[w], w))
    common = sorted(ranked[:20000] + ranked[20000:][::max(1, len(ranked) // 20000)], key=len)
    coded = _coded(common)
    words = sorted(set().union(*split))
    place = {w: i for i, w in enumerate(words)}
    vocabulary, rows = Vocabulary(words), np.array([place[w] for own in split for w in own], np.int64)
    sizes = np.array([len(own) for own in split])
    marks, weights, borders, x = [START], [np.zeros(1)], [], np.zeros((len(y), 0))
    calibration, missed = fit_logistic(x, y, ridge=1e-5), y > 0
    while missed.any():
        found = _fit_machine(sorted({texts[i] for i in np.flatnonzero(missed)}), clean, int((y == 0).sum()), common, coded, landmarks)
        if found is None:
            break
        values, trials = vocabulary.values(WordMachines.of(found[0], found[1][:, None]))[rows], []
        for border in found[2]:
            wider = np.column_stack([x, text_features(values, sizes, np.array([border]))])
            fitted = fit_logistic(wider, y, ridge=1e-5)
            score = logistic(wider, fitted)
            trials.append((-np.log(np.where(y > 0, score, 1 - score)).sum(), border, wider, fitted, (y > 0) & (score < 0.5)))
        _, border, wider, fitted, still = min(trials, key=lambda t: t[0])
        if missed.sum() - still.sum() < max(1, y.sum() / 100):
            break
        marks, weights, borders = marks + found[0], [*weights, found[1]], [*borders, border]
        x, calibration, missed = wider, fitted, still
    table, at = np.zeros((len(marks), len(borders))), 1
    for k, own in enumerate(weights[1:]):
        table[at:at + len(own), k] = own
        at += len(own)
    return ToxicityModel(WordMachines.of(marks, table), np.array(borders), calibration)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 6000, most_chars: int = 8000) -> ToxicityModel:
    """Fit on up to ``most_docs`` labelled texts that are not held out, cut to ``most_chars`` for fitting."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", most_docs, most_chars))


def _scores(texts: pd.Series, scorer: WordScorer, model: ToxicityModel) -> np.ndarray:
    split = [words_of(t) for t in texts]
    return np.concatenate([logistic(text_features(*scorer.of_texts(split[i:i + 256]), model.borders), model.calibration)
                           for i in range(0, len(split), 256)] or [np.zeros(0)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; a higher score means more toxic.

    Only the text is looked at. A NULL or empty text gets the score of a text
    without any toxic word.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = WordScorer(model.machines)
        for batch in batches:
            yield batch[["doc_id", "held_out"]].assign(score=_scores(batch["text"], scorer, model))

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = WordScorer(model.machines)
        for texts in batches:
            yield pd.Series(_scores(texts, scorer, model))

    return docs.where(score(F.coalesce("text", F.lit(""))) < threshold)
