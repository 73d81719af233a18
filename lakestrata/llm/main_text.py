"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its leaf blocks. A bidirectional LSTM reads, for
each block, a vector of its tag path (element names and class words) and one of
its hashed words, and labels the block as article or not, knowing the whole
page. It learns from a sample of the pages themselves, whose semantic elements
give the labels, and from the same texts set in other layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import bounded_sample

_PATH, _WORDS, _HIDDEN = 96, 24, 16
_INPUT = _PATH + _WORDS + 2
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^<>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub"
                    " sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea select iframe svg".split())
_ASIDE = frozenset("nav header footer aside form ad ads advert advertisement banner promo comment comments sidebar cookie"
                   " notice menu title related share newsletter button".split())

Block = tuple[tuple[str, ...], str, float]  # path, text, share of characters in links


def blocks_of(page: str) -> list[Block]:
    """Leaf blocks of a page in order, with references decoded and white space made single."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = tuple(n for _, names in stack for n in names)
                out.append((path, text, min(linked / len(text), 1.0)))
            parts.clear()
        linked = 0

    while m := _TAG.search(page, at):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if any(name == "a" for name, _ in stack[-3:]):
                linked += m.start() - at
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        if m[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if name in _RAW:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif name not in _VOID and not m[3].endswith("/"):
            if name in ("p", "li", "tr", "td", "dt", "dd", "option") or (name not in _INLINE and stack and stack[-1][0] == "p"):
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] == name):
                    stack.pop()  # an open paragraph or item of the same kind ends here
            words = [w.lower() for g in _NAMES.findall(m[3]) for w in re.findall(r"[A-Za-z]+", "".join(g))] if m[3] else []
            stack.append((name, (name, *("." + w for w in words))))
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return out


@lru_cache(maxsize=100_000)
def _place(kind: str, word: str, size: int) -> int:
    return zlib.crc32(f"{kind}:{word}".encode()) % size


def _vectors(blocks: list[Block]) -> np.ndarray:
    x = np.zeros((len(blocks), _INPUT), np.float32)
    for row, (path, text, linked) in zip(x, blocks, strict=True):
        for name in path:
            row[_place("path", name, _PATH)] = 1
        places = [_place("word", word, _WORDS) for word in text.lower().split(" ")]
        row[_PATH:-2] = np.bincount(places, minlength=_WORDS) / len(places)
        row[-2], row[-1] = np.log1p(len(text)) / 8, linked
    return x


@dataclass
class Labeller:
    """Weights of the two LSTM directions and of the output."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(seed: int = 7) -> "Labeller":
        random = np.random.default_rng(seed)
        weights = {"out": random.normal(0, 0.1, 2 * _HIDDEN), "out_b": np.zeros(1)}
        for d in ("f", "b"):
            weights["x" + d] = random.normal(0, 0.15, (_INPUT, 4 * _HIDDEN))
            weights["h" + d] = random.normal(0, 0.15, (_HIDDEN, 4 * _HIDDEN))
            weights["b" + d] = np.r_[np.zeros(_HIDDEN), np.ones(_HIDDEN), np.zeros(2 * _HIDDEN)]
        return Labeller({k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for (time, page, input), and what the backward pass needs."""
        w, n = self.weights, _HIDDEN
        inputs = x @ w["x" + d] + w["b" + d]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            z = inputs[t] + h @ w["h" + d]
            gate, new = 1 / (1 + np.exp(-z[:, :3 * n])), np.tanh(z[:, 3 * n:])
            i, f, o = gate[:, :n], gate[:, n:2 * n], gate[:, 2 * n:]
            before, last = c, h
            c = (f * c + i * new) * mask[t, :, None]
            tanh = np.tanh(c)
            h = o * tanh
            states[t] = h
            kept.append((t, i, f, o, new, before, last, tanh))
        return states, kept

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log odds that each block belongs to the article."""
        states = np.concatenate([self._read(x, mask, "f")[0], self._read(x, mask, "b")[0]], axis=2)
        return states @ self.weights["out"] + self.weights["out_b"]

    def gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over all blocks."""
        w, n, grad = self.weights, _HIDDEN, {}
        read = {d: self._read(x, mask, d) for d in "fb"}
        states = np.concatenate([read["f"][0], read["b"][0]], axis=2)
        error = (1 / (1 + np.exp(-(states @ w["out"] + w["out_b"]))) - y) * mask / mask.sum()
        grad["out"], grad["out_b"] = np.einsum("tp,tph->h", error, states), error.sum(keepdims=True)[0]
        for k, d in enumerate("fb"):
            outer = error[:, :, None] * w["out"][k * n:(k + 1) * n]
            dz_all = np.zeros((*x.shape[:2], 4 * n), np.float32)
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            grad["h" + d] = np.zeros_like(w["h" + d])
            for t, i, f, o, new, before, last, tanh in reversed(read[d][1]):
                dh = dh + outer[t]
                dc = (dc + dh * o * (1 - tanh * tanh)) * mask[t, :, None]
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o),
                                     dc * i * (1 - new * new)], axis=1)
                dz_all[t] = dz
                grad["h" + d] += last.T @ dz
                dh, dc = dz @ w["h" + d].T, dc * f
            grad["x" + d] = np.einsum("tpi,tpz->iz", x, dz_all, optimize=True)
            grad["b" + d] = dz_all.sum(axis=(0, 1))
        return grad


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), _INPUT), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, p in enumerate(pages):
        x[:len(p), k], mask[:len(p), k] = p, 1
    return x, mask


def semantic_labels(blocks: list[Block]) -> list[int] | None:
    """1 for blocks inside an article or main element but in no side element; None if the page has neither."""
    inside = [bool({"article", "main"} & set(path)) for path, _, _ in blocks]
    if not any(inside):
        return None
    return [int(a and not _ASIDE & {n.lstrip(".") for n in path}) for a, (path, _, _) in zip(inside, blocks, strict=True)]


def relaid(texts: list[str], other: list[str], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A made-up layout around real texts: article blocks from ``texts``, side blocks from ``other``."""
    pick = lambda *options: options[random.integers(len(options))]
    some = lambda most: [other[random.integers(len(other))] for _ in range(random.integers(0, most + 1))]
    outer = ("html", "body", *pick((), ("div",), ("div", ".page"), ("div", ".wrapper"), ("div", ".container")))
    body = (*outer, *pick(("article",), ("main",), ("main", "article"), ("div", ".content"), ("div", ".post", ".content"),
                          ("div", ".entry"), ("div", ".article", ".body"), ("section", ".story"), ("article", "div"), ("div",)))
    out: list[tuple[tuple[str, ...], str, float, int]] = []

    def side(*options: tuple[str, ...], most: int = 3, linked: float = 0.0, leaf: tuple[str, ...] = (), at: tuple = outer) -> None:
        path = (*at, *pick(*options), *leaf)
        out.extend((path, " ".join(t.split()[:random.integers(1, 40)]) or "x", linked, 0) for t in some(most))

    if random.random() < 0.7:
        out.append((("html", "head", "title"), texts[0][:60] or "x", 0.0, 0))
    side(("header",), ("div", ".header"), ("div", ".masthead"), ("header", "div", ".logo"))
    out += [((*outer, *pick(("nav",), ("div", ".menu"), ("nav", ".menu")), "ul", "li", "a"), t.split()[0] if t else "x", 1.0, 0)
            for t in some(8)]
    side(("div", ".cookie"), ("div", ".notice"), ("div", ".cookie", ".banner"), ("div", ".alert"), leaf=pick((), ("p",)))
    side(("div", ".ad"), ("div", ".ads"), ("div", ".advert"), ("aside", ".promo"), ("div", ".sponsored"), leaf=pick((), ("p",)))
    out.append(((*body, pick("h1", "h1", "h2")), texts[0] or "x", 0.0, 1))
    for t in texts[1:]:
        out.append(((*body, *pick(("p",), ("p",), ("p",), ("p", "b"), ("ul", "li"), ("blockquote", "p"), ("h2",), ("pre",))), t or "x",
                    float(random.random() < 0.1) * 0.3, 1))
        if random.random() < 0.05:
            side(("div", ".ad"), ("aside",), ("div", ".newsletter"), ("form", ".signup"), most=1, at=body)
    side(("div", ".comments", "div", ".comment"), ("section", ".comments", "article", ".comment"), ("ol", ".comment", ".list", "li"),
         most=6, leaf=("p",), at=pick(outer, body))
    side(("aside",), ("div", ".sidebar"), ("aside", ".sidebar"), ("div", ".related"), ("div", ".widget"), most=5,
         linked=float(random.integers(2)), leaf=pick((), ("p",), ("ul", "li", "a")))
    side(("form",), ("form", "label"), ("div", ".subscribe", "form"), ("div", ".share"))
    side(("footer",), ("div", ".footer"), ("footer", "p"), ("div", ".copyright"), most=3)
    return [o[:3] for o in out], [o[3] for o in out]


def train_labeller(pages: DataFrame, most_pages: int = 300, most_chars: int = 20_000, most_blocks: int = 60,
                   steps: int = 350) -> Labeller:
    """Fit on up to ``most_pages`` different pages, the same ones on every run.

    For fitting only, a page is cut to ``most_chars`` and ``most_blocks``.
    """
    rows = bounded_sample(pages.select(F.substring("html", 1, most_chars).alias("html")).where("html is not null"),
                          "html", most_pages, unique=True).collect()
    random, sample, texts, other = np.random.default_rng(11), [], [], []
    for row in rows:
        blocks = blocks_of(row.html)
        labels = semantic_labels(blocks)
        if labels:
            sample.append((blocks, labels))
            texts.append([t for (_, t, _), y in zip(blocks, labels, strict=True) if y] or ["x"])
            other += [t for (_, t, _), y in zip(blocks, labels, strict=True) if not y]
    texts, other = texts or [["A title", "A few words of text."]], other or ["Home"]
    other += [t for own in texts for t in own[:3]]
    for k in range(3 * most_pages):
        sample.append(relaid(texts[k % len(texts)][:most_blocks // 2], other, random))
    data = [(_vectors(b[:most_blocks]), np.array(y[:most_blocks], np.float32)) for b, y in sample if b]
    model = Labeller.new()
    speed = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = [data[i] for i in random.integers(0, len(data), 48)]
        x, mask = _batch([c[0] for c in chosen])
        y = np.zeros_like(mask)
        for k, (_, own) in enumerate(chosen):
            y[:len(own), k] = own
        for name, g in model.gradient(x, mask, y).items():  # Adam
            first, second = speed[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            model.weights[name] -= (0.02 * (1 - step / steps) + 1e-4) * (first / (1 - 0.9**step)) / (
                np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The article's text of each page: its blocks in order, joined by one space."""
    blocks = [blocks_of(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    start = 0
    while start < len(order):  # pages of similar length are read together
        end = start + 1
        while end < len(order) and (end - start) * len(blocks[order[end]]) < 20_000 and end - start < 512:
            end += 1
        own = order[start:end]
        score = model.score(*_batch([_vectors(blocks[i]) for i in own]))
        for k, i in enumerate(own):
            out[i] = " ".join(text for (_, text, _), s in zip(blocks[i], score[:, k], strict=False) if s > 0)
        start = end
    return out


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A NULL or empty page, or one without an article, has an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                own = batch.iloc[start:start + 1000]
                yield own[["page_id", "url"]].assign(text=main_texts(own["html"].tolist(), model))

    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInPandas(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
