"""Find personal data: patterns first, then a skip-chain conditional random field.

Patterns give the certain spans (e-mail and IP addresses, card and phone
numbers). The field takes these as given and looks at every other word that
holds a digit, an ``@`` or an ``(at)``: numbers that a pattern passes over, as
they touch another number, and plainer spellings of what stands elsewhere in the
text. Neighbouring words share a potential, and all places of a word, or of a
number with the same last digits, share one through a common node, so evidence
at one place reaches every other in two steps, however long the document is.
Beliefs spread by loopy message passing over all documents of a batch at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import bounded_sample

KINDS = ("email", "ip", "card", "phone")
#: The same matches as the plain patterns; a run of characters is never scanned twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]|[(\[]at[)\]]")
#: A whole word that holds a cue; each character is looked at once.
_WORD = re.compile(r"(?<!\S)[^\s0-9@(\[]*+(?:[(\[](?!at[)\]])[^\s0-9@(\[]*+)*+[0-9@(\[]\S*")
_AT = re.compile(r"[(\[]at[)\]]")
_EDGE = ".,;:!?*#$%&|\"'<>{}"
_DIGITS, _LETTERS = re.compile(r"[0-9]+"), re.compile(r"[^\W\d_]+")
_HASHES = 4096
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2])) + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Certain spans, by kind and then start; code points, the end exclusive."""
    if not _CUE.search(text):
        return []
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", m.start(), m.end()) for m in _EMAIL.finditer(text) if m[1]]
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return spans


@dataclass(frozen=True)
class FieldModel:
    """Weights of word features by label, and of equal labels on chain and skip edges."""

    weights: np.ndarray
    chain: float
    skip: float


def _feature(*parts: object) -> int:
    return zlib.crc32("|".join(map(str, parts)).encode()) % _HASHES


def _describe(text: str, start: int, end: int) -> tuple[list[int], str]:
    """Hashed features of a word (the last two tell what stands around it), and the key that similar words share."""
    word = text[start:end].strip(_EDGE)
    shape = _LETTERS.sub("a", _DIGITS.sub("9", word))
    digits = "".join(_DIGITS.findall(word))
    count = min(len(digits), 20)
    before, after = text[max(0, start - 12):start].split(), text[end:end + 12].split()
    features = [_feature("shape", shape), _feature("digits", count), _feature("at", "@" in word),
                _feature("dots", min(word.count("."), 5), shape[:1]), _feature("plain", word.isdigit(), count),
                _feature("sum", 16 <= count <= 19 and luhn(digits), count),
                _feature("before", _DIGITS.sub("9", before[-1]) if before else ""),
                _feature("after", _DIGITS.sub("9", after[0]) if after else "")]
    if len(digits) >= 7 and not _LETTERS.search(word):
        return features, digits[-7:]
    key = "".join(c for c in _AT.sub("", word.lower()) if c.isalnum())
    return features, key if len(key) >= 6 and not key.isdigit() else ""


class _Graph:
    """Words of many documents, a common node for each word that a document repeats, and their edges."""

    def __init__(self, texts: list[str]):
        self.features: list[list[int]] = []
        self.words: list[tuple[int, int, int]] = []
        chain, places = [], {}
        for d, text in enumerate(texts):
            last_end, last_digits = -10, 0
            for m in _WORD.finditer(text) if _CUE.search(text) else ():
                at = len(self.words)
                features, key = _describe(text, m.start(), m.end())
                digits = sum(map(len, _DIGITS.findall(m.group())))
                if m.start() - last_end <= 1 and digits + last_digits <= 19:  # more can't be one number
                    chain.append((at - 1, at))
                if key:
                    places.setdefault((d, key), []).append(at)
                last_end, last_digits = m.end(), digits
                self.features.append(features)
                self.words.append((d, m.start(), m.end()))
        repeated = [own for own in places.values() if len(own) > 1]
        self.nodes = len(self.words) + len(repeated)
        self.chain = np.array(chain, int).reshape(-1, 2)
        self.skip = np.array([(at, len(self.words) + k) for k, own in enumerate(repeated) for at in own], int).reshape(-1, 2)


def _labels(graph: _Graph, spans: list[list[Span]]) -> np.ndarray:
    """0 for a word outside all spans, else 1 + the index of the kind."""
    out = np.zeros(len(graph.words), int)
    for i, (d, start, end) in enumerate(graph.words):
        for kind, a, b in spans[d]:
            if a < end and start < b:
                out[i] = 1 + KINDS.index(kind)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def disguised(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its certain spans in spellings that no pattern knows, and where they stand then.

    Phone numbers lose the plus sign and all separators, addresses get an ``(at)`` or ``[.]``.
    """
    parts, moved, at, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        own = text[start:end]
        own = {"phone": "".join(_DIGITS.findall(own)), "email": own.replace("@", "(at)"), "ip": own.replace(".", "[.]")}.get(kind, own)
        parts += [text[at:start], own]
        length += start - at
        moved.append((kind, length, length + len(own)))
        length, at = length + len(own), end
    return "".join(parts) + text[at:], moved


def train_field(docs: DataFrame, most_docs: int = 2000, most_chars: int = 4000, steps: int = 500) -> FieldModel:
    """Fit on up to ``most_docs`` different texts that hold a digit or an ``@``, cut to ``most_chars`` for fitting.

    The patterns label the words. Each text also counts a second time, with
    its personal data :func:`disguised`; of a disguised word only the words
    around it teach, as nothing else says how such spellings look. Word weights
    come from softmax regression; an edge weight is the surplus of equal labels
    on edges that touch personal data, as a log ratio, where a text and its
    second copy count as one.
    """
    texts = docs.select(F.substring("text", 1, most_chars).alias("text")).where(F.col("text").rlike("[0-9@]"))
    texts = [r.text for r in bounded_sample(texts, "text", most_docs, unique=True).collect()]
    weights = np.zeros((_HASHES + 1, len(KINDS) + 1))  # the last row stands for features that don't count
    both, spans, second = [], [], []
    for text in texts:
        own = pattern_spans(text)
        other, moved = disguised(text, own)
        both.append(f"{text}\n{other}")
        second.append(len(text))
        spans.append(own + [(k, a + len(text) + 1, b + len(text) + 1) for k, a, b in moved])
    graph = _Graph(both)
    if not graph.words:
        return FieldModel(weights, 0.0, 0.0)
    labels, features = _labels(graph, spans), np.array(graph.features)
    hidden = np.array([start > second[d] for d, start, _ in graph.words]) & (labels > 0)
    features[hidden, :-2] = _HASHES
    goal = np.eye(len(KINDS) + 1)[labels]
    places = features.ravel()
    count = np.bincount(places, minlength=_HASHES + 1)[:, None]
    for _ in range(steps):
        error = goal - _softmax(weights[features].sum(axis=1))
        step = -weights  # a normal prior: a feature seen once says little
        for k, own in enumerate(error.T):
            step[:, k] += np.bincount(places, np.repeat(own, features.shape[1]), _HASHES + 1)
        step[_HASHES] = 0
        weights += step / (count + 2)

    def tie(one: np.ndarray, other: np.ndarray) -> float:
        same = (one == other)[(one > 0) | (other > 0)]
        return float(np.clip(np.log((same.sum() + 1) / ((~same).sum() + 1)), 0, 7))

    word, group = graph.skip.T
    votes = np.zeros((graph.nodes, len(KINDS) + 1), int)
    np.add.at(votes, (group, labels[word]), 1)
    return FieldModel(weights, tie(labels[graph.chain[:, 0]], labels[graph.chain[:, 1]]),
                      tie(votes.argmax(axis=1)[group], labels[word]))


def pass_messages(own: np.ndarray, edges: np.ndarray, ties: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probability of each label for each node.

    ``own`` holds a log potential by node and label; ``ties`` the log weight, by edge and label, of both ends having it.

    Exact on graphs without loops once ``rounds`` exceeds their diameter by some; else an approximation.
    """
    source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
    tie = np.exp(np.r_[ties, ties])
    back = (np.arange(len(source)) + len(edges)) % max(len(source), 1)
    messages, total = np.zeros((len(source), own.shape[1])), own
    for _ in range(rounds if len(edges) else 0):
        p = _softmax(total[source] - messages[back])
        new = np.log(p * (tie - 1) + 1)  # different labels weigh 1
        messages = 0.3 * messages + 0.7 * (new - new.mean(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
    return _softmax(total)


def _beliefs(graph: _Graph, model: FieldModel, certain: list[list[Span]]) -> np.ndarray:
    """Probability of each label for each word, where the certain spans are given."""
    own = np.zeros((graph.nodes, len(KINDS) + 1))
    own[:len(graph.words)] = model.weights[np.array(graph.features)].sum(axis=1)
    known = _labels(graph, certain)
    given = np.flatnonzero(known)
    own[given] = 0
    own[given, known[given]] = 12
    ties = np.full((len(graph.chain) + len(graph.skip), own.shape[1]), model.skip)
    ties[:len(graph.chain)] = model.chain
    ties[:len(graph.chain), 0] = 0  # parts of one number attract; a plain word says nothing about its neighbour
    return pass_messages(own, np.concatenate([graph.chain, graph.skip]), ties)[:len(graph.words)]


def find_spans(texts: list[str], model: FieldModel, least: float = 0.8) -> list[tuple[list[Span], list[Span]]]:
    """For each text the certain spans, and all spans: words that the field labels with ``least`` belief join.

    Words of one number become one span, as long as it has no more digits than its kind allows.
    """
    certain = [pattern_spans(t) for t in texts]
    graph = _Graph(texts)
    added: list[list[Span]] = [[] for _ in texts]
    if graph.words:
        belief = _beliefs(graph, model, certain)
        best = belief.argmax(axis=1)
        for i in np.flatnonzero((best > 0) & (belief.max(axis=1) >= least)):
            d, start, end = graph.words[i]
            if any(a < end and start < b for _, a, b in certain[d]):
                continue
            word, kind = texts[d][start:end], KINDS[best[i] - 1]
            start, end = start + len(word) - len(word.lstrip(_EDGE)), end - len(word) + len(word.rstrip(_EDGE))
            most = {"phone": 15, "card": 19}.get(kind, 0)
            if added[d] and added[d][-1][0] == kind and start - added[d][-1][2] <= 1 and sum(
                    c.isdigit() for c in texts[d][added[d][-1][1]:end]) <= most:
                start = added[d].pop()[1]
            added[d].append((kind, start, end))
    order = lambda s: (KINDS.index(s[0]), s[1])
    return [(c, sorted(c + a, key=order)) for c, a in zip(certain, added, strict=True)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """Counts and places of personal data in every text of ``docs``.

    Returns ``doc_id``, the number of certain spans by kind (``n_email, n_ip,
    n_card, n_phone``), ``base`` (the certain spans as ``kind:start:end``,
    joined by commas) and ``spans`` (with those that the field adds). A NULL
    or empty text has none; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = find_spans(batch["text"].tolist(), model)
            kinds = [[k for k, _, _ in c] for c, _ in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{f"n_{k}": [own.count(k) for own in kinds] for k in KINDS},
                                "base": [_written(c) for c, _ in found], "spans": [_written(a) for _, a in found]})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"))


def mask_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<EMAIL>``.

    ``n_chars`` is set anew if ``docs`` has that column; a NULL text stays NULL.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        whole = texts.fillna("").tolist()
        out = []
        for text, (_, spans) in zip(whole, find_spans(whole, model), strict=True):
            at, parts = 0, []
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"<{kind.upper()}>"]
                at = max(at, end)
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object).where(texts.notna().to_numpy(), None)

    masked = docs.withColumn("text", mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
