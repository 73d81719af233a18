"""Text quality by compression: which of two dictionaries makes a text smaller.

One zstandard dictionary is built from good and one from bad labelled texts. A
text is compressed in short blocks with each; the difference of the two sizes,
divided by the length of the text, becomes a probability by a logistic fit on
labelled texts that are in neither dictionary. Text that repeats itself gains
little from either dictionary and so scores low as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import fit_logistic, held_out, labelled_sample, logistic

BLOCK = 512
LEVEL = 9


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibration."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False)


def size_difference(texts: list[str], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / bytes of text, for each whole text."""
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        data = text.encode()
        blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
        a, b = (sum(len(c.compress(block)) for block in blocks) for c in (good, bad))
        out[i] = (b - a) / max(len(data), 1)
    return out


def train_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 4000, most_chars: int = 8000,
                  dictionary_bytes: int = 100_000) -> QualityModel:
    """Fit on up to ``most_docs`` labelled texts that are not held out, cut to ``most_chars`` for fitting.

    Half of them fill the dictionaries, a short part of each text, as many
    bytes good as bad; the others set the calibration.
    """
    sample = labelled_sample(docs, labels, "quality", most_docs, most_chars)
    parts = []
    for label in (1, 0):
        own = [t.encode()[100:500] or t.encode() for t, y in sample[::2] if y == label and t]
        parts.append(b"\n".join(own)[:dictionary_bytes])
    size = max(min(map(len, parts)), 256)
    good, bad = (p[:size] or b" " * 8 for p in parts)
    rest = sample[1::2] or [("", 1)]
    x = size_difference([t for t, _ in rest], _compressor(good), _compressor(bad))
    return QualityModel(good, bad, tuple(fit_logistic(_features(x), np.array([y for _, y in rest], float), ridge=1e-5)))


def _features(difference: np.ndarray) -> np.ndarray:
    return np.clip(difference[:, None] * 40, -8, 8)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; a higher score means better text.

    A NULL or empty text gets the score of no difference. Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            x = size_difference(batch["text"].tolist(), good, bad)
            yield batch[["doc_id", "held_out"]].assign(score=logistic(_features(x), np.array(model.weights)))

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
