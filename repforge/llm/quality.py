"""Text quality by compression: good text shrinks more with a dictionary of good text.

Two zstandard dictionaries hold labelled good and bad text.  A text is
compressed with each, and the difference between the two sizes, divided by the
text's length, becomes a probability through a logistic curve fitted on
labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The model is fitted on about so many labelled documents of each class, and on so many characters in a row of each.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 3000
#: Most bytes in each dictionary.  If one holds several times as much as the other, bad text is recognised less often.
DICTIONARY_BYTES = 1 << 19
LEVEL = 6
#: Long texts are compressed in blocks, so that the dictionary counts alike in all of their parts.
BLOCK_BYTES = 4096


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 1.0

    def margin(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text; 0 for no text."""
        data = (text or "").encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(_compressor(d).compress(b)) for b in blocks) for d in (self.good, self.bad))
        return (bad - good) / max(len(data), 1)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * margins, -500, 500)))

    def score(self, text: Column) -> Column:
        """Probability that a text is good, from 0 to 1; null and empty texts get that of a zero margin."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.probability(np.array([self.margin(t) for t in texts], float)))

        return of(text)


def _fit_curve(margins: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature, by Newton steps with a little shrinkage."""
    scale = margins.std() or 1.0
    x = np.column_stack([np.ones(len(margins)), margins / scale])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (good - p)) - 1e-3 * w
        w += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(w[0]), float(w[1] / scale)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on documents labelled 1 (good) or 0 (bad); other labels and null texts are ignored.

    About ``SAMPLE_ROWS`` labels of each class are taken by the hash of their
    id, so the same tables always give the same model.  A text of more than
    ``SAMPLE_CHARS`` characters is represented by as many in a row, from a place
    that its hash gives.  Half of the texts are for the dictionaries, which hold
    ``DICTIONARY_BYTES`` of each class at most; the other half fix the curve,
    weighted to the share of each class among all labels.  Without texts of
    both classes the curve stays flat at the share of good labels (one half if
    there are none).
    """
    labels = labels.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{label_col}`").cast("int").alias("_good")).where(
        "_id is not null and _good in (0, 1)")
    totals = dict(labels.groupBy("_good").count().collect())
    taken = F.when(F.col("_good") == 1, SAMPLE_ROWS / totals.get(1, 1)).otherwise(SAMPLE_ROWS / totals.get(0, 1))
    sample = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < taken * (1 << 20))
    text = F.col(f"`{text_col}`")
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = docs.join(F.broadcast(sample), docs[id_col] == sample["_id"]).where(text.isNotNull()).select(
        F.xxhash64(text), F.substring(text, start, F.lit(SAMPLE_CHARS)), "_good").collect()
    texts = {label: list(dict.fromkeys(text for _, text, good in sorted(map(tuple, rows)) if good == label)) for label in (0, 1)}
    bad, good = ("\n".join(texts[label][::2]).encode("utf-8", "replace")[-DICTIONARY_BYTES:] for label in (0, 1))
    model = QualityModel(good or b"\n" * 8, bad or b"\n" * 8)
    held = [(model.margin(t), label, totals[label] / len(texts[label][1::2])) for label in (0, 1) for t in texts[label][1::2]]
    if len({label for _, label, _ in held}) < 2:
        share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
        return QualityModel(model.good, model.bad, float(np.log(share / (1 - share))), 0.0)
    margins, labels, weights = (np.array(x, float) for x in zip(*held))
    return QualityModel(model.good, model.bad, *_fit_curve(margins, labels, weights / weights.mean()))
