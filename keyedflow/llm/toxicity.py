"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

A text's features are the rates of its hashed character n-grams. The log ratio of
an n-gram's rates in toxic and in other texts scales that feature, and a logistic
regression on the scaled features gives the weights. Rates, unlike plain
presence, mean the same in short and in very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows, stored

NGRAMS = (3, 4, 5)
BUCKET_BITS = 20
_FACTOR = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the text's n-grams of UTF-8 bytes, lower case; with repeats."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    found, rolling = [], np.zeros(len(data), dtype=np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        if len(data) < n:
            break
        rolling = rolling[:len(data) - n + 1] * _FACTOR + data[n - 1:] + np.uint32(1)
        if n in NGRAMS:
            found.append((rolling ^ np.uint32(n)) * _SPREAD >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def _per_ngram(text: str | None) -> float:
    """What one occurrence adds to a rate: occurrences per 1,000 characters, 100 at least."""
    return 1000 / max(100, len(text or ""))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket, 0 for most, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        margin = self.bias + self.weights[ngram_buckets(text)].sum(dtype=np.float64) * _per_ngram(text)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit_weights(columns: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, n: int,
                penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient steps.

    Both classes count alike, whatever their share of the rows.
    """
    size = len(labels)
    row = np.repeat(np.arange(size), [len(c) for c in columns])
    column, value = np.concatenate(columns), np.concatenate(values)
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    rate = 1 / (0.25 * (share * (np.bincount(row, value ** 2, size) + 1)).sum() + penalty)
    w, b = np.zeros(n), 0.0
    ahead_w, ahead_b = w, b
    for k in range(steps):
        margin = np.bincount(row, value * ahead_w[column], size) + ahead_b
        error = share * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels)
        new_w = ahead_w - rate * (np.bincount(column, value * error[row], n) + penalty * ahead_w)
        new_b = ahead_b - rate * error.sum()
        pull = k / (k + 3)
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    return w, b


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000,
          min_texts: int = 8, min_ratio: float = 0.7) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled texts, chosen by hash; rows without a label are ignored.

    N-grams in fewer than ``min_texts`` texts, or with a log ratio nearer to 0
    than ``min_ratio``, get no weight. If one class is missing, every text
    scores 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    # Choosing leaves the sample in one part; it is spread so that many tasks read its texts.
    sample = stored(rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).repartition(16), "toxicity_sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates, texts = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, count = np.unique(ngram_buckets(text), return_counts=True)
                rates[label, found] += count * _per_ngram(text)
                texts[found] += 1
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(rates[0, seen]), pa.array(rates[1, seen]), pa.array(texts[seen])],
            names=["bucket", "other", "toxic", "texts"])

    sums = (map_rows(sample, add_up, "bucket long, other double, toxic double, texts long").groupBy("bucket")
            .agg(F.sum("other"), F.sum("toxic"), F.sum("texts").alias("texts")).where(F.col("texts") >= min_texts)
            .drop("texts").toArrow())
    bucket, other, toxic = (c.to_numpy() for c in sums.columns)
    ratio = np.log((toxic / sizes[1] + 0.01) / (other / sizes[0] + 0.01))
    used = np.abs(ratio) >= min_ratio
    order = np.argsort(bucket[used])
    bucket, ratio = bucket[used][order], ratio[used][order]
    place = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    place[bucket] = np.arange(len(bucket))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [], []
            for text in batch.column(0).to_pylist():
                found = place[ngram_buckets(text)]
                found, count = np.unique(found[found >= 0], return_counts=True)
                columns.append(found)
                values.append(count * _per_ngram(text) * ratio[found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64())), batch.column(1)],
                names=["columns", "values", "label"])

    found = map_rows(sample, features, "columns array<int>, values array<double>, label int").toArrow()
    columns, values = ([v.values.to_numpy() for v in found.column(i)] for i in (0, 1))
    w, bias = fit_weights(columns, values, found.column("label").to_numpy(), len(bucket))
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[bucket] = w * ratio
    return ToxicityModel(weights, float(bias))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.7) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), per row.

    Null and empty texts get the score of a text without any n-gram, equal rows
    equal scores. Texts of any length are scored whole; an empty table gives an
    empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(len(keep))], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*keep, "score", "predicted"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return map_rows(docs.select(*keep, F.col(text_col).alias("_text")), score,
                    ", ".join([*fields, "score double", "predicted int"]))
