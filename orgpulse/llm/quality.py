"""Text quality: logistic regression on hashed word n-grams.

A document is the set of its words and word pairs with their counts, hashed
into a fixed number of features and scaled to length one.  Words are runs of
letters and digits or runs of symbols; a word that directly repeats itself
counts as one common pair, whatever the word.  The weights are trained with
follow-the-regularised-leader updates, which keep most of them at zero, and a
document's score is the logistic function of a sparse dot product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse.llm.words import LETTERS_AND_SYMBOLS, hash_pairs, hash_words, text_blocks

_REPEATED_WORD = np.uint64(1)


@dataclass(frozen=True)
class Training:
    """Parameters of the training run.

    ``max_rows`` bounds the labelled documents it learns from: those whose key
    hashes lowest, so the choice repeats and doesn't depend on partitions.
    """

    features: int = 1 << 18
    max_rows: int = 20_000
    passes: int = 3
    learning_rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.1
    l2: float = 1.0


def document_features(column: pa.Array, features: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature numbers, values) of every text; both empty for a text without words."""
    for first, end, data, offsets in text_blocks(column):
        words, start = hash_words(data, offsets, LETTERS_AND_SYMBOLS)
        pairs = hash_pairs(words)
        pairs[words[1:] == words[:-1]] = _REPEATED_WORD
        words, pairs = (x % np.uint64(features) for x in (words, pairs))
        for a, b in zip(start[:-1], start[1:]):
            grams = np.concatenate([words[a:b], pairs[a:max(a, b - 1)]])
            number, count = np.unique(grams, return_counts=True)
            yield number.astype(np.int64), count / max(1.0, np.sqrt(np.square(count, dtype=float).sum()))


class FollowTheLeader:
    """Per-coordinate follow-the-regularised-leader state of a logistic regression."""

    def __init__(self, p: Training):
        self.p = p
        self.gradients = np.zeros(p.features)
        self.squares = np.zeros(p.features)

    def weights(self, at=slice(None)) -> np.ndarray:
        p, z = self.p, self.gradients[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - p.l1, 0.0)
        return -pull / ((p.smoothing + np.sqrt(self.squares[at])) / p.learning_rate + p.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        w = self.weights(at)
        step = (logistic(w @ values) - label) * importance * values
        squares = self.squares[at] + step * step
        self.gradients[at] += step - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.p.learning_rate * w
        self.squares[at] = squares


def logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def train(documents: DataFrame, labels: DataFrame, text: str, label: str, key: str,
          params: Training = Training()) -> np.ndarray:
    """Weights learnt from documents with a 0/1 label; those with another or no label are left out.

    Both labels weigh the same in total, however rare one is.  The labelled
    documents to learn from are chosen before any text is read, so texts stay
    where they are until their features are computed; one task then learns from
    at most ``params.max_rows`` sparse rows.  Of documents that repeat a key one
    counts.  Without labelled documents all weights are 0.
    """
    order = F.xxhash64(F.col(key))
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("key"), order.alias("order"), F.col(label).cast("int").alias("label"))
              .orderBy("order", "key", "label").limit(params.max_rows))
    sample = (documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "key").groupBy("order", "label").agg(F.min("text").alias("text")))

    def featurize(batches):
        for b in batches:
            rows = list(document_features(b["text"], params.features))
            yield pa.RecordBatch.from_arrays(
                [b["order"], b["label"], pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["order", "label", "at", "value"])

    def learn(batches):
        rows = [r for b in batches for r in zip(
            b["order"].to_pylist(), b["label"].to_pylist(),
            (x.values.to_numpy() for x in b["at"]), (x.values.to_numpy() for x in b["value"]))]
        rows.sort(key=lambda r: r[:2])
        share = np.bincount([r[1] for r in rows], minlength=2) / max(1, len(rows))
        model = FollowTheLeader(params)
        for _ in range(params.passes):
            for _, y, at, value in rows:
                model.learn(at, value, y, 0.5 / share[y])
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["at", "weight"])

    rows = (sample.mapInArrow(featurize, "order long, label int, at array<int>, value array<float>")
            .repartition(1).mapInArrow(learn, "at long, weight double").toArrow())
    weights = np.zeros(params.features)
    weights[rows["at"].to_numpy()] = rows["weight"].to_numpy()
    return weights


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of whole texts; 0.5 for a text without words, also for NULL."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(logistic(weights[at] @ value))
                         for at, value in document_features(texts, len(weights))], pa.float64())

    return score(text)
