"""A quality score for documents, from learned word and character n-gram vectors.

A word's vector is the mean of hashed vectors for the word and for the character n-grams
in it, so unseen words are judged by their parts.  A document is the mean of its words, and a
softmax over two classes reads its quality.  Training is plain stochastic gradient descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import documents, words
from farebox.sources.tables import load

BUCKETS = 1 << 17
GRAMS = (2, 3, 4)
SIZE = 8
EPOCHS = 12
RATE = 0.5
MIN_SCORE = 0.3
#: Folds by checksum of the id; fold 0 is never trained on.
FOLDS = 5
#: Labelled documents to train on: those whose ids have the least hashes.
TRAIN_ROWS = 5000
#: Words whose scores a task remembers.
KNOWN_WORDS = 1_000_000


def features(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams, with its ends marked."""
    text = b"<" + word + b">"
    found = [zlib.crc32(text)]
    found += [zlib.crc32(text[i : i + n]) for n in GRAMS for i in range(len(text) - n + 1)]
    return [x % BUCKETS for x in found]


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights in its mean."""
    counts: dict[bytes, int] = {}
    for word in words(text):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    weights = np.zeros(BUCKETS, np.float32)
    for word, n in counts.items():
        own = features(word)
        np.add.at(weights, own, n / total / len(own))
    there = np.flatnonzero(weights)
    return there.astype(np.int32), weights[there]


def train(texts: list[str | None], labels: list[int]) -> tuple[np.ndarray, float]:
    """(bucket weights, bias): what each bucket adds to the log odds of label 1, once trained."""
    rng = np.random.default_rng(0)
    bags = [bag(t) for t in texts]
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    heads, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(bags)):
            there, weights = bags[k]
            rate = RATE * (1 - done / steps)
            mean = weights @ vectors[there]
            odds = np.exp(mean @ heads + bias - (mean @ heads + bias).max())
            slope = odds / odds.sum()
            slope[labels[k]] -= 1
            back = heads @ slope
            heads -= rate * np.outer(mean, slope)
            bias -= 0.1 * rate * slope
            vectors[there] -= (rate / max(float(weights @ weights), 1e-3)) * np.outer(weights, back)
            done += 1
    apart = heads[:, 1] - heads[:, 0]
    return vectors @ apart, float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAIN_ROWS) -> tuple[np.ndarray, float]:
    """A model of ``labels[label]`` from at most ``rows`` labelled documents outside fold 0.

    Documents with a null label or with contradicting labels are left out.  Without any
    labelled document every score is 0.5.  One task trains, as the rows are bounded; the
    driver gets one number for each bucket.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    ).where("label = most")
    chosen = usable.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.lit(0).alias("all"), "doc_id", "text", "label")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        weights, bias = train(group["text"].tolist(), group["label"].astype(int).tolist())
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    model = sample.groupBy("all").applyInPandas(learn, "weights binary, bias double").first()
    return (np.frombuffer(model["weights"], dtype="<f4"), model["bias"]) if model else (np.zeros(BUCKETS, np.float32), 0.0)


def held_out(id_col: str):
    """Whether a row's id falls in fold 0; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for each row: how likely label 1 is, from its whole text alone.

    Null and empty texts get the score of the bias.  Other columns are ignored.
    """
    weights, bias = model

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, known = weights.tolist(), {}
        for texts in batches:
            odds = []
            for text in texts:
                found = words(text)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in set(found).difference(known):
                    own = features(word)
                    known[word] = sum([table[x] for x in own]) / len(own)
                odds.append(sum(map(known.__getitem__, found)) / max(len(found), 1) + bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))), dtype="float64")

    return docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(rate, "double")(F.col(text_col)).alias("score"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted label of every document, and whether its fold was kept from training."""
    docs = documents(spark, tables_dir)
    scored = score(docs, fit(docs, load(spark, tables_dir, "labels"), "quality"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
