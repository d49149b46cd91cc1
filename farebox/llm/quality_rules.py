"""Quality rules for documents, with a verdict on each host.

Rules on single texts miss junk that reads well, and a host that mostly serves junk is
unlikely to be good elsewhere.  So the share of failing documents is taken for each host,
drawn towards the share usual among hosts (a beta prior fitted to all hosts, so that a host
with few documents is not judged by chance), and a host far above it loses all its documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import WORD_SPACES, documents, stored, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SYMBOLS = "#*$%&|<>"

#: Share of failing documents, after shrinking, above which a host is rejected.
MAX_HOST_FAILURES = 0.8

PROFILE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(found: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Words that lie in a window of ``size`` words which occurs at least twice in ``found``."""
    if len(found) <= size:
        return 0
    place = {w: i for i, w in enumerate(dict.fromkeys(found))}
    ids = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
    codes, n = ids[: len(ids) - size + 1], len(place)
    for i in range(1, size):
        if int(codes.max() + 1) * n >= 2**62:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * n + ids[i : len(ids) - size + 1 + i]
    order = np.sort(codes)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(found) + 1, np.int64)
    starts = np.flatnonzero(np.isin(codes, again))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def profile(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of one text; zeros for a null text."""
    text = text or ""
    found = words(text)
    lines = [x for x in text.split("\n") if x.strip(WORD_SPACES)]
    return (
        len(found),
        len(text) - sum(map(text.count, WORD_SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
    )


def profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(doc_id, host, the columns of PROFILE, base_failed) for each row of ``docs``."""

    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profile(t) for t in texts], columns=[c.split()[0] for c in PROFILE.split(", ")], dtype="int64")

    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.pandas_udf(measure, PROFILE)(F.col(text_col)).alias("p")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select("doc_id", "host", "p.*").withColumn("base_failed", failed)


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, host_docs, host_failures, host_rate): each host's share of failing documents, shrunk by the beta prior.

    The prior has the mean and the variance of the hosts' own shares, less the variance that
    chance alone gives them.  If hosts differ no more than by chance, the prior outweighs all
    of them and every host gets the overall share.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failures")
    )
    share = F.col("host_failures") / F.col("host_docs")
    n, mean, square, chance = hosts.agg(
        F.count("*"), F.avg(share), F.avg(share * share), F.avg(1 / F.col("host_docs"))
    ).first()
    if not n:
        return hosts.withColumn("host_rate", F.lit(0.0))
    spread = mean * (1 - mean)
    between = (square - mean * mean - spread * chance) / max(1 - chance, 1e-9)
    weight = spread / between - 1 if between > 0 else float("inf")
    if weight > 1e12:
        return hosts.withColumn("host_rate", F.lit(float(mean)))
    weight = max(weight, 1e-6)
    return hosts.withColumn("host_rate", (F.col("host_failures") + mean * weight) / (F.col("host_docs") + weight))


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_FAILURES
) -> DataFrame:
    """One row for each row of ``docs``: doc_id, host, the text's figures, base_failed, host_rate, kept.

    A document is kept if its own text passes and its host's rate is at most ``max_rate``.
    A null text has no words and fails; a document without a host is judged by its text
    alone.  Repeated rows count and are judged each.  Other columns are ignored.
    """
    judged = stored(profiles(docs, id_col, text_col, host_col), "profiles")
    rates = host_rates(judged).select("host", "host_rate")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)
    return judged.join(rates, "host", "left").withColumn("kept", kept)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    return judge(documents(spark, tables_dir)).drop("host")
