"""Removing passages that an earlier document already has.

A repeat is found where suffixes (the word sequences starting at each word) share their first
words.  Suffixes are dealt out by their prefix and sorted, which puts them in the order of the
leaves of a suffix tree; neighbours that agree in at least ``WINDOW`` words hang below one of
its deep inner nodes, and the node's smallest document keeps the passage.

Most suffixes repeat nothing.  A first pass therefore finds the short word sequences that
several documents share, and only suffixes that hold one at a fixed place take part.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import documents, words

#: Words that two documents must share in a row.
WINDOW = 13
#: Words of the short sequences of the first pass.
GRAM = 5
#: Leading words of a suffix that are written out; a hash of so many bytes stands for the words below them.
PREFIX, HASH_BYTES = 1, 12
#: Suffixes that leave a task at once.
ROWS = 100_000
SUFFIX_COLUMNS = ["suffix", "doc_id", "row", "start", "stop"]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MARK_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def window_marks(found: list[bytes]) -> np.ndarray:
    """For each window of WINDOW words: the smallest hash of the GRAM-word sequences in it.

    Equal windows have equal marks, so a window whose mark no other document has is unique.
    The upper 48 bits keep chance matches rare; without the others, marks are smaller to shuffle.
    """
    if len(found) < WINDOW:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    grams = hashes[: len(found) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = (grams ^ (grams >> np.uint64(31))) * _MIX + hashes[i : len(hashes) - GRAM + 1 + i]
    grams = (grams ^ (grams >> np.uint64(29))) * _MIX
    n = len(found) - WINDOW + 1
    least = grams[:n].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return (least & _MARK_BITS).view(np.int64)


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The marks of each document, once.

    ``known``: another document of the same batch has the mark.  Only the first of these goes
    where the mark's other owners go; the rest, ``spread``, may go anywhere.
    """
    for batch in batches:
        own = [np.unique(window_marks(words(t))) for t in batch["text"]]
        doc_id = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(x) for x in own])
        mark = np.concatenate([np.zeros(0, np.int64), *own])
        order = np.lexsort((doc_id, mark))
        mark, doc_id = mark[order], doc_id[order]
        known, first = _several(mark, doc_id)
        yield pd.DataFrame({"doc_id": doc_id, "mark": mark, "known": known, "spread": known & ~first})


def _several(mark: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows: whether the row's mark has several documents, and whether it is the mark's first row."""
    first = np.ones(len(mark), bool)
    first[1:] = mark[1:] != mark[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return first.copy(), first
    apart = np.minimum.reduceat(doc_id, starts) != np.maximum.reduceat(doc_id, starts)
    return apart[np.cumsum(first) - 1], first


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From marks in order: those that several documents have."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        open_from = int(np.searchsorted(batch["mark"].to_numpy(), batch["mark"].iloc[-1])) if len(batch) else 0
        rest, batch = batch.iloc[open_from:], batch.iloc[:open_from]
        yield _owners(batch)
    if rest is not None:
        yield _owners(rest)


def _owners(rows: pd.DataFrame) -> pd.DataFrame:
    several, _ = _several(rows["mark"].to_numpy(), rows["doc_id"].to_numpy())
    return rows.loc[several | rows["known"].to_numpy(), ["doc_id", "mark"]]


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes, cut to WINDOW words, that may repeat: at the word ``start``, and ``stop`` is 0.

    Those that a smaller document has for certain are settled here and come out without their
    words, from ``start`` to before ``stop``: all of an exact copy, and those that a document of the same batch has.  So a
    passage that very many documents share leaves each task once.
    """
    for batch in batches:
        batch = batch.sort_values("doc_id")
        first: dict[bytes, int] = {}
        rows: list[tuple] = []
        for doc_id, text, marks, copies in zip(batch["doc_id"].tolist(), batch["text"], batch["marks"], batch["copies"], strict=True):
            if marks is None:
                continue
            found, row = words(text), row_number(text)
            n = len(found) - WINDOW + 1
            if hashlib.md5((text or "").encode()).hexdigest() in copies:
                rows += [(None, doc_id, row, 0, n)] * (n > 0)
                continue
            for i in np.flatnonzero(np.isin(window_marks(found), marks)).tolist():
                suffix = b" ".join(found[i : i + PREFIX]) + b" " + xxhash.xxh3_128_digest(b" ".join(found[i + PREFIX : i + WINDOW]))[:HASH_BYTES]
                if first.setdefault(suffix, doc_id) == doc_id:
                    rows.append((suffix, doc_id, row, i, 0))
                elif rows and rows[-1][:3] == (None, doc_id, row) and rows[-1][4] == i:
                    rows[-1] = (None, doc_id, row, rows[-1][3], i + 1)
                else:
                    rows.append((None, doc_id, row, i, i + 1))
            if len(rows) >= ROWS:
                yield pd.DataFrame(rows, columns=SUFFIX_COLUMNS)
                rows = []
        yield pd.DataFrame(rows, columns=SUFFIX_COLUMNS)


def row_number(text: str | None) -> int:
    """Tells rows apart that have the same id."""
    return zlib.crc32((text or "").encode()) - 2**31


def _deep_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From suffixes in order: those below a node of depth WINDOW whose smallest document is another one, and the settled."""
    node, least = None, None
    for batch in batches:
        later = np.zeros(len(batch), bool)
        for k, (suffix, doc_id) in enumerate(zip(batch["suffix"], batch["doc_id"].tolist(), strict=True)):
            if suffix is not None and suffix != node:
                node, least = suffix, doc_id
            later[k] = suffix is None or doc_id > least
        found = batch.loc[later, SUFFIX_COLUMNS[1:]]
        yield found.assign(stop=np.maximum(found["stop"], found["start"] + 1))


def repeats(docs: DataFrame) -> DataFrame:
    """(id, found) of documents with windows that a smaller one has: a list of (row, start, stop); ``docs``: doc_id, text."""
    with_id = docs.where("doc_id is not null")
    marks = with_id.mapInPandas(_marks, "doc_id long, mark long, known boolean, spread boolean")
    shared = marks.repartition(F.when(F.col("spread"), F.col("doc_id")).otherwise(F.col("mark"))).sortWithinPartitions("mark", "doc_id").mapInPandas(_shared, "doc_id long, mark long")
    texts = with_id.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_hash"))
    least = texts.groupBy("text_hash").agg(F.min("doc_id").alias("least"))
    copies = texts.join(least, "text_hash").where("doc_id > least")
    none = F.lit(None)
    flags = shared.select("doc_id", "mark", none.cast("string").alias("text_hash")).union(copies.select("doc_id", none.cast("long"), "text_hash"))
    # at most a document's own marks and texts
    flags = flags.groupBy("doc_id").agg(F.collect_set("mark").alias("marks"), F.collect_set("text_hash").alias("copies"))
    suffixes = docs.join(flags, "doc_id", "left").mapInPandas(_suffixes, "suffix binary, doc_id long, row int, start int, stop int")
    place = F.when(F.col("suffix").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("suffix"))
    later = suffixes.repartition(place).sortWithinPartitions("suffix", "doc_id").mapInPandas(_deep_nodes, "doc_id long, row int, start int, stop int")
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("row", "start", "stop")).alias("found"))


def _cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    made = []
    for text, spans in zip(texts, repeated, strict=True):
        n, row = len(words(text)), row_number(text)
        own = [x for x in spans if x["row"] == row] if spans is not None else []
        if not own:
            made.append((n, 0, text))
            continue
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, [x["start"] for x in own], 1)
        np.add.at(edges, [x["stop"] - 1 + WINDOW for x in own], -1)
        gone = np.cumsum(edges[:-1]) > 0
        made.append((n, int(gone.sum()), _without(text, gone)))
    return pd.DataFrame(made, columns=["n_words", "n_removed", "text"])


def _without(text: str, gone: np.ndarray) -> str:
    """The text less the words marked in ``gone``, each with the white space after it."""
    raw, kept, last = text.encode(), [], 0
    cut = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
    spans = _word_starts(raw)
    for start, stop in zip(cut[::2].tolist(), cut[1::2].tolist(), strict=True):
        kept.append(raw[last : spans[start]])
        last = spans[stop] if stop < len(spans) else len(raw)
    kept.append(raw[last:])
    return b"".join(kept).decode()


def _word_starts(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    return np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "deduplicated") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_removed and the text that is left.

    A word goes if it lies in a run of WINDOW words that also occurs in a document with a
    smaller id; runs are judged on the given texts, not on what is left.  Null, empty and
    shorter texts stay as they are, and so do rows without an id.  Rows that repeat an id
    are never compared with each other.  All columns of ``docs`` stay; ``into`` must be a new name.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = repeats(own).select(F.col("doc_id").alias("_repeats_id"), F.col("found").alias("_repeats"))
    joined = docs.join(found, F.col(id_col).cast("long") == F.col("_repeats_id"), "left")
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, text string")
    return joined.withColumn(into, cut(F.col(text_col), F.col("_repeats"))).drop("_repeats_id", "_repeats")


def words_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text's words, joined by one space."""
    return pd.Series([hashlib.sha256(b" ".join(words(t))).hexdigest() for t in texts])


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, words removed and a digest of those kept, for every document."""
    left = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.pandas_udf(words_digest, "string")("deduplicated.text").alias("kept_sha256"))
