"""Packing tokenised documents into training sequences of one length.

Documents are encoded and packed where they are read, in groups of a few million tokens.
Whole windows of a long document fill sequences of their own.  What is left of each document
is a length below the window; short combinations of such lengths that fill a window exactly
are weighed against how often each length occurs (non-negative least squares), and the
rounded solution says how often to use each.  The rest is laid end to end and cut.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import documents, words

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

#: Tokens packed together; bounds a task's memory, and groups end in at most a few short sequences.
GROUP_TOKENS = 1 << 22
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 2_000_000
#: Marks that a word may end in; strings with a meaning of their own end in others.
MARKS = b".,;:!?%$#&*'\"()"
#: Stands between new words while they are encoded in one go.
BETWEEN = b" | "
#: Lengths tried as the middle one of three, and rounds of the least-squares solution.
MIDDLES = 24
ROUNDS = 60

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_tokenizers: dict[str, tuple] = {}


def encoder(path: str):
    """A function from a text to its ids (unsigned 32-bit, little-endian bytes) under a ``tokenizers`` file.

    If the tokenizer drops white space, no token spans two words, and each worker encodes a
    word once and remembers it.  If it also ignores case and splits off marks, so do the words,
    and words of the letters a to z go straight to its model if that gives the same ids.
    """
    if path not in _tokenizers:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        plain = lambda text: model.encode(text, add_special_tokens=False).ids
        by_word = plain("a b\nc") == plain("a") + plain("b") + plain("c")
        by_stem = plain("Ab1.,") == plain("ab1") + plain(".,")
        direct = by_stem and all([t.id for t in model.model.tokenize(w)] == plain(w) for w in ("a", "the", "quere", "ieschung", "zzqx"))
        _tokenizers[path] = model, by_word, by_stem, direct, {}
    model, by_word, by_stem, direct, known = _tokenizers[path]
    split_up = model.model.tokenize
    between = model.encode(BETWEEN.decode(), add_special_tokens=False).ids[-1:]

    def parts(word: bytes) -> tuple[bytes, bytes]:
        stem = word.rstrip(MARKS).lower()
        return (stem, word[len(stem) :]) if by_stem and stem[-1:].isalnum() else (word, b"")

    def learn_letters(new: set[bytes]) -> None:
        """Learn the words of ``new`` that are plain letters, and take them out."""
        if direct:
            letters = [w for w in new if w.isalpha() and w.islower()]
            known.update([(w, array("I", [t.id for t in split_up(w.decode())]).tobytes()) for w in letters])
            new.difference_update(letters)

    def learn(new: list[bytes]) -> None:
        ids = np.array(model.encode_batch_fast([BETWEEN.join(new).decode()], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = np.flatnonzero(ids == between)
        if len(cuts) == len(new) - 1:  # no word holds the mark itself
            raw = ids.tobytes()
            known.update(zip(new, (raw[4 * a : 4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True)), strict=True))
            return
        made = model.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(made.ids, dtype="<u4").tobytes()
        ends = np.searchsorted(np.array(made.word_ids, dtype=np.int64), np.arange(len(new)), side="right")
        start = 0
        for word, end in zip(new, (4 * ends).tolist(), strict=True):
            known[word] = ids[start:end]
            start = end

    def whole(text: str | None) -> bytes:
        return np.array(model.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()

    def joined(text: str | None) -> bytes:
        found = words(text)
        new = set(found).difference(known)
        if new:
            if len(known) + 2 * len(new) > KNOWN_WORDS:
                known.clear()
                new = set(found)
            learn_letters(new)
            split = {w: parts(w) for w in new}
            unseen = {x for pair in split.values() for x in pair if x}.difference(known)
            learn_letters(unseen)
            if unseen:
                learn(list(unseen))
            known[b""] = b""
            for word, (stem, marks) in split.items():
                known[word] = known[stem] + known[marks]
        return b"".join(map(known.__getitem__, found))

    return joined if by_word else whole


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that occur in ``counts`` and fill the window ``len(counts)`` exactly."""
    window, there = len(counts), np.flatnonzero(counts)
    middles = np.append(0, there[np.linspace(0, len(there) - 1, min(MIDDLES, len(there))).astype(int)] if len(there) else [])
    a, b = (x.ravel() for x in np.meshgrid(there, middles.astype(np.int64), indexing="ij"))
    rest = window - a - b
    rows = np.stack([a, b, rest], axis=1)[(rest > 0) & (counts[np.maximum(rest, 0)] > 0)]
    return np.unique(np.sort(rows, axis=1), axis=0)


def repeats(combos: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often to use each combination: x >= 0 that brings the lengths used closest to ``counts``, rounded.

    Multiplicative updates keep every x non-negative and never move away from the optimum.
    """
    used = combos > 0
    target = counts.astype(float)
    pull = np.where(used, target[combos], 0).sum(axis=1)
    x = np.full(len(combos), counts.sum() / max(3 * len(combos), 1))
    for _ in range(rounds):
        made = np.bincount(combos.ravel(), np.repeat(x, 3), len(counts))
        x *= pull / np.maximum(np.where(used, made[combos], 0).sum(axis=1), 1e-12)
    return np.rint(x).astype(np.int64)


def place(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that lay documents of these lengths into sequences.

    Every sequence holds ``window`` tokens, but for the last few, whose lengths are powers of two.
    """
    full = lengths // window
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    rows = [np.stack([doc, nth * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64)], axis=1)]
    sequence, tails = len(doc), lengths % window
    order = np.argsort(tails, kind="stable")
    left = np.bincount(tails, minlength=window)
    left[0] = 0
    end = np.searchsorted(tails[order], np.arange(window), side="right")
    picked: list[tuple[int, int, int]] = []
    combos = combinations(left)
    times = repeats(combos, left)
    for k in np.argsort(-times, kind="stable"):
        if not times[k]:
            break
        own = [int(x) for x in combos[k] if x]
        often = min(int(times[k]), *(int(left[x]) // own.count(x) for x in own))
        for _ in range(often):
            offset = 0
            for x in own:
                left[x] -= 1
                end[x] -= 1
                picked.append((order[end[x]], sequence, offset))
                offset += x
            sequence += 1
    if picked:
        d, s, o = np.array(picked, dtype=np.int64).T
        rows.append(np.stack([d, full[d] * window, tails[d], s, o], axis=1))
    # what is left, longest first, end to end
    rest = np.concatenate([order[end[x] - left[x] : end[x]] for x in range(window - 1, 0, -1)] or [order[:0]])
    if len(rest):
        size = tails[rest]
        stop = np.cumsum(size)
        total = int(stop[-1])
        cuts = list(range(window, total + 1, window))
        at = total - total % window
        for bit in range(total.bit_length(), -1, -1):
            if total % window >> bit & 1:
                at += 1 << bit
                cuts.append(at)
        edges = np.unique(np.concatenate([[0], stop, cuts]))
        begin, length = edges[:-1], np.diff(edges)
        k = np.searchsorted(stop, begin, side="right")
        s = np.searchsorted(cuts, begin, side="right")
        starts = np.append(0, cuts)
        rows.append(np.stack([rest[k], full[rest[k]] * window + begin - (stop - size)[k], length, sequence + s, begin - starts[s]], axis=1))
    return np.concatenate(rows)


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A document is its ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence.  Every id lies in exactly one piece.  Rows that repeat an id, or have none, are
    packed as documents of their own.  Other columns are ignored.
    """
    last = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, first = encoder(tokenizer), TaskContext.get().partitionId() << 32
        ids: list = []
        texts: list[bytes] = []
        size = 0

        def flush() -> pd.DataFrame:
            nonlocal first
            lengths = np.array([len(t) // 4 for t in texts], dtype=np.int64)
            doc, start, length, sequence, offset = place(lengths, window).T
            cut = [texts[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            made = pd.DataFrame(
                {"doc_id": pd.array(ids, dtype="Int64")[doc], "start": start, "length": length, "ids": cut, "doc_tokens": lengths[doc], "sequence_id": first + sequence, "offset": offset}
            )
            first += int(sequence.max()) + 1
            return made

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(encode(text) + last)
                size += len(texts[-1]) // 4
                if size >= GROUP_TOKENS:
                    yield flush()
                    ids, texts, size = [], [], 0
        if texts:
            yield flush()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(run, PIECES)


def digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with the tokenizer in the folder TOKENIZER_DIR."""
    return digest(pack(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
