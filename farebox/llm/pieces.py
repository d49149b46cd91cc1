"""SentencePiece encoding and decoding of texts of any length.

Ordinary texts go through the library.  A giant text is split into chunks that are encoded
in parallel and still give the ids of the whole text.  What a chunk needs to know about the text
before it is one token: the one that lies across the cut.  A chunk therefore tries each token that
could, and notes which tokens can then lie across its other end: a matrix of 0 (possible) and
minus infinity, whose max-plus products join chunks in any grouping.  They pick one token at
each cut, and each chunk traces its own path between two of them.

The matrices rest on a property of byte-pair encoding: a sequence of tokens is the encoding of
its text exactly if every two neighbours are the encoding of their own text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import documents, stored

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of a chunk; longer texts are split.
CHUNK = 1 << 16
#: Units of text whose ids a Python worker remembers, some 60 MB.
KNOWN_UNITS = 300_000
#: Texts encoded before their ids are handed on.
ROWS = 256
#: Most tasks for the chunks of giant texts.
MOST_TASKS = 10_000


class Pieces:
    """A byte-pair model: its library object and its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.texts = [self.model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.scores = {self.texts[i]: self.model.get_score(i) for i in plain}
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.raw = [bytes([int(t[1:-1], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        self.known: dict[str, bytes] = {}  # 4-byte ids
        self.agree = lru_cache(1 << 17)(lambda a, b: self.merged(a + b) == [a, b])
        self.whole = lru_cache(1 << 17)(lambda a: len(a) == 1 or self.merged(a) == [a])

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored neighbours are joined until none make a piece."""
        parts = list(text)
        while len(parts) > 1:
            score, i = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def of(self, token: str) -> list[int]:
        """A token's ids; a character without a piece is spelt in bytes."""
        return [self.ids[token]] if token in self.ids else [self.bytes[b] for b in token.encode()]

    def encode(self, text: str) -> np.ndarray:
        """The library's ids.  Pieces never span a line feed or a space after another character, so units between them are remembered."""
        if not text or text[0] == " " or "  " in text or SPACE in text:
            return np.array(self.model.encode(text), dtype=np.int32)
        units = text.replace("\n", " \n").split(" ")
        new = [u for u in set(units) if u and u not in self.known]
        if len(self.known) + len(new) > KNOWN_UNITS:
            self.known.clear()
            new = [u for u in set(units) if u]
        self.known[""] = np.int32(self.ids[SPACE]).tobytes()
        ids = self.model.encode(" ".join(new))
        raw = np.array(ids, dtype=np.int32).tobytes()
        starts = [k for k, i in enumerate(ids) if self.texts[i][0] == SPACE]  # the space before each unit
        for unit, start, stop in zip(new, starts, [*starts[1:], len(ids)], strict=False):
            self.known[unit] = raw[4 * (start + (unit[0] == "\n")) : 4 * stop]  # a line feed has no space before it
        return np.frombuffer(b"".join(map(self.known.__getitem__, units)), dtype=np.int32)

    def text(self, part: int, ids: np.ndarray) -> str:
        """The text of a part's ids, less the space put before a whole text."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if part == 0 else text

    def crossings(self, text: str, cut: int) -> list[tuple[int, int]]:
        """(start, end) of every token that could start before ``cut`` and end there or later."""
        spans = [(s, e) for s in range(max(0, cut - self.longest), cut) for e in range(cut, min(len(text), s + self.longest) + 1)]
        return [(s, e) for s, e in spans if e - s == 1 or text[s:e] in self.ids and self.whole(text[s:e])]

    def paths(self, text: str, first: tuple[int, int] | None, stop: int, other: list[int] | None = None) -> list[int]:
        """For each position up to ``stop``: the length of the token that ends there if ``first`` is a token, 0 if none can.

        Once the result agrees with ``other`` for the length of a token, it agrees to the end.
        """
        last = [0] * (stop + 1)
        begin = first[1] if first else 0
        if first:
            last[begin] = first[1] - first[0]
        same = dead = 0
        for end in range(begin + 1, stop + 1):
            if same == self.longest:
                last[end:] = other[end:]
                break
            if dead == self.longest:
                break
            for size in range(min(self.longest, end - begin), 0, -1):
                at = end - size
                if at != begin and not last[at] or at == begin and first is None and at != 0:
                    continue
                token = text[at:end]
                if size > 1 and (token not in self.ids or not self.whole(token)):
                    continue
                if (at == 0 and first is None) or self.agree(text[at - last[at] : at], token):
                    last[end] = size
                    break
            same = same + 1 if other and other[end] == last[end] else 0
            dead = 0 if last[end] else dead + 1
        return last


_models: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The model of a file, loaded once in each worker."""
    if path not in _models:
        _models[path] = Pieces(path)
    return _models[path]


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices with max for the sum and + for the product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def transfer(model: Pieces, text: str, start: int, stop: int, first: bool, last: bool) -> np.ndarray:
    """Rows: tokens across ``start``; columns: tokens across ``stop``; 0 where one can follow from the other."""
    enter = [None] if first else model.crossings(text, start)
    leave = [(None, len(text))] if last else model.crossings(text, stop)
    made, other = np.full((len(enter), len(leave)), -np.inf), None
    for i, token in enumerate(enter):
        ends = model.paths(text, token, len(text) if last else min(len(text), stop + model.longest), other)
        other = ends if ends[-1] or other is None else other
        for j, (s, e) in enumerate(leave):
            if ends[e] and (s is None or ends[e] == e - s):
                made[i, j] = 0
    return made


def trace(model: Pieces, text: str, enter: tuple[int, int] | None, leave: int) -> list[int]:
    """The ids after the token ``enter``, up to the position ``leave``."""
    ends, found = model.paths(text, enter, leave), []
    begin = enter[1] if enter else 0
    while leave > begin:
        found.append(text[leave - ends[leave] : leave])
        leave -= ends[leave]
    return [i for token in reversed(found) for i in model.of(token)]


def choose(matrices: list[np.ndarray]) -> list[int]:
    """Of chunks in order: which token lies across each cut, from products of all matrices before and after it."""
    before = list(accumulate(matrices, max_plus))
    after = list(accumulate(reversed(matrices), lambda a, b: max_plus(b, a)))[::-1]
    return [int((before[k][0] + after[k + 1][:, 0]).argmax()) for k in range(len(matrices) - 1)]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, read_back: bool = False) -> DataFrame:
    """Rows (doc_id, part, ids): the ids of each text, in one part, or in several if it has over ``chunk`` characters.

    The parts of a document, in order, hold the ids that the library gives for the whole text.
    Null and empty texts have one part without ids.  Rows that repeat an id are encoded each,
    and their parts repeat.  The model must be a byte-pair model that leaves texts as they are.
    With ``read_back``, a column ``text`` holds what the ids decode to.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def encoded(doc_ids: pa.Array, parts: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        columns = [doc_ids, pa.array(parts, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))]
        if read_back:
            columns.append(pa.array(map(pieces(model_file).text, parts, ids), pa.string()))
        return pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in range(0, len(batch), ROWS):
                part = batch.slice(top, ROWS)
                yield encoded(part.column("doc_id"), [0] * len(part), [pieces(model_file).encode(t or "") for t in part.column("text").to_pylist()])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = pieces(model_file).longest
        for batch in batches:
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"], strict=True):
                text = SPACE + text.replace(" ", SPACE)
                starts = range(0, len(text), chunk)
                made = [(max(0, a - margin), a, min(len(text), a + chunk)) for a in starts]
                yield pd.DataFrame(
                    {"doc_id": doc_id, "row": row, "part": range(len(made)), "parts": len(made), "text": [text[low : stop + margin] for low, _, stop in made], "start": [a - low for low, a, _ in made], "stop": [stop - low for low, _, stop in made]}
                )

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(pieces(model_file), c.text, c.start, c.stop, c.part == 0, c.part == c.parts - 1) for c in batch.itertuples()]
            yield batch[["row", "part"]].assign(matrix=[m.tobytes() for m in found], width=[m.shape[1] for m in found])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        across = choose([np.frombuffer(m).reshape(-1, w) for m, w in zip(group["matrix"], group["width"], strict=True)])
        return group[["row", "part"]].assign(enter=[0, *across], leave=[*across, 0])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(model_file)
        for batch in batches:
            ids, table = [], batch.to_pandas()
            for c in table.itertuples():
                enter = model.crossings(c.text, c.start)[c.enter] if c.part else None
                leave = len(c.text) if c.part == c.parts - 1 else model.crossings(c.text, c.stop)[c.leave][1]
                ids.append(np.array(trace(model, c.text, enter, leave), dtype=np.int32))
            yield encoded(batch.column("doc_id"), table["part"].tolist(), ids)

    giant = F.length("text") > chunk
    names = ["doc_id", "part", "ids", "text"]
    result = "doc_id long, part int, ids array<int>" + (", text string" if read_back else "")
    # stored, so that row numbers hold
    chunks = stored(
        source.where(giant).withColumn("row", F.monotonically_increasing_id()).mapInPandas(split, "doc_id long, row long, part int, parts int, text string, start int, stop int"),
        "chunks",
    )
    # with a number, as these few rows are much work
    tasks = min(max(chunks.count(), 1), MOST_TASKS)
    chunks = chunks.repartition(tasks, "row", "part")
    chosen = chunks.mapInPandas(matrices, "row long, part int, matrix binary, width int").groupBy("row").applyInPandas(join, "row long, part int, enter int, leave int")
    whole = source.where(~F.coalesce(giant, F.lit(False))).mapInArrow(short, result)
    return whole.union(chunks.join(chosen, ["row", "part"]).repartition(tasks, "row", "part").mapInArrow(follow, result))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (part, ids, other columns) with the text of each part in a column ``text``.

    The texts of a document's parts, in order, make up its text.  No ids give an empty text.
    """

    def read(parts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(map(pieces(model_file).text, parts, ids), dtype="object")

    return encoded.withColumn("text", F.pandas_udf(read, "string")("part", "ids"))


def run_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of every document and the text they decode to, with the model in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode(documents(spark, tables_dir), path, read_back=True)
