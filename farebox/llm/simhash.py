"""Near-duplicate documents by SimHash fingerprints, joined in a binary trie.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of its word
shingles.  Fingerprints that differ in few bits belong to near-identical texts.  They are
found by walking a binary trie of all fingerprints against itself: pairs of nodes go down
together, each pair carries the bits that differ so far, and a pair is dropped as soon as
it exceeds the allowed number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.graph import components, local_roots
from farebox.llm.text import documents, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Fingerprints in one subtree, the unit of work of a task.
SUBTREE = 131_072
#: Bits by which the whole trie, and then each subtree that is too large, is counted more finely.
FIRST_STEP, STEP = 12, 3
#: Node pairs taken down together; more wait on a stack.
FRONTIER = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is set if more than half of its shingles' hashes have it set.

    A-Z count as a-z.  A text of fewer than ``shingle`` words is one shingle; without words it gives 0.
    """
    found = text.encode().lower().split() if text else []  # of bytes, only A-Z are lowered
    if not found:
        return 0
    if len(found) < shingle:
        pieces = [b" ".join(found)]
    else:
        pieces = map(b" ".join, zip(*(found[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(p, HASH_SEED) for p in pieces], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def trie_pairs(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of fingerprints of two sorted, distinct uint64 arrays that differ in at most ``max_bits`` bits.

    Without ``right``, the pairs i < j within ``left``.  A trie node is a range of a sorted array.
    """
    alone = right is None
    right = left if alone else right
    if not len(left) or not len(right):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ones(values: np.ndarray) -> np.ndarray:
        bits = np.zeros((64, len(values) + 1), np.int32)
        for bit in range(64):
            np.cumsum((values >> np.uint64(63 - bit)) & np.uint64(1), out=bits[bit, 1:])
        return bits

    ones_left = ones(left)
    ones_right = ones_left if alone else ones(right)
    found = []
    # rows: start and end in left, start and end in right, bits that differ so far
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], dtype=np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():
            i, j = pairs[0, single], pairs[2, single]
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            if alone:
                near &= i != j
            found.append((i[near], j[near]))
            pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        a0, a1, b0, b1, spent = pairs
        a = a1 - (ones_left[bit, a1] - ones_left[bit, a0])
        b = b1 - (ones_right[bit, b1] - ones_right[bit, b0])
        below = [(a0, a, b0, b, spent), (a0, a, b, b1, spent + 1), (a, a1, b0, b, spent + 1), (a, a1, b, b1, spent)]
        if alone:  # a node against itself has its mixed children once
            other = a0 != b0
            below[2] = tuple(x[other] for x in below[2])
        deeper = np.concatenate([np.stack(x) for x in below], axis=1)
        deeper = deeper[:, (deeper[0] < deeper[1]) & (deeper[2] < deeper[3]) & (deeper[4] <= max_bits)]
        stack.append((bit + 1, deeper))
    i = np.concatenate([x[0] for x in found]) if found else np.zeros(0, np.int64)
    j = np.concatenate([x[1] for x in found]) if found else np.zeros(0, np.int64)
    return i, j


def subtrees(prints: DataFrame, limit: int = SUBTREE) -> list[tuple[int, int]]:
    """(depth, prefix) of the trie nodes that hold at most ``limit`` of the distinct fingerprints each, in order.

    Only counts reach the driver: 2**FIRST_STEP, then 2**STEP for each node that was too large,
    of which there are at most one per ``limit`` fingerprints.
    """
    done: list[tuple[int, int]] = []
    large, depth = [0], 0
    while large:
        deeper = min(depth + (STEP if depth else FIRST_STEP), 64)
        part = prints if not depth else prints.where(F.shiftrightunsigned("fingerprint", 64 - depth).isin(large))
        counts = dict(part.groupBy(F.shiftrightunsigned("fingerprint", 64 - deeper).alias("p")).count().collect())
        unsigned = (1 << deeper) - 1
        levels = [{p & unsigned: n for p, n in counts.items()}]
        for _ in range(deeper - depth):
            above: dict[int, int] = {}
            for p, n in levels[-1].items():
                above[p >> 1] = above.get(p >> 1, 0) + n
            levels.append(above)
        todo, large = [(depth, p) for p in large], []
        while todo:
            d, p = todo.pop()
            n = levels[deeper - d].get(p, 0)
            if n <= limit or d == 64:
                done += [(d, p)]
            elif d == deeper:
                large.append(p)
            else:
                todo += [(d + 1, 2 * p), (d + 1, 2 * p + 1)]
        depth = deeper
    return sorted(done, key=lambda x: x[1] << (64 - x[0]))


def near_subtrees(nodes: list[tuple[int, int]], max_bits: int) -> list[tuple[int, int]]:
    """Pairs i <= j of ``nodes`` whose prefixes differ in at most ``max_bits`` bits, by the same walk."""
    place = {node: i for i, node in enumerate(nodes)}

    def below(node: tuple[int, int]) -> list[tuple[int, int]]:
        return [node] if node in place else [(node[0] + 1, 2 * node[1]), (node[0] + 1, 2 * node[1] + 1)]

    def differ(a: tuple[int, int], b: tuple[int, int]) -> int:
        d = min(a[0], b[0])
        return ((a[1] >> (a[0] - d)) ^ (b[1] >> (b[0] - d))).bit_count()

    pairs, todo = [], [((0, 0), (0, 0))]
    while todo:
        a, b = todo.pop()
        if a in place and b in place:
            pairs.append((place[a], place[b]))
            continue
        if a == b:
            left, right = below(a)
            todo += [(left, left), (right, right)] + [(left, right)] * (differ(left, right) <= max_bits)
        else:
            todo += [(x, y) for x in below(a) for y in below(b) if differ(x, y) <= max_bits]
    return pairs


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = SUBTREE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other, directly or in steps.

    ``prints`` holds distinct values in a long column ``fingerprint``.  Every subtree meets
    itself and the subtrees that can still be near; a task returns at most one link per
    fingerprint, since only who is connected matters.
    """
    nodes = subtrees(prints, limit)
    starts = np.array([p << (64 - d) for d, p in nodes], dtype=np.uint64)
    pairs = near_subtrees(nodes, max_bits)
    meets = _by_node(pairs, len(nodes))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            node = np.searchsorted(starts, values.view(np.uint64), side="right") - 1
            order = np.argsort(node, kind="stable")
            ids, first = np.unique(node[order], return_index=True)
            for i, own in zip(ids, np.split(values[order], first[1:]), strict=True):
                yield pd.DataFrame({"pair": np.repeat(meets[i], len(own)), "fingerprint": np.tile(own, len(meets[i]))})

    def join(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        i, j = pairs[key[0]]
        if i == j:
            a, b = trie_pairs(values, None, max_bits)
        else:
            cut = np.searchsorted(values, starts[max(i, j)])
            a, b = trie_pairs(values[:cut], values[cut:], max_bits)
            b = b + cut
        root = local_roots(len(values), a, b)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    dealt = prints.select("fingerprint").mapInPandas(deal, "pair int, fingerprint long")
    return dealt.groupBy("pair").applyInPandas(join, "a long, b long")


def _by_node(pairs: list[tuple[int, int]], n: int) -> list[np.ndarray]:
    """For each of n nodes, the numbers of the pairs that it is in."""
    own: list[list[int]] = [[] for _ in range(n)]
    for k, (i, j) in enumerate(pairs):
        own[i].append(k)
        if i != j:
            own[j].append(k)
    return [np.array(x, np.int32) for x in own]


def _signed(source: DataFrame, shingle: int) -> DataFrame:
    """``source`` (doc_id and text among its columns) with the fingerprint in place of the text."""
    own = [c for c in source.columns if c != "text"]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({c: batch[c] for c in own} | {"fingerprint": values})

    return stored(source.mapInPandas(sign, ", ".join(f"{c} long" for c in [*own, "fingerprint"])), "fingerprints")


def _with_least(signed: DataFrame, row: Column, max_bits: int) -> DataFrame:
    """``signed`` with ``component_id``: the smallest ``row`` of all that links reach."""
    prints = signed.groupBy("fingerprint").agg(F.min(row).alias("least"))
    found = components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(prints.join(found, "fingerprint"), "linked")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(least, "component").select("fingerprint", F.struct("component_id").alias("linked"))
    own = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked").isNull(), F.col("least")).otherwise(F.col("linked.component_id")).alias("component_id")
    )
    return signed.join(own, "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row (doc_id, fingerprint: long, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable by links, itself included.  Null and
    wordless texts have fingerprint 0 and link like any other.  Rows that repeat an id keep
    their own fingerprints.  A null id stays null and never names a component, so a component
    without any id has a null one.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_least(_signed(source, shingle), F.col("doc_id"), max_bits).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that come first in their component, once.

    Rows are ordered by id, and by a hash of their texts where an id repeats, so different texts
    under one id are judged each.  Rows without an id are dropped.
    """
    text_hash = F.xxhash64("text")
    signed = _signed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash.alias("text_hash")).where("doc_id is not null"), shingle)
    row = F.struct("doc_id", "text_hash")
    first = _with_least(signed, row, max_bits).where(row == F.col("component_id")).select("doc_id", F.col("text_hash").alias("_text_hash")).distinct()
    kept = docs.withColumn("_text_hash", text_hash).join(first, ["doc_id", "_text_hash"], "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def run_simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    return near_duplicates(documents(spark, tables_dir)).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
