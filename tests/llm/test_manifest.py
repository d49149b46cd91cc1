"""Manifests against a tree built with hashlib, for sections of many sizes."""

import hashlib

import pytest

from farebox.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, size int, hash string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _row_hash(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """(root, for each node the (left, right) siblings on its way up)."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for a in runs:
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for leaf in under[a + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
        nodes, under = [_hash(*nodes[a : a + 8]) for a in runs], [sum(under[a : a + 8], []) for a in runs]
    return nodes[0], paths


def _plain(rows):
    """Sorted (id, leaf, subroot, root, proof, folded root, verified)."""
    sections = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _row_hash(*r[:5]))):
        sections.setdefault(r[2], []).append(r)
    names = sorted(sections, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_row_hash(*r[:5]) for r in sections[s]]) for s in names}
    root, above = _tree([trees[s][0] for s in names])
    for s, up in zip(names, above):
        for r, path in zip(sections[s], trees[s][1]):
            folded, proof = _row_hash(*r[:4], r[5]), ""
            for left, right in path + up:
                folded, proof = _hash(*left, folded, *right), proof + "".join(left + right)
            yield r[0], _row_hash(*r[:5]), trees[s][0], root, _hash(proof), folded, folded == root


def _order(rows):
    return sorted(map(tuple, rows), key=str)


# Altered on purpose: every fifth text of the copy differs.
def _rows(lang, n, first=0):
    return [(first + i, "s", lang, i, f"Text {i} é", "other" if i % 5 == 0 else f"Text {i} é", 7, "h", "t") for i in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "en": 64, "de": 8}, {f"l{i}": i % 3 + 1 for i in range(9)} | {"": 2, "en": 513, "É": 70}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [r for k, (lang, n) in enumerate(sizes.items()) for r in _rows(lang, n, 1000 * k)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = manifest.prove(manifest.build(docs, received={"text": "received"}))
    assert _order(found.collect()) == _order(_plain(rows))


def test_nulls_and_repeated_rows(spark):
    rows = [(None, None, None, None, None, None, None, None, None)] * 2 + [(3, "", "en", 0, "", None, 1, "", "")] * 11 + [(4, "s", "en", 1, None, "", 1, "", "")]
    found = manifest.prove(manifest.build(spark.createDataFrame(rows, SCHEMA), received={"text": "received"}))
    assert _order(found.collect()) == _order(_plain(rows))


def test_no_rows(spark):
    empty = manifest.build(spark.createDataFrame([], SCHEMA))
    assert empty.root is None and manifest.prove(empty).count() == 0
