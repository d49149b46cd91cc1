"""Finding licence notices in documents, and naming their families.

A multinomial logistic regression over word n-grams reads every paragraph (line).  It is
trained on names of licences in many wordings, on excerpts of their texts and on ordinary
paragraphs of the corpus, which form the class "unknown".  Its probabilities are calibrated on
examples it has not seen.  A prediction counts only if the paragraph also holds a name of that
family, or shares enough word pairs with one of its texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import documents

#: Names of common licences, by family, and the short identifiers of their versions.
NAMES = {
    "MIT": (["MIT License", "Expat License"], ["MIT"]),
    "Apache-2.0": (["Apache License", "Apache License, Version 2.0", "Apache 2.0 License"], ["Apache-2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL License", "GPL version 3"], ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv2", "GPLv3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL License"], ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPLv3"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL License"], ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "AGPLv3"]),
    "BSD": (["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "3-Clause BSD License", "2-Clause BSD License"], ["BSD-2-Clause", "BSD-3-Clause", "0BSD"]),
    "ISC": (["ISC License"], ["ISC"]),
    "MPL-2.0": (["Mozilla Public License"], ["MPL-2.0", "MPL-1.1"]),
    "EPL": (["Eclipse Public License"], ["EPL-1.0", "EPL-2.0"]),
    "CC-BY": (["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"], ["CC-BY-4.0", "CC-BY-3.0"]),
    "CC-BY-SA": (["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike"], ["CC-BY-SA-4.0", "CC-BY-SA-3.0"]),
    "CC-BY-NC": (["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"], ["CC-BY-NC-4.0", "CC-BY-NC-3.0"]),
    "public-domain": (["CC0 1.0", "The Unlicense"], ["CC0-1.0", "Unlicense"]),
    "all-rights-reserved": (["All rights reserved"], []),
}
#: Wordings that names stand in, and those for identifiers.
WORDINGS = [
    "{}", "The {}", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}", "This project is licensed under the {}", "This work is licensed under a {}.",
    "This software is available under the terms of the {}.", "See the {} for more details.", "subject to the terms of the {}",
]
SHORT_WORDINGS = ["SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.", "under the {}"]
#: Paragraphs of the licences' texts and of the notices that they ask for.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise",
    ],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0."],
    "all-rights-reserved": ["No part of this publication may be reproduced without prior written permission of the publisher."],
}
FAMILIES = ["unknown", *NAMES]

#: Paragraphs of the corpus that the model is trained on: those with the least hashes.
TRAIN_PARAGRAPHS = 4000
MIN_PROBABILITY = 0.5
#: Share of a text's or a paragraph's word pairs, whichever has fewer, that both must have.
MIN_SHARED = 0.6
STEPS, RATE, MOMENTUM, DECAY = 300, 2.0, 0.95, 1e-5
#: Every so many examples, one is kept for calibration.
HELD = 4

_TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


class Model(NamedTuple):
    """Weights by word n-gram (one for each family), biases, and the factor that calibrates the log odds."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    factor: float


def tokens(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def grams(found: list[str]) -> list[str]:
    """Single words, pairs and triples."""
    return [*found, *map(" ".join, zip(found, found[1:])), *map(" ".join, zip(found, found[1:], found[2:]))]


def _pairs(found: list[str]) -> set[tuple[str, str]]:
    return set(zip(found, found[1:]))


def _wordings(family: str) -> list[list[str]]:
    names, short = NAMES[family]
    return [tokens(w.format(n)) for w in WORDINGS for n in names] + [tokens(w.format(n)) for w in SHORT_WORDINGS for n in short]


#: What confirms a family: its names, or an identifier in one of its wordings, word for word; and the word pairs of its texts.
_NAMED = {f: [f" {' '.join(tokens(n))} " for n in names] + [f" {' '.join(tokens(w.format(n)))} " for w in SHORT_WORDINGS for n in short] for f, (names, short) in NAMES.items()}
_PAIRS = {f: [_pairs(tokens(x)) for x in NOTICES.get(f, [])] for f in NAMES}
_ANY_PAIR = frozenset().union(*(pairs for texts in _PAIRS.values() for pairs in texts), *(_pairs(n.split()) for names in _NAMED.values() for n in names))


def shared(found: list[str], family: str) -> float:
    """1 for a paragraph that holds a name of ``family``, else the largest share of word pairs in common with one of its texts."""
    text = f" {' '.join(found)} "
    if any(name in text for name in _NAMED[family]):
        return 1.0
    own = _pairs(found)
    return max((len(own & pairs) / min(len(own), len(pairs)) for pairs in _PAIRS[family] if len(own) > 3), default=0.0)


def excerpts() -> list[tuple[list[str], int]]:
    """Names in all wordings, whole texts and, of longer ones, runs of eight or more words, with the family's number."""
    made = []
    for number, family in enumerate(NAMES, 1):
        made += [(found, number) for found in _wordings(family) for _ in range(2)]
        for found in map(tokens, NOTICES.get(family, [])):
            made += [(found, number)] * 10
            made += [(found[i:j], number) for i in range(0, len(found) - 8, 3) for j in range(i + 8, len(found), 5)]
    return made


def train(paragraphs: list[str]) -> Model:
    """Fit the regression to names and excerpts of licences and to ``paragraphs`` that resemble none of them."""
    known = excerpts()
    vocabulary = {g: i for i, g in enumerate(dict.fromkeys(g for t, _ in known for g in grams(t)))}
    others = [t for t in map(tokens, paragraphs) if all(shared(t, f) < MIN_SHARED for f in NAMES)]
    # words of licence texts in another order are no notice
    rng = np.random.default_rng(0)
    others += [[str(w) for w in rng.permutation(t)[: len(t) // 2]] for t, _ in known if len(t) > 12]
    # paragraphs that have the same n-grams of the vocabulary are one example, with their number
    counted = Counter((tuple(g for g in grams(t) if g in vocabulary), k) for t, k in [*known, *((t, 0) for t in others)])
    x = np.zeros((len(counted), len(vocabulary)), np.float32)
    for row, (own, _) in zip(x, counted, strict=True):
        for g in own:
            row[vocabulary[g]] += 1 / np.sqrt(len(own))
    y = np.eye(len(FAMILIES), dtype=np.float32)[[k for _, k in counted]]
    # families have different numbers of examples; each weighs the same, and the others as much as all families
    number = np.array(list(counted.values()), dtype=float)
    weight = number * (y @ (np.append(len(NAMES), np.ones(len(NAMES))) / np.maximum(number @ y, 1)))
    order = rng.permutation(len(counted))
    held, rest = order[::HELD], np.delete(order, np.s_[::HELD])
    w, b = np.zeros((len(vocabulary), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    share = (weight[rest] / weight[rest].sum()).astype(np.float32)[:, None]
    learnt, target = x[rest], y[rest]
    move, shift = np.zeros_like(w), np.zeros_like(b)
    for _ in range(STEPS):
        slope = (_softmax(learnt @ w + b) - target) * share
        move = MOMENTUM * move - RATE * (learnt.T @ slope + DECAY * w)
        shift = MOMENTUM * shift - RATE * slope.sum(axis=0)
        w += move
        b += shift
    odds = x[held] @ w + b
    losses = {f: -(weight[held] * np.log((_softmax(f * odds) * y[held]).sum(axis=1) + 1e-12)).sum() for f in np.geomspace(0.25, 16, 25)}
    return Model({g: w[i] for g, i in vocabulary.items()}, b, float(min(losses, key=losses.get)))


def _softmax(odds: np.ndarray) -> np.ndarray:
    e = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def classify(paragraph: str, model: Model) -> tuple[str, float, float]:
    """(family, probability, share of word pairs in common) of a paragraph; the family is "unknown" unless both confirm it."""
    found = tokens(paragraph)
    if _ANY_PAIR.isdisjoint(zip(found, found[1:])):  # no family can be confirmed
        return "unknown", float(_softmax(model.factor * model.bias)[0]), 0.0
    own = [model.weights[g] for g in grams(found) if g in model.weights]
    odds = model.bias + sum(own) / np.sqrt(len(own))
    chances = _softmax(model.factor * odds)
    best = int(chances[1:].argmax()) + 1
    same = shared(found, FAMILIES[best])
    if chances[best] >= MIN_PROBABILITY and same >= MIN_SHARED:
        return FAMILIES[best], float(chances[best]), same
    return "unknown", float(chances[0]), same


def fit(docs: DataFrame, text_col: str = "text", rows: int = TRAIN_PARAGRAPHS) -> Model:
    """A model of the notices against at most ``rows`` different paragraphs of ``docs``."""
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("line")).where("line <> ''").select(F.xxhash64("line").alias("h"), "line")
    # only hashes are merged over the whole table; the lines are read again up to the last hash chosen
    last = lines.select("h").distinct().orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    chosen = lines.where(F.col("h") <= F.lit(last)).distinct().orderBy("h", "line").limit(rows)
    return train(sorted(x["line"] for x in chosen.collect()))


def scan(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_paragraphs, families, notices.

    ``notices`` lists every licence notice as (line from 0, family, probability, shared) and
    ``families`` their different families in alphabetical order.  Null and empty texts have no
    paragraph and no notice.  Repeated rows are scanned each.  Other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for text in batch["text"]:
                lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip()]
                found = [{"line": i, "family": f, "probability": p, "shared": s} for i, x in lines for f, p, s in [classify(x, model)] if f != "unknown"]
                made.append((len(lines), sorted({x["family"] for x in found}), found))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(made, columns=["n_paragraphs", "families", "notices"])], axis=1)

    schema = "doc_id long, n_paragraphs int, families array<string>, notices array<struct<line: int, family: string, probability: double, shared: double>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(read, schema)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = documents(spark, tables_dir)
    return scan(docs, fit(docs))
