"""From raw documents to training sequences: five stages, each a table that the next one reads.

Rows without a doc_id can't be named in any result and are rejected first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import lines, packing, quality_rules, simhash, substrings
from farebox.llm.text import documents, stored

_LEFT = "_text_left"


def _with_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the text that an operator left in place of their own, and its length."""
    changed = docs.withColumn("text", F.col(_LEFT)["text"]).drop(_LEFT)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules; an id on several rows stays if one of them passes."""
    return _with_ids(docs, quality_rules.judge(docs).where("kept"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less runs of lines that occurred before."""
    return _with_text(lines.remove_repeated_lines(docs, into=_LEFT))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once."""
    return simhash.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less passages that an earlier one has."""
    return _with_text(substrings.remove_repeats(docs, into=_LEFT))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the training sequences, with the tokenizer in the folder TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences of the table ``documents``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
