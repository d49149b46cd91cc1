"""Words of a text, and tables that several steps of one job share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import work_path
from farebox.sources.tables import load

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_SPACES = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, split at ``WORD_SPACES`` only; none for a null text."""
    return text.encode().split() if text else []


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not the steps before it.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
