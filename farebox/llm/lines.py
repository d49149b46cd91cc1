"""Removing runs of lines that occurred before, by winnowing.

A run counts if it has ``RUN`` lines or ``WORDS`` words, or is a whole document.  The shortest run
from every line picks its smallest line hash as a fingerprint, so two places that share a run are
sure to share a fingerprint.  Each document keeps its different fingerprints with their places.
Those that occur at several places are extended by the lines on both sides, and every run but
its first occurrence is deleted.  Extended places are grouped by their lines, not compared in
pairs, so a line that is very common costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import WORD_SPACES, documents, stored

#: Lines that must repeat in a row.  Single short lines recur in good prose too.
RUN = 3
#: Words that make fewer lines count as well; two common short lines that meet by chance have fewer.
WORDS = 25
WORD = f"[^{WORD_SPACES}]+"
BLANK = r"^[ \t\x0b\f\r]*$"
#: Stands for the lines that a document lacks to ``RUN``; no hash is larger, so it is no fingerprint.
END = 2**63 - 1


def repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """(doc, gone): the numbers of the lines to delete, from 0; ``docs``: doc, text."""

    def line(x: Column, i: Column) -> Column:
        return F.struct(F.when(~x.rlike(BLANK), F.xxhash64(x)).alias("hash"), i.alias("at"), F.regexp_count(x, F.lit(WORD)).alias("words"))

    found = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["hash"].isNotNull())
    end = F.struct(F.lit(END).alias("hash"), F.lit(None).cast("int").alias("at"), F.lit(0).alias("words"))
    full = docs.select("doc", found.alias("full")).where(F.size("full") > 0)
    # a short document matches as a whole: its end is part of the run
    full = full.select("doc", F.concat("full", F.array_repeat(end, F.greatest(F.lit(0), run - F.size("full")))).alias("full"))
    full = stored(full, "lines")

    def counts(start: Column, n: int) -> Column:
        """Whether the ``n`` lines from ``start`` are a run."""
        long = sum((F.get("full", start + k)["words"] for k in range(n)), F.lit(0)) >= words
        return (start >= 0) & (start + n <= F.size("full")) & (F.lit(n == run) | long)

    def smallest(start: Column) -> Column:
        """The place of the smallest hash in the shortest run from ``start``; null if there is none."""
        places = [F.struct(F.get("full", start + k)["hash"].alias("hash"), (start + k).alias("place")) for k in range(run)]
        return F.coalesce(*(F.when(counts(start, n), F.array_min(F.array(*places[:n]))["place"]) for n in range(1, run + 1)))

    def taken(place: Column) -> Column:
        return F.struct(place.alias("place"), F.get("full", place)["hash"].alias("fingerprint"))

    minima = F.array_compact(F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("full") - 1), smallest)))
    prints = full.select("doc", F.explode(F.transform(minima, taken)).alias("p")).select("doc", "p.*")
    place = F.struct("doc", "place")
    # only a fingerprint found at several places can belong to a repeat
    several = prints.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("fingerprint")
    matched = prints.join(several, "fingerprint").groupBy("doc").agg(F.collect_set("place").alias("places"))

    # all runs of up to ``run`` lines around a match, as start * run + lines - 1, so that each is listed once
    def around(p: Column) -> Column:
        return F.array(*(F.when(counts(p - k, n), (p - k) * run + n - 1) for n in range(1, run + 1) for k in range(n)))

    near = full.join(matched.withColumnRenamed("doc", "_doc"), F.col("doc").eqNullSafe(F.col("_doc")))
    codes = F.array_compact(F.array_distinct(F.flatten(F.transform("places", around))))
    own = F.transform(codes, lambda c: F.slice("full", F.floor(c / run).cast("int") + 1, c % run + 1))
    runs = near.select("doc", F.explode(own).alias("own")).select("doc", F.col("own.hash").alias("lines"), F.col("own.at").alias("at"))
    runs = stored(runs, "line_runs")
    # of equal runs, the first one stays
    place = F.struct("doc", F.col("at")[0].alias("at"))
    first = runs.groupBy("lines").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("lines", "first")
    later = runs.join(first, "lines").where(place > F.col("first"))
    gone = later.select("doc", F.explode("at").alias("line"))
    return gone.groupBy("doc").agg(F.collect_set("line").alias("gone"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, into: str = "deduplicated", words: int = WORDS
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_lines, n_removed and the text that is left.

    A line goes if it lies in a run of ``run`` lines, or of fewer with ``words`` words, that
    occurred before: in a document with a smaller id, or further up in the same one.  A shorter
    document goes if all of it equals an earlier one.  Blank lines neither count nor interrupt
    a run, and stay.  Null and empty texts stay as they are.  A null id comes before all others.
    Rows that repeat an id are ordered by a hash of their texts; rows that repeat both are one
    document and lose the same lines.  All columns of ``docs`` stay; ``into`` must be a new name.
    """
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = repeated_lines(docs.select(doc.alias("doc"), F.col(text_col).alias("text")), run, words)
    found = found.select(F.col("doc").alias("_lines_doc"), F.col("gone").alias("_lines_gone"))
    joined = docs.join(found, doc.eqNullSafe(F.col("_lines_doc")), "left")
    joined = joined.withColumn("_lines", F.split(text_col, "\n"))  # a column, so that each text is split once
    lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines_gone"))
    left = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = F.col("_lines_gone").isNotNull()
    result = F.struct(
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(changed, F.size("_lines_gone")).otherwise(0).alias("n_removed"),
        F.when(changed, left).otherwise(F.col(text_col)).alias("text"),
    )
    return joined.withColumn(into, result).drop("_lines_doc", "_lines_gone", "_lines")


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, lines removed and the text left, for every document."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "deduplicated.*")
