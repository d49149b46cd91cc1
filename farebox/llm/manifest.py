"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Each row is hashed.  The hashes of a section (a language, a source) stand in the order of their
ids, and every ``FAN`` of them in a row are hashed into their parent until one is left; the
sections' own hashes are joined in the same way into the root.  The levels are stored as nodes
that name their parent.  A recursive query climbs from each row to the root, and so tells which
rows of a copy still belong to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text import stored

#: Nodes hashed into one parent.
FAN = 8
#: The tree over the sections; their names start with '=' or are empty.
TOP = "*"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Every run of rows starts at its own node.  A step joins the parent, hashes each row's path so
# far with the siblings beside it, and appends those to the run's proof, 32 bytes each.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT parent, slot, subroot, hashes, unhex('') AS proof, paths FROM {runs}
  UNION ALL
  SELECT n.parent, n.slot, c.subroot, c.hashes,
         concat(c.proof, unhex(concat(array_join(slice(n.children, 1, c.slot), ''), array_join(slice(n.children, c.slot + 2, {fan}), '')))),
         transform(c.paths, x -> named_struct('id', x.id, 'folded', sha2(concat(
           array_join(slice(n.children, 1, c.slot), ''), x.folded, array_join(slice(n.children, c.slot + 2, {fan}), '')), 256)))
  FROM climb c JOIN {nodes} n ON n.id = c.parent
)
SELECT subroot, hashes, proof, paths FROM climb WHERE parent IS NULL
"""


def row_hash(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and itself, '-' if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, section: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place (from 0) in their section's order, and the section's ``size``.

    They are sorted by ranges, so a large section spreads over many tasks; only the number of
    rows that each range has of a section is added up.
    """
    placed = stored(rows.repartitionByRange(section, *order).sortWithinPartitions(section, *order).withColumn("_at", F.monotonically_increasing_id()), name)
    # the upper bits number the range
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    parts = placed.groupBy(section, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(section)
    starts = parts.select(
        section, "_range", "_first",
        (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return placed.join(starts, [section, "_range"]).select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "size")


def _id(tree: Column, level: Column, place: Column) -> Column:
    return F.concat_ws("/", tree, level.cast("string"), F.floor(place).cast("string"))


def _levels(lowest: DataFrame, level: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """(nodes of each higher level, last node of each tree) above the nodes (tree, place, size, hash) of ``level``.

    ``size`` is the number of nodes that the tree has in the level.
    """
    above: list[DataFrame] = []
    at, last = lowest, lowest.where("size = 1").select("tree", "hash")
    most = lowest.agg(F.max("size")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        runs = at.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("place"), F.ceil(F.col("size") / FAN).alias("size"))
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"])
        at = runs.agg(children.alias("children")).withColumn("hash", F.sha2(F.array_join("children", ""), 256))
        at = stored(at.withColumn("level", F.lit(level)), name)
        above.append(at)
        last = last.unionByName(at.where("size = 1").select("tree", "hash"))
    return above, last


@dataclass(frozen=True)
class Manifest:
    """Runs of up to ``FAN`` rows, the nodes above them with their parents, and the root (null without rows)."""

    runs: DataFrame
    nodes: DataFrame
    root: str | None


def build(docs: DataFrame, columns: Sequence[str] = COLUMNS, section: str = "lang", received: Mapping[str, str] | None = None) -> Manifest:
    """Hash ``docs`` into a tree of the values in ``columns``, the first of which is the id.

    ``received`` names, for some of them, a column with what a copy holds instead.  Sections
    follow each other by their names' bytes, a null section first, and rows by their ids, null
    first; rows of one id by their hashes.  Other columns are ignored.
    """
    copied = received or {}
    changed = F.lit(False)
    for column, other in copied.items():
        changed = changed | ~F.col(column).eqNullSafe(F.col(other))
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(section).cast("string")), F.lit("")).alias("tree"),
        F.col(columns[0]).alias("id"),
        row_hash([F.col(c) for c in columns]).alias("hash"),
        # equal values need no second hash
        F.when(changed, row_hash([F.col(copied.get(c, c)) for c in columns])).alias("seen"),
    )
    leaves = numbered(rows, "tree", ["id", "hash", "seen"], "manifest_rows")
    runs = leaves.groupBy("tree", F.floor(F.col("place") / FAN).alias("place"), F.col("size").alias("rows")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "hash", "seen"))).alias("leaves")
    )
    hashes = F.transform("leaves", lambda x: x["hash"])
    alone = F.col("rows") == 1
    runs = stored(
        runs.select(
            "tree", "place", F.ceil(F.col("rows") / FAN).alias("size"), F.lit(1).alias("level"), hashes.alias("hashes"),
            # a section's only row is its hash
            F.when(alone, hashes[0]).otherwise(F.sha2(F.array_join(hashes, ""), 256)).alias("hash"),
            F.transform("leaves", lambda x, i: F.struct(
                x["id"].alias("id"),
                F.when(alone, F.coalesce(x["seen"], x["hash"])).otherwise(F.sha2(F.concat(
                    F.array_join(F.slice(hashes, F.lit(1), i), ""), F.coalesce(x["seen"], x["hash"]), F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "")
                ), 256)).alias("folded"),
            )).alias("paths"),
        ),
        "manifest_runs",
    )
    inner, subroots = _levels(runs.select("tree", "place", "size", "hash"), 1, "manifest_nodes")
    sections = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("section"), "hash")
    sections = stored(numbered(sections, "tree", ["section"], "manifest_subroots"), "manifest_sections")
    outer, last = _levels(sections.select("tree", "place", "size", "hash"), 0, "manifest_nodes")
    root = last.first()
    above = sections.select(F.col("section").alias("tree"), F.col("hash").alias("subroot"), F.col("place").alias("next"), F.col("size").alias("sections"))

    def linked(nodes: DataFrame) -> DataFrame:
        """With id, parent and slot below it; a section's last node goes on in the tree over the sections."""
        inside = F.col("size") > 1
        return nodes.join(above, "tree", "left").withColumns({
            "id": _id(F.col("tree"), F.col("level"), F.col("place")),
            "parent": F.when(inside, _id(F.col("tree"), F.col("level") + 1, F.col("place") / FAN)).when(
                F.col("sections") > 1, _id(F.lit(TOP), F.lit(1), F.col("next") / FAN)),
            "slot": (F.when(inside, F.col("place")).otherwise(F.col("next")) % FAN).cast("int"),
        })

    nodes = docs.sparkSession.createDataFrame([], "id string, parent string, slot int, children array<string>")
    for level in inner + outer:
        nodes = nodes.unionByName(linked(level).select("id", "parent", "slot", "children"))
    return Manifest(linked(runs).select("parent", "slot", "subroot", "hashes", "paths"), stored(nodes, "manifest_tree"), root and root["hash"])


def prove(manifest: Manifest) -> DataFrame:
    """One row (id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of the manifest.

    ``proof_sha256`` is the hash of all siblings between the row and the root, from below and from
    left to right; ``folded_root`` is the root that the copy's row leads to with them.
    """
    spark = manifest.runs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, runs=manifest.runs, nodes=manifest.nodes, fan=FAN), "manifest_proofs")
    finally:
        spark.conf.set(limit, before)
    each = climbed.select("subroot", "hashes", F.lower(F.hex("proof")).alias("proof"), F.posexplode("paths").alias("slot", "path"))
    beside = F.concat(F.array_join(F.slice("hashes", F.lit(1), F.col("slot")), ""), F.array_join(F.slice("hashes", F.col("slot") + 2, F.lit(FAN)), ""))
    root = F.lit(manifest.root).cast("string")
    return each.select(
        F.col("path.id").alias("id"),
        F.col("hashes")[F.col("slot")].alias("leaf"),
        "subroot",
        root.alias("root"),
        F.sha2(F.concat(beside, "proof"), 256).alias("proof_sha256"),
        F.col("path.folded").alias("folded_root"),
        (F.col("path.folded") == root).alias("verified"),
    )
