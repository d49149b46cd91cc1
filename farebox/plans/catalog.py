"""Raw API extracts: book documents normalised into linked tables, and paged product
responses flattened into a product table.

Normalisation is schema-driven: struct fields that are not lists become ``__``-joined
columns, every list becomes a child table (one row per element with ``parent_id``,
``list_index`` and ``row_id``), recursively.  Ids are hashes of the parent id, the
list path and the index, so they are stable and unique without any global counter
beyond the parent's.
"""

from __future__ import annotations

import uuid
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farebox.functions.expressions import round_half_up
from farebox.operators.partitioned import stored
from farebox.operators.dedup import first_per_key
from farebox.operators.windows import top_k
from farebox.session import configure, work_path
from farebox.sources import tables

SEP = "__"


def flatten_structs(df: DataFrame) -> DataFrame:
    """Nested struct paths become top-level columns named with ``__``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols += [F.col(f"`{f.name}`.`{path}`").alias(f"{f.name}{SEP}{path}") for path in _struct_paths(f.dataType)]
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = df.select(*cols)
    if any(isinstance(f.dataType, StructType) for f in out.schema.fields):
        return flatten_structs(out)
    return out


def _struct_paths(t: StructType) -> list[str]:
    return [f.name for f in t.fields]


def _hash_id(*parts: Column) -> Column:
    return F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))


def normalize(df: DataFrame, name: str, load_id: str) -> dict[str, DataFrame]:
    """Parent table (scalars, ``row_id``, ``load_id``) plus one child table per list path.

    Parent ids hash the load id with a per-row id, so documents delivered twice stay two
    rows.  The caller should store the parent before deriving children from it, so that
    children reference the ids that were written.
    """
    flat = flatten_structs(df).withColumn(
        "row_id", _hash_id(F.lit(load_id), F.lit(name), F.monotonically_increasing_id())
    ).withColumn("load_id", F.lit(load_id))
    return _split(flat, name)


def _split(flat: DataFrame, name: str) -> dict[str, DataFrame]:
    lists = [f for f in flat.schema.fields if isinstance(f.dataType, ArrayType)]
    keep = [f.name for f in flat.schema.fields if not isinstance(f.dataType, ArrayType)]
    out = {name: flat.select(*keep)}
    for f in lists:
        child_name = f"{name}{SEP}{f.name}"
        exploded = flat.select(
            F.col("row_id").alias("parent_id"), F.posexplode(F.col(f"`{f.name}`")).alias("list_index", "_elem")
        ).withColumn("list_index", F.col("list_index").cast("long"))
        exploded = exploded.withColumn("row_id", _hash_id(F.col("parent_id"), F.lit(f.name), F.col("list_index")))
        elem = f.dataType.elementType
        if isinstance(elem, StructType):
            expanded = exploded.select("parent_id", "list_index", "row_id", "_elem.*")
            out.update(_split(flatten_structs(expanded), child_name))
        else:
            out[child_name] = exploded.select(F.col("_elem").alias("value"), "parent_id", "list_index", "row_id")
    return out


BOOK_FIELDS = ("key", "title", "first_publish_year", "edition_count", "has_fulltext")


def normalize_books(spark: SparkSession, docs: DataFrame, dataset_dir: str, load_id: str | None = None) -> dict[str, DataFrame]:
    """Store the book documents as ``dataset/table`` Parquet tables plus a load audit.

    The parent is written first and the children are derived from the stored parent, so
    every child row points at a stored ``row_id``.  One audit row per table records the
    row count and the load id.
    """
    load_id = load_id or uuid.uuid4().hex
    parent_flat = flatten_structs(docs).withColumn(
        "row_id", _hash_id(F.lit(load_id), F.lit("books"), F.monotonically_increasing_id())
    ).withColumn("load_id", F.lit(load_id))
    stored_flat = stored(parent_flat, f"{dataset_dir}/_books_flat")
    parts = _split(stored_flat, "books")
    written = {}
    audit = []
    for table, frame in parts.items():
        if table == "books":
            frame = frame.select(*BOOK_FIELDS, "row_id", "load_id")
        written[table] = stored(frame, f"{dataset_dir}/{table}")
        audit.append((table, written[table].count(), load_id))
    from farebox.plans.ingestion import drop_table

    drop_table(spark, f"{dataset_dir}/_books_flat")
    audit_df = spark.createDataFrame(audit, "table_name string, row_count long, load_id string")
    audit_df.write.mode("append").parquet(f"{dataset_dir}/_load_audit")
    return written


def run_normalize_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    written = normalize_books(spark, tables.load(spark, tables_dir, "book_docs"), work_path(spark, "datasets", "open_library"))
    return written["books"]


def _book_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return normalize_books(spark, tables.load(spark, tables_dir, "book_docs"), work_path(spark, "datasets", "open_library"))


def book_value_counts(children: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of the author-name and language lists."""
    parts = []
    for list_name in ("author_name", "language"):
        counts = (
            children[f"books{SEP}{list_name}"]
            .filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count("*").alias("count"))
        )
        parts.append(top_k(counts, k, F.desc("count"), F.asc("value")).select(F.lit(list_name).alias("list_name"), "value", "count"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB, over ``book_docs``): the child tables are the unnested lists.
BOOK_VALUE_COUNTS_SQL = """
WITH v AS (SELECT 'author_name' list_name, unnest(author_name) value FROM book_docs
           UNION ALL SELECT 'language', unnest(language) FROM book_docs),
c AS (SELECT list_name, value, count(*) count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY count DESC, value) <= 10
"""


def run_book_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_value_counts(_book_tables(spark, tables_dir))


def books_per_year(books: DataFrame, first: int, last: int) -> DataFrame:
    return (
        books.filter(F.col("first_publish_year").between(first, last))
        .groupBy("first_publish_year")
        .agg(F.count("*").alias("book_count"))
        .orderBy("first_publish_year")
    )


BOOKS_PER_YEAR_SQL = """
SELECT first_publish_year, count(*) book_count FROM book_docs
WHERE first_publish_year BETWEEN 1950 AND 2000 GROUP BY 1 ORDER BY 1
"""


def run_books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_per_year(_book_tables(spark, tables_dir)["books"], 1950, 2000)


def catalog_totals(docs: DataFrame) -> DataFrame:
    """Distinct books, authors (over all author-key lists) and top-level languages.

    The three value streams are tagged and counted with one distinct aggregation, which
    Spark plans as a (kind, value) shuffle followed by a per-kind count.
    """
    values = (
        docs.select(F.lit("total_books").alias("kind"), F.col("key").alias("v"))
        .unionByName(docs.select(F.lit("total_authors").alias("kind"), F.explode("author_key").alias("v")))
        .unionByName(docs.select(F.lit("total_languages").alias("kind"), F.explode("language").alias("v")))
    )
    per_kind = values.filter(F.col("v").isNotNull()).groupBy("kind").agg(F.countDistinct("v").alias("n"))
    kinds = ["total_books", "total_authors", "total_languages"]
    wide = per_kind.groupBy().pivot("kind", kinds).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in kinds])


BOOK_CATALOG_TOTALS_SQL = """
SELECT (SELECT count(DISTINCT key) FROM book_docs) total_books,
       (SELECT count(DISTINCT a) FROM (SELECT unnest(author_key) a FROM book_docs)) total_authors,
       (SELECT count(DISTINCT l) FROM (SELECT unnest(language) l FROM book_docs)) total_languages
"""


def run_book_catalog_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_totals(tables.load(spark, tables_dir, "book_docs"))


# --- paged product API ----------------------------------------------------------------

PAGE_LIMIT = 30
PRODUCT_FIELDS = {"id": "bigint", "title": "string", "category": "string", "brand": "string", "price": "double", "rating": "double"}


class MalformedPageError(ValueError):
    """An API page body is not valid JSON."""


def _unique_pages(pages: DataFrame) -> DataFrame:
    """One response per offset (re-fetches carry the same body; the first is kept)."""
    return first_per_key(pages.select("page_offset", "fetched_at", "body"), ["page_offset"], ["fetched_at", "body"])


def _page_products(pages: DataFrame) -> DataFrame:
    """One row per product record, as raw JSON text, with its page offset."""
    parsed = pages.withColumn("_p", F.from_json("body", "struct<products: array<string>, total: bigint>"))
    return parsed.select("page_offset", F.explode(F.col("_p.products")).alias("product"))


def paged_products(pages: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Products on the pages an offset-paged client requests.

    The client asks for offsets 0, limit, 2*limit, ... and stops after a page whose next
    offset reaches the reported total, after an empty page, or at an offset the API
    does not serve.  Computed from per-page metadata: the first stopping offset bounds
    the requested pages.
    """
    bad = pages.filter(F.json_object_keys("body").isNull()).limit(1).count()
    if bad:
        raise MalformedPageError("a page body is not valid JSON")
    unique = _unique_pages(pages)
    meta = unique.select(
        "page_offset",
        F.from_json("body", "struct<products: array<string>, total: bigint>").alias("_p"),
    ).select(
        "page_offset",
        F.coalesce(F.size("_p.products"), F.lit(0)).alias("n"),
        F.col("_p.total").alias("total"),
    )
    stops = meta.filter((F.col("n") <= 0) | (F.col("page_offset") + limit >= F.col("total"))).select(
        F.col("page_offset").alias("o")
    )
    offsets = meta.select(F.col("page_offset").alias("o"))
    nexts = meta.select((F.col("page_offset") + limit).alias("o"))
    gaps = nexts.join(offsets, "o", "left_anti").select((F.col("o") - limit).alias("o"))
    last = stops.unionByName(gaps).agg(F.min("o").alias("last")).first()["last"]
    requested = unique.filter((F.col("page_offset") % limit == 0) & (F.col("page_offset") >= 0))
    if last is not None:
        requested = requested.filter(F.col("page_offset") <= last)
    first_page = requested.filter(F.col("page_offset") == 0).limit(1).count()
    if not first_page:
        return _product_columns(_page_products(requested.limit(0)))
    return _product_columns(_page_products(requested))


def _product_columns(products: DataFrame) -> DataFrame:
    typed = products.withColumn(
        "_r", F.from_json("product", "struct<" + ", ".join(f"{k}: {v}" for k, v in PRODUCT_FIELDS.items()) + ">")
    )
    return typed.select(*[F.col(f"_r.{k}").alias(k) for k in PRODUCT_FIELDS], "page_offset")


def run_paged_api_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paged_products(tables.load(spark, tables_dir, "product_pages"))


def keep_columns(records: DataFrame, text_col: str, columns: dict[str, str], absent: str = "N/A") -> DataFrame:
    """Run-time column list over raw JSON records: a key absent from a record reads
    ``absent``; an explicit JSON null stays NULL."""
    keys = F.json_object_keys(F.col(text_col))
    cols = []
    for name, kind in columns.items():
        value = F.get_json_object(F.col(text_col), f"$.{name}")
        if kind != "string":
            value = value.cast(kind)
            cols.append(value.alias(name))
        else:
            cols.append(F.when(F.array_contains(keys, name), value).otherwise(F.lit(absent)).alias(name))
    return records.select(*cols)


def brand_prices(pages: DataFrame) -> DataFrame:
    """Mean price per exact brand text (records without a brand under 'N/A'), each
    product id counted once, rounded half up to cents, highest first."""
    products = _page_products(pages.select("page_offset", "body"))
    kept = keep_columns(products, "product", {"id": "bigint", "title": "string", "brand": "string", "price": "double"})
    once = first_per_key(kept.filter(F.col("id").isNotNull()), ["id"], ["title", "brand", "price"])
    return (
        once.groupBy("brand")
        .agg(round_half_up(F.avg("price"), 2).alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), F.asc("brand"))
    )


def run_product_brand_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_prices(tables.load(spark, tables_dir, "product_pages"))


# Reference SQL (DuckDB, over ``product_pages``): products of all bodies, each id once.
PRODUCT_BRAND_PRICES_SQL = """
WITH r AS (SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) p FROM product_pages),
kept AS (SELECT TRY_CAST(json_extract(p, '$.id') AS BIGINT) id,
                CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand') ELSE 'N/A' END brand,
                TRY_CAST(json_extract(p, '$.price') AS DOUBLE) price
         FROM r WHERE json_type(p) = 'OBJECT'),
once AS (SELECT * FROM kept WHERE id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY brand NULLS FIRST, price NULLS FIRST) = 1)
SELECT brand, round(avg(price), 2) avg_price FROM once GROUP BY brand
"""
