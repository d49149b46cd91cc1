import json

import pandas as pd
from pyspark.sql import functions as F

from farebox.plans import catalog as c
from farebox.session import work_path
from farebox.sources import tables
from tests.compare import assert_same, duck


def test_child_tables_rebuild_documents(spark, sf001):
    docs = tables.load(spark, sf001, "book_docs")
    stored = c.normalize_books(spark, docs, work_path(spark, "test_books"))
    assert set(stored) == {"books", "books__author_key", "books__author_name", "books__language",
                           "books__editions__docs", "books__editions__docs__language"}
    parent = stored["books"]
    assert parent.count() == docs.count() and parent.select("row_id").distinct().count() == docs.count()
    rebuilt = (stored["books__author_name"].groupBy("parent_id")
               .agg(F.sort_array(F.collect_list(F.struct("list_index", "value"))).alias("l"))
               .select("parent_id", F.transform("l", lambda x: x["value"]).alias("author_name")))
    joined = parent.join(rebuilt, parent["row_id"] == rebuilt["parent_id"], "left")
    orig = docs.select("key", "title", "author_name").collect()
    got = joined.select("key", "title", "author_name").collect()
    norm = lambda rows: sorted((r[0], r[1] or "", tuple(r[2] or ())) for r in rows)
    assert norm(got) == norm(orig)
    grand = stored["books__editions__docs__language"]
    assert grand.join(stored["books__editions__docs"], grand["parent_id"] == stored["books__editions__docs"]["row_id"], "left_anti").count() == 0


def test_value_counts_and_totals_match_sql(spark, sf001):
    con = duck(sf001)
    sql = """
    WITH a AS (SELECT 'author_name' list_name, unnest(author_name) value FROM book_docs),
         l AS (SELECT 'language' list_name, unnest(language) value FROM book_docs),
         c AS (SELECT list_name, value, count(*) count FROM (SELECT * FROM a UNION ALL SELECT * FROM l)
               WHERE value IS NOT NULL GROUP BY 1, 2)
    SELECT list_name, value, count FROM c
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY count DESC, value) <= 10
    """
    assert_same(c.run_book_value_counts(spark, sf001), con, sql)
    totals_sql = """SELECT (SELECT count(DISTINCT key) FROM book_docs),
      (SELECT count(DISTINCT a) FROM (SELECT unnest(author_key) a FROM book_docs)),
      (SELECT count(DISTINCT l) FROM (SELECT unnest(language) l FROM book_docs))"""
    assert_same(c.run_book_catalog_totals(spark, sf001), con, totals_sql)
    per_year = "SELECT first_publish_year, count(*) FROM book_docs WHERE first_publish_year BETWEEN 1950 AND 2000 GROUP BY 1 ORDER BY 1"
    assert_same(c.run_books_per_year(spark, sf001), con, per_year, ordered=True)


def _brute_force_pages(pdf, limit=30):
    bodies = {}
    for _, r in pdf.sort_values("fetched_at").iterrows():
        bodies.setdefault(r.page_offset, r.body)
    out, offset = [], 0
    while offset in bodies:
        body = json.loads(bodies[offset])
        prods = body.get("products") or []
        out += [(p.get("id"), offset) for p in prods]
        if not prods or offset + limit >= body["total"]:
            break
        offset += limit
    return sorted(out)


def test_paging_and_brand_prices(spark, data_root):
    import os

    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        pdf = pd.read_parquet(os.path.join(d, "product_pages.parquet"))
        got = sorted((r["id"], r["page_offset"]) for r in c.run_paged_api_ingest(spark, d).collect())
        assert got == _brute_force_pages(pdf)
        seen, prices = set(), {}
        for _, r in pdf.sort_values("fetched_at").iterrows():
            for p in json.loads(r.body).get("products") or []:
                if p["id"] in seen:
                    continue
                seen.add(p["id"])
                prices.setdefault(p["brand"] if "brand" in p else "N/A", []).append(p.get("price"))
        want = {}
        for b, ps in prices.items():
            vals = [x for x in ps if x is not None]
            want[b] = None if not vals else sum(vals) / len(vals)
        got = {r["brand"]: r["avg_price"] for r in c.run_product_brand_prices(spark, d).collect()}
        assert set(got) == set(want)
        for b, v in want.items():
            assert (got[b] is None and v is None) or abs(got[b] - v) <= 0.005 + 1e-9


def test_book_reports_match_reference_sql(spark, sf001, data_root):
    import os

    from farebox.plans import catalog
    from tests.compare import assert_same, duck

    cases = [
        (catalog.run_book_value_counts, catalog.BOOK_VALUE_COUNTS_SQL),
        (catalog.run_books_per_year, catalog.BOOKS_PER_YEAR_SQL),
        (catalog.run_book_catalog_totals, catalog.BOOK_CATALOG_TOTALS_SQL),
        (catalog.run_product_brand_prices, catalog.PRODUCT_BRAND_PRICES_SQL),
    ]
    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        con = duck(tables_dir)
        for run, sql in cases:
            assert_same(run(spark, tables_dir), con, sql)
