import json
import os
import tempfile

from farebox.plans import catalog
from farebox.sources import paged_api, tables


def test_paged_source_reads_every_page_in_parallel(spark, sf001):
    pages = tables.load(spark, sf001, "product_pages").toPandas().sort_values("fetched_at")
    folder = tempfile.mkdtemp(prefix="run-pages-", dir="/tmp")
    for offset, body in pages.groupby("page_offset")["body"].first().items():
        with open(os.path.join(folder, f"page_{offset}.json"), "w") as fh:
            fh.write(body)
    paged_api.register(spark)
    got = (
        spark.read.format("paged_api")
        .option("url", f"file://{folder}/page_{{offset}}.json")
        .option("selector", "products")
        .option("page_size", 30)
        .option("total_path", "total")
        .schema("id long, title string, category string, brand string, price double, rating double")
        .load()
    )
    want = catalog.paged_products(tables.load(spark, sf001, "product_pages")).drop("page_offset")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert json.loads(pages["body"].iloc[0])["limit"] == 30
