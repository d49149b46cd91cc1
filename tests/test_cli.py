from pyspark.sql import functions as F

from farebox import cli
from farebox.plans.reports import monthly_revenue_raw
from farebox.session import work_path
from farebox.sources import tables


def test_cli_jobs(spark, sf0001):
    out = work_path(spark, "cli_report")
    cli.main(["revenue-report", "--green", f"{sf0001}/green_trips.parquet", "--yellow", f"{sf0001}/yellow_trips.parquet", "--output", out])
    want = monthly_revenue_raw(tables.green(spark, sf0001), tables.yellow(spark, sf0001))
    got = spark.read.parquet(out)
    assert got.count() == want.count()
    target = work_path(spark, "cli_raw")
    cli.main(["ingest-month", "--tables", sf0001, "--target", target, "--service", "yellow", "--trigger-date", "2024-03-01"])
    cli.main(["ingest-month", "--tables", sf0001, "--target", target, "--service", "yellow", "--month", "2024-03"])
    loaded = spark.read.parquet(f"{target}/yellow_tripdata")
    assert loaded.count() == tables.yellow(spark, sf0001).filter(F.col("source_file").contains("2024-03")).count()
