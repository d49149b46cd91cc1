import os

import pytest

from farebox.plans import accounting as a
from farebox.plans import dimensional as d
from farebox.streaming import rides as r
from tests.compare import assert_same, duck

CASES = [
    (a.run_monthly_service_share, a.MONTHLY_SERVICE_SHARE_SQL),
    (a.run_trace_trip_losses, a.TRACE_TRIP_LOSSES_SQL),
    (a.run_list_revised_revenue, a.LIST_REVISED_REVENUE_SQL),
    (r.run_reconcile_stream_with_log, r.RECONCILE_STREAM_WITH_LOG_SQL),
    (r.run_stream_unique_rides, r.STREAM_UNIQUE_RIDES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES)
def test_reports_match_reference_sql(spark, sf001, data_root, run, sql):
    for tables_dir in (sf001, os.path.join(data_root, "odd")):
        assert_same(run(spark, tables_dir), duck(tables_dir), sql)


def test_trips_missing_without_a_reason_are_an_error(spark, sf0001):
    fact = d.fact(spark, sf0001)
    raw = fact.select(*d.TRIP_KEY, "total_amount")
    with pytest.raises(a.LostTripsError):
        a.trace_trip_losses(raw, fact.where("pickup_location_id <> 132"))
