import uuid

import pytest

from farebox.operators.quality import DataCheckError
from farebox.plans import landing
from farebox.session import work_path


def test_refused_lookup_files_leave_the_stored_rows(spark):
    root, table = work_path(spark, "lookups_test"), f"payments_{uuid.uuid4().hex[:8]}"

    def load(name, *rows):
        # made-up lookup rows
        spark.createDataFrame([("\n".join(["payment_type,description", *rows]),)], "value string").coalesce(1).write.text(f"{root}/{name}")
        found = landing.load_lookup(spark, f"{root}/{name}", "payment_types", table, f"{root}/table")
        return sorted(map(tuple, found.collect()))

    assert load("first", "1,Cash", "2,NA") == [(1, "Cash"), (2, "NA")]
    for name, row in (("repeated", "1,Card"), ("no_id", ",Card"), ("no_name", "3,")):
        with pytest.raises(DataCheckError):
            load(name, "1,Cash", row)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "Cash"), (2, "NA")]
    assert load("second", "5,New") == [(5, "New")]
