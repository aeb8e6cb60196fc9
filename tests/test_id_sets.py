"""Sets of ids, looked up without moving the table; all rows are made up."""

import datetime as dt

import pytest
from builders import T0, bundle, lead

from funnelworks.functions.id_sets import id_set, marked
from funnelworks.plans import archive


@pytest.mark.parametrize("most", [100, 0])
def test_marks_exactly_the_ids_of_the_set(spark, most):
    ids = [0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 65_537, -1, -32_768, 10**15, None, 8]
    asked = sorted({i + d for i in ids if i is not None for d in (-1, 0, 1)}) + [None, 8]
    found = id_set(spark.createDataFrame([(i,) for i in ids], "x bigint"), most)
    assert found.packed == (most > 0)
    got = marked(spark.createDataFrame([(i, "row") for i in asked], "id bigint, text string"), "id", found, "hit").collect()
    assert sorted((r.id, r.hit) for r in got if r.id is not None) == sorted((i, i in ids) for i in asked if i is not None)
    assert [r.hit for r in got if r.id is None] == [False]


def test_archiving_moves_no_table_between_tasks(spark):
    t = bundle(spark, leads=[lead(1, status="Won"), lead(2)], production_jobs=[
        {"id": 1, "job_id": "PROD-001", "order_id": 5, "product_name": "x", "status": "Completed", "created_at": T0}])
    frames = archive.archive_closed_deals(t, T0 + dt.timedelta(days=366))
    for name in (*archive.CLOSED, *archive.LINES):
        for part in ("working", "archive"):
            assert "hashpartitioning" not in frames[f"{part}/{name}"]._jdf.queryExecution().executedPlan().toString(), name
    assert [r.id for r in frames["archive/leads"].collect()] == [1]
    assert [r.id for r in frames["archive/production_jobs"].collect()] == [1]
