"""Pages concatenate to the whole list; paging arguments are checked."""

import os

import pytest

from funnelworks.operators import views


def test_pages_concatenate_to_the_full_list(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    full = [r.id for r in views.run_list_orders(spark, root, range_=None).collect()]
    paged = []
    for page in range(1, len(full) // 50 + 2):
        paged += [r.id for r in views.run_list_orders(spark, root, range_=None, page=page, limit=50).collect()]
    assert paged == full
    summary = views.run_page_summary(spark, root, "list_orders", 2, 50).first()
    assert (summary.total, summary.pages) == (len(full), -(-len(full) // 50))


def test_bad_paging_is_an_error(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(ValueError):
        views.run_list_leads(spark, root, page=0, limit=10)
    with pytest.raises(ValueError):
        views.run_list_jobs(spark, root, limit=0)
