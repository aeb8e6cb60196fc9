"""Periods, labels, codes, search patterns and dense numbering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelworks.functions import numbers, periods
from funnelworks.plans.numbering import number_rows


def test_calendar_bounds():
    as_of = dt.datetime(2025, 5, 14, 15, 30)          # a Wednesday
    week = periods.calendar_bounds("Weekly", as_of)
    assert week.lower == dt.datetime(2025, 5, 12) and week.upper == dt.datetime(2025, 5, 15)
    assert periods.calendar_bounds("Quarterly", as_of).lower == dt.datetime(2025, 4, 1)
    assert periods.calendar_bounds("Yearly", as_of).lower == dt.datetime(2025, 1, 1)
    assert periods.calendar_bounds("Custom", as_of, "2025-01-01", None).everything
    assert periods.calendar_bounds("Daily", as_of).everything


def test_rolling_bounds():
    as_of = dt.datetime(2025, 5, 14, 15, 30)
    assert periods.rolling_bounds("Weekly", as_of).lower == as_of - dt.timedelta(days=7)
    assert periods.rolling_bounds("Weekly", as_of).upper is None
    custom = periods.rolling_bounds("Custom", as_of, "2025-01-01", "2025-01-31")
    assert (custom.lower, custom.upper) == (dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1))
    with pytest.raises(ValueError):
        periods.rolling_bounds("Daily", as_of)
    assert periods.rolling_bounds("Daily", as_of, otherwise="all").everything
    assert periods.rolling_bounds("Custom", as_of, None, None, otherwise="yearly").lower == \
        as_of - dt.timedelta(days=365)


def test_percentage_rounds_half_up_in_decimal(spark):
    row = spark.createDataFrame([(23, 160), (1, 0), (2, 3)], "p long, w long").select(
        numbers.percentage("p", "w").alias("x")).collect()
    assert [str(r.x) for r in row] == ["14.38", "0.00", "66.67"]


@pytest.mark.parametrize("value,crore,label", [
    (0, True, "₹0"), (999.4, True, "₹999"), (999.5, True, "₹1000"), (99999, True, "₹100.0K"),
    (1150, True, "₹1.2K"), (150000, True, "₹1.5L"), (37_812_345, True, "₹3.8Cr"), (37_812_345, False, "₹378.1L")])
def test_money_labels(spark, value, crore, label):
    df = spark.createDataFrame([(str(value),)], "v string").select(F.col("v").cast("decimal(22,2)").alias("v"))
    assert df.select(numbers.money_label("v", crore).alias("x")).first().x == label


def test_count_and_rate_labels(spark):
    df = spark.createDataFrame([(2500, 32.25), (999, 0.0)], "n long, c double")
    got = df.select(numbers.count_label("n").alias("a"), numbers.rate_label("c").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("2.5K", "32.3%"), ("999", "0.0%")]


def test_number_rows_equals_a_global_row_number(spark):
    seqs = [5, 3, 100, 7, 8, 42, 41, 1000, 2, 9]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r.seq: r.new_id for r in number_rows(df, ["seq"], 10, ranges=3).collect()}
    assert got == {s: 10 + i + 1 for i, s in enumerate(sorted(seqs))}
    assert number_rows(df.where("false"), ["seq"], 10).count() == 0


def test_numbering_spreads_rows_that_share_a_time(spark):
    # Made-up orders: all of one moment, but for one long before.
    df = spark.range(1, 401).selectExpr("id", "if(id = 7, 0, 1700000000) AS at").repartition(5)
    numbered = number_rows(df, [F.desc("at"), F.desc("id")], 0, ranges=4).withColumn("task", F.spark_partition_id())
    rows = sorted(numbered.collect(), key=lambda r: r.new_id)
    assert [r.new_id for r in rows] == list(range(1, 401))
    assert [r.id for r in rows] == [k for k in range(400, 0, -1) if k != 7] + [7]
    assert len({r.task for r in rows}) == 4 and [r.task for r in rows] == sorted(r.task for r in rows)


def test_previous_in_key_crosses_chunks(spark):
    from funnelworks.plans.numbering import previous_in_key
    rows = [("a", s, s * 10) for s in (1, 2, 5, 9, 13)] + [("b", 3, 7), ("b", 4, 8)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {(r.k, r.seq): r.prev for r in previous_in_key(df, "k", "seq", "v", "prev", width=3).collect()}
    assert got == {("a", 1): None, ("a", 2): 10, ("a", 5): 20, ("a", 9): 50, ("a", 13): 90,
                   ("b", 3): None, ("b", 4): 7}


def test_labels_round_once(spark):
    from decimal import Decimal

    from funnelworks.functions.numbers import money_label, rate_label
    df = spark.createDataFrame([(Decimal("104999.99"), 12.3499999999), (Decimal("104499999.00"), 12.35)], "v decimal(12,2), r double")
    assert [tuple(r) for r in df.select(money_label("v"), rate_label("r")).collect()] == [("₹1.0L", "12.3%"), ("₹10.4Cr", "12.4%")]


def test_only_one_whole_json_object_is_a_body(spark):
    from funnelworks.plans.requests import body_map
    # Damaged bodies made up for this test.
    bodies = ['{"a":1}', ' {"a":{"b":[1]}} ', '{}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}}', "{'a':1}", '{"a":', '[1]', '']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] is not None for r in df.select(body_map()).collect()] == [True] * 3 + [False] * 7


def test_followups_match_their_statement(spark, sf0001):
    from funnelworks.operators import views
    from oracle import assert_same_rows, duck
    assert_same_rows(views.run_pending_followups(spark, sf0001), duck(sf0001), views.PENDING_FOLLOWUPS_SQL)


def test_streams_read_a_folder_of_parts(spark, sf0001, tmp_path):
    from funnelworks.streaming import jobs as streams
    spark.read.parquet(f"{sf0001}/sales_orders.parquet").repartition(4).write.parquet(f"{tmp_path}/sales_orders.parquet")
    rows = lambda root: sorted(map(tuple, streams.run_stream_order_revenue_by_day(spark, root).collect()))
    assert rows(str(tmp_path)) == rows(sf0001) != []
