"""Feeds that write the day first are found, and their sales move back to the right month."""

from datetime import datetime

from saleslake.plans.date_order import date_order_correction, date_orders

SCHEMA = ("transaction_id bigint, product_id bigint, price double, quantity double, transaction_date string, "
          "payment_status string, exported_at timestamp_ntz")


def _feed(spark, start, dates):
    # made-up sales, all exported on 20 January 2024
    rows = [(start + i, 1, 10.0, 1.0, d, "successful", datetime(2024, 1, 20)) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_feed_is_read_in_its_own_order(spark):
    feeds = {
        "day_first": _feed(spark, 1, ["13/01/2024", " 05/01/2024", "2024-01-02", "5-1-2024", "no date"]),
        "month_first": _feed(spark, 100, ["01/13/2024", "01/05/2024", "1/2/24"]),
    }
    dim = spark.createDataFrame([], "_ord bigint, product_id bigint, product_name string, category string, price double")
    orders = {(r.source, r.layout): r.day_first for r in date_orders(feeds).collect()}
    assert orders == {
        ("day_first", "1/2/2024"): True,
        ("day_first", "1-2-2024"): True,
        ("month_first", "1/2/2024"): False,
        ("month_first", "1/2/24"): False,
    }
    got = sorted(tuple(r) for r in date_order_correction(feeds, dim).collect())
    assert got == [(2024, 1, 5, 50.0, 7, 70.0), (2024, 5, 2, 20.0, 0, 0.0)]
