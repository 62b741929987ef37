"""Chances of the next purchase: learned from the past only, and better than one number for all."""

import os
from datetime import datetime, timedelta

from saleslake import jobs
from saleslake.operators.next_purchase import customer_next_purchase

START = datetime(2022, 1, 1)


def _sales(spark, rows):
    return spark.createDataFrame([(c, START + timedelta(days=d)) for c, d in rows], "customer_id bigint, transaction_date timestamp_ntz")


def test_regular_customers_are_likelier_to_return(spark):
    # made-up history: 1 to 30 buy every month, 31 to 60 bought once in the first year
    rows = [(c, d) for c in range(1, 31) for d in range(c % 7, 1000, 30)] + [(c, 7 * c) for c in range(31, 61)]
    rows += [(None, 3), (99, 999), (99, 999)]
    got = {r.customer_id: r for r in customer_next_purchase(_sales(spark, rows)).collect()}
    assert len(got) == 61 and got[99].past_probability is None and got[99].bought
    assert min(got[c].probability for c in range(1, 31)) > 0.8 > 0.2 > max(got[c].probability for c in range(31, 61))
    assert all(got[c].bought == (c < 31) for c in range(1, 61))


def test_backtest_does_not_see_what_came_after(spark):
    rows = [(c, d) for c in range(1, 31) for d in range(c, 900, 10 + c)]
    some = customer_next_purchase(_sales(spark, rows + [(1, 989)])).collect()
    more = customer_next_purchase(_sales(spark, rows + [(c, 950) for c in range(1, 20)] + [(1, 989)])).collect()
    past = lambda found: {r.customer_id: r.past_probability for r in found}
    assert past(some) == past(more) and some != more


def test_few_or_no_sales(spark):
    assert customer_next_purchase(_sales(spark, [(None, 1)])).collect() == []
    assert [tuple(r) for r in customer_next_purchase(_sales(spark, [(5, 1)])).collect()] == [(5, 0.5, None, True)]


def test_estimates_beat_one_share_for_all(spark, data_root):
    rows = [r for r in jobs.customer_next_purchase(spark, os.path.join(data_root, "sf0.01")).collect() if r.past_probability is not None]
    share = sum(r.bought for r in rows) / len(rows)
    assert sum((r.past_probability - r.bought) ** 2 for r in rows) / len(rows) < share * (1 - share)
