"""Global ranks against counting by hand."""

from saleslake.operators.ranking import count_greater_than, count_less_than


def test_ranks_equal_counting(spark):
    values = [7, 3, 3, None, -2, 7, 7, 10] + list(range(100, 400, 3))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(5)
    got = {r.id: (r.less, r.more) for r in count_greater_than(count_less_than(df, "v", "less"), "v", "more").collect()}
    known = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == ((None, None) if v is None else (sum(x < v for x in known), sum(x > v for x in known)))
