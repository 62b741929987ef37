"""Single-rule operators compose to the same result as the fused stages."""

from pyspark.sql import functions as F

from saleslake.operators import cleaning, enrich, privacy
from saleslake.operators.dedup import dedup_by_priority, dedup_exact, filter_successful
from saleslake.plans.fact import clean_transactions
from saleslake.sources.feeds import union_sources
from tests.fixtures import golden_inputs


def test_single_rules_rebuild_the_fact(spark):
    feeds, dim = golden_inputs(spark)
    df = union_sources(feeds)
    df = filter_successful(dedup_by_priority(dedup_exact(df)))
    df = cleaning.drop_invalid_dates(cleaning.parse_mixed_dates(df))
    df = cleaning.standardize_category(df)
    df = enrich.correct_product_name(df, dim)
    df = cleaning.standardize_city(cleaning.standardize_channel(df))
    df = enrich.drop_missing_price(enrich.impute_price(df, dim))
    df = cleaning.filter_valid_quantity(df)
    df = cleaning.standardize_payment(cleaning.normalize_discount(df))
    df = enrich.backfill_category(df, dim)
    df = privacy.mask_phone(privacy.mask_email(df))
    df = cleaning.add_calendar(cleaning.add_revenue(df))
    fused = clean_transactions(feeds, dim)
    assert df.columns == fused.columns
    assert df.exceptAll(fused).count() == 0 and fused.exceptAll(df).count() == 0


def test_custom_aliases(spark):
    df = spark.createDataFrame([(" Gadgets ",), ("toys",)], "category string")
    out = cleaning.standardize_category(df, {"gadgets": "Electronics"}).collect()
    assert [r.category for r in out] == ["Electronics", "Unknown"]
    pm = spark.createDataFrame([("upi",), ("paytm",)], "payment_method string")
    got = [r.payment_method for r in cleaning.standardize_payment(pm, {"Paytm": "PayTM"}).collect()]
    assert got == ["Upi", "PayTM"]
    assert cleaning.add_calendar(spark.createDataFrame([(None,)], "transaction_date timestamp_ntz")).select(F.col("month_name")).first()[0] is None
