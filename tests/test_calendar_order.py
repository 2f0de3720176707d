from panelmend.plans.cleaning import clean_in_calendar_order
from tests.helpers import force_large_table_paths, assert_matches_sql


def test_skewed_customer_is_cleaned_in_calendar_order(spark, hostile_tables):
    with force_large_table_paths(spark):
        assert_matches_sql(
            clean_in_calendar_order(spark, hostile_tables),
            "clean_in_calendar_order",
            hostile_tables,
        )
