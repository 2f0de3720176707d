"""Panel operators applied to event data: a long, irregular time series of values per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from panelmend.functions.numbers import mask_non_finite
from panelmend.operators.outliers import MadRule
from panelmend.operators.panel import Panel, nulls_last
from panelmend.operators.repair import RepairRule, repair
from panelmend.plans import inputs

VALUE_RULE = RepairRule(MadRule(2, two_sided=True), fill_from_neighbours=True)


def repair_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backfill, each user's missing values and outliers in time order, and add a status column."""
    events_df = inputs.events(spark, data_dir).withColumns(
        {
            "value": mask_non_finite(col("value")),
            # Events have no unique key. This tiebreaker lets a large run of duplicates be split across tasks.
            "copy": monotonically_increasing_id(),
        }
    )
    order = [*nulls_last("ts", "event_id", "value"), "copy"]
    panel = Panel.of(
        events_df,
        ["user_id"],
        order,
        ["event_id", "value", col("value").alias("repaired")],
    )
    # A user's equal values are either all outliers or all kept, so only a kept value can equal its repaired value.
    status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("value").isNull(), "missing")
        .when(col("value") == col("repaired"), "kept")
        .otherwise("outlier")
    )
    repaired_df = repair(panel, {"repaired": VALUE_RULE}).rows()
    return repaired_df.select("event_id", "user_id", status.alias("status"), "repaired")
