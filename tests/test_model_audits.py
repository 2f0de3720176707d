import math

from panelmend.plans import inputs
from panelmend.plans.model_audits import (
    evaluate_on_unseen_customers,
    feature_drift,
    split_leakage,
)
from panelmend.plans.model_input import train_test_split, with_customer_split
from panelmend.plans.schema import CATEGORICAL_FEATURES, CLASSES
from panelmend.sources.store import Store
from tests import made_up
from tests.helpers import assert_same_rows, accuracy_over_baseline, run_reference_sql


def test_split_leakage_matches_brute_force_search(spark, hostile_tables):
    split_by_row_no = dict(
        train_test_split(spark, hostile_tables).select("row_no", "split").collect()
    )
    columns, rows = run_reference_sql("clean_credit_records", hostile_tables)
    records = [dict(zip(columns, row)) for row in rows]
    for record in records:
        record["model_input"] = [
            "Unknown" if record[name] is None else record[name]
            for name in CATEGORICAL_FEATURES
        ]
    train_rows, test_rows = (
        [row for row in records if split_by_row_no.get(row["row_no"]) == split]
        for split in ("train", "test")
    )

    expected = []
    for key in ("id", "customer_id", "model_input"):
        train_values = [row[key] for row in train_rows if row[key] is not None]
        n_leaked = sum(row[key] in train_values for row in test_rows)
        expected.append((key, len(test_rows), n_leaked, n_leaked / len(test_rows)))
    assert_same_rows(split_leakage(spark, hostile_tables), expected)


def test_customer_split_holds_out_one_fifth_of_customers_without_overlap(
    spark, hostile_tables
):
    rows = with_customer_split(inputs.credit_records(spark, hostile_tables)).collect()
    train_ids, test_ids = (
        {row.customer_id for row in rows if row.split == split}
        for split in ("train", "test")
    )
    assert None in train_ids and not train_ids & test_ids
    assert len(test_ids) == math.ceil((len(train_ids) - 1 + len(test_ids)) / 5)
    assert all(
        (row.split == "unlabelled") == (row.credit_score not in CLASSES) for row in rows
    )


def test_model_beats_majority_class_baseline_on_unseen_customers(
    spark, medium_tables, tmp_path
):
    confusion_cells = evaluate_on_unseen_customers(
        spark, medium_tables, tmp_path
    ).collect()
    snapshot = Store(spark, tmp_path).snapshot()
    records_df = inputs.credit_records(spark, medium_tables)
    train_df, test_df = (
        records_df.join(snapshot.read(name), "row_no", "semi")
        for name in ("train_set", "test_predictions")
    )
    assert train_df.join(test_df, "customer_id", "semi").isEmpty()
    assert (
        sum(cell.n for cell in confusion_cells)
        == confusion_cells[0].n_test
        == test_df.count()
    )
    assert (
        accuracy_over_baseline(
            snapshot.read("test_predictions").select("actual", "predicted")
        )
        > 0.05
    )


def test_drift_is_zero_for_equal_distributions_and_counts_new_categories(
    spark, tmp_path
):
    def make_rows(sequence_column, occupations):
        return [
            {
                sequence_column: n,
                "customer_id": "C",
                "occupation": occupation,
                "credit_mix": "Good",
            }
            for n, occupation in enumerate(occupations)
        ]

    records = make_rows("row_no", ["Cook", "Cook"])
    feed = make_rows("feed_no", ["Cook", "Cook", "Cook", "Pilot"])
    drift_df = feature_drift(
        spark,
        made_up.write_tables(
            tmp_path, credit_records=records, credit_feed=feed + feed[-1:]
        ),
    )
    expected_psi = -0.25 * math.log(0.75) + (0.25 - 1e-4) * math.log(0.25 / 1e-4)
    zero_drift_rows = [
        (feature, 0, 0.0, 0.0)
        for feature in CATEGORICAL_FEATURES
        if feature != "occupation"
    ]
    assert_same_rows(
        drift_df, [("occupation", 1, 0.25, expected_psi), *zero_drift_rows]
    )
