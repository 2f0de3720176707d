"""End-to-end pipeline from a directory of CSV files to predictions, in four resumable stages."""

import logging
import time
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.literals import create_literal_df
from panelmend.ml.training import TrainingOptions
from panelmend.plans import inputs
from panelmend.plans.cleaning import CLEANED, clean
from panelmend.plans.deliveries import LOADED, RECORD_KEY, load_delivery
from panelmend.plans.model_input import with_split
from panelmend.plans.modelling import (
    DEFAULT_OPTIONS,
    evaluate,
    export_test_predictions,
    labelled_records,
    train,
)
from panelmend.plans.schema import CLEANED_FIELDS, PREDICTION_HEADERS, RAW_FIELDS
from panelmend.sources.scratch import scratch_scope
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction

log = logging.getLogger(__name__)

STAGES = ("load", "clean", "train", "predict")

Shape = tuple[int, int]


class StagedRun:
    """A single pipeline run. All state from previous runs is read from the output directory.

    Each stage commits its output and completion status atomically. An interrupted stage commits nothing and is
    rerun from the start. `continuous` lists additional numeric model features. It is persisted with each stage, along
    with `options`. A run without an input directory falls back to the persisted value of either if it is omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: PathLike | None,
        input_dir: PathLike | None = None,
        options: TrainingOptions | None = None,
        continuous: Sequence[str] | None = None,
    ):
        self.store = Store(spark, output_dir)
        self._input_dir = input_dir
        metadata = self.store.snapshot().notes if input_dir is None else {}
        self.options = options or TrainingOptions(**metadata.get("options", {}))
        self._continuous = (
            metadata.get("continuous", ()) if continuous is None else continuous
        )
        self._run_no = 1 + max(
            (stage["run_no"] for stage in self._finished()), default=0
        )

    def resume(self, until: str = STAGES[-1]) -> None:
        """Run the pending stages up to and including `until`."""
        for stage in STAGES[len(self._finished()) : STAGES.index(until) + 1]:
            self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed, and reset all downstream stages to pending."""
        stage_index = STAGES.index(stage)
        upstream = self._finished()[:stage_index]
        if len(upstream) < stage_index:
            raise RuntimeError(
                f"Cannot {stage} before the {STAGES[stage_index - 1]} stage has finished"
            )
        stage_fn = (self._load, self._clean, self._train, self._predict)[stage_index]
        start_time = time.monotonic()
        with self.store.transaction() as output:
            result = {
                "stage": stage,
                "stage_no": stage_index + 1,
                "run_no": self._run_no,
            }
            result["n_rows"], result["n_columns"] = stage_fn(output)
            output.notes.update(
                stages=[*upstream, result],
                options=asdict(self.options),
                continuous=self._continuous,
            )
        message = "Finished the %(stage)s stage with %(n_rows)d rows and %(n_columns)d columns in %(seconds).1f s"
        log.info(message, {**result, "seconds": time.monotonic() - start_time})

    def status(self) -> DataFrame:
        """Return the completed stages, each with its run number and output shape."""
        schema = "stage string, stage_no int, run_no int, n_rows bigint, n_columns int"
        return create_literal_df(self.store.spark, self._finished(), schema)

    def _finished(self) -> list[dict]:
        return self.store.snapshot().notes.get("stages", [])

    def _load(self, output: Transaction) -> Shape:
        if self._input_dir is None:
            raise ValueError("The load stage needs an input folder")
        return load_delivery(self._input_dir, output), len(RAW_FIELDS)

    def _clean(self, output: Transaction) -> Shape:
        cleaned = output.replace(
            CLEANED, clean(output.read(LOADED), order=RECORD_KEY, keep=RECORD_KEY)
        )
        return cleaned.count(), len(CLEANED_FIELDS)

    def _train(self, output: Transaction) -> Shape:
        model = train(
            with_split(output.read(CLEANED), RECORD_KEY),
            RECORD_KEY,
            output,
            self.options,
            self._continuous,
        )
        evaluate(model, RECORD_KEY, output)
        return output.notes["n_train"], model.encoder.n_features

    def _predict(self, output: Transaction) -> Shape:
        export_test_predictions(output)
        return output.notes["n_test"], len(PREDICTION_HEADERS)


def predict_from_folder(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load, clean, train, evaluate and export predictions in one call, overwriting the results of previous runs.

    All accepted files form one dataset, ordered by file name. Returns the labelled records with their split
    and, for test rows, their prediction.
    """
    run = StagedRun(spark, output_dir, input_dir, options)
    for stage in STAGES:
        run.run_stage(stage)
    return labelled_records(run.store.snapshot(), RECORD_KEY)


def files_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: PathLike | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run `predict_from_folder` on the archived input files."""
    with scratch_scope():
        return predict_from_folder(
            spark, inputs.restore_archived_files(spark, data_dir), output_dir, options
        )


def resume_staged_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: PathLike | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load and clean the archived files in one run, then resume from the output directory to train and predict."""
    with scratch_scope():
        initial_run = StagedRun(
            spark, output_dir, inputs.restore_archived_files(spark, data_dir), options
        )
        initial_run.resume(until="clean")
    resumed_run = StagedRun(spark, initial_run.store.root)
    resumed_run.resume()
    return resumed_run.status()
