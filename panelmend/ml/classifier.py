"""A trained neural network classifier and the feature encoder needed to score new data."""

import io
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
)

from panelmend.functions.classes import most_likely_class
from panelmend.ml.network import Inputs, Network, count_parameters
from panelmend.ml.training import Epoch, TrainingOptions, train_network
from panelmend.operators.encoding import (
    ACTIVE_FEATURES,
    Ranges,
    Vocabulary,
    fit_ranges,
    min_max_scale,
)
from panelmend.sources.store import Snapshot, Transaction

MODEL = "model"
VOCABULARY = "vocabulary"
SCALED_FEATURES = "scaled_features"

# The weights are broadcast, so each Python worker holds a copy. With 512 first-layer units, each input takes 2 KB.
MODEL_LIMIT_SETTING = "spark.panelmend.maxModelBytes"
DEFAULT_MODEL_LIMIT = 2**30


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes the model input as one-hot categorical features followed by any scaled continuous features."""

    vocabulary: Vocabulary
    ranges: Ranges

    @classmethod
    def fit(
        cls, df: DataFrame, categorical: Sequence[str], continuous: Sequence[str] = ()
    ) -> "FeatureEncoder":
        return cls(Vocabulary.fit(df, categorical), fit_ranges(df, continuous))

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FeatureEncoder":
        entries = snapshot.read(VOCABULARY)
        metadata = snapshot.notes["encoder"]
        return cls(
            Vocabulary(tuple(metadata["features"]), entries, metadata["n_categories"]),
            metadata["ranges"],
        )

    def save(self, transaction: Transaction) -> None:
        """Save the encoder, overwriting any previous encoder and removing the model trained with it."""
        transaction.forget(MODEL)
        transaction.replace(VOCABULARY, self.vocabulary.entries)
        features = list(self.vocabulary.features)
        size = self.vocabulary.size
        transaction.notes["encoder"] = {
            "features": features,
            "n_categories": size,
            "ranges": self.ranges,
        }

    @property
    def n_features(self) -> int:
        return self.vocabulary.size + len(self.ranges)

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add `active_features` and, if there are continuous features, `scaled_features` with nulls filled with 0."""
        encoded_df = self.vocabulary.encode(df, keys)
        if not self.ranges:
            return encoded_df
        values = (
            coalesce(value, lit(0.0)) for value in min_max_scale(self.ranges).values()
        )
        return encoded_df.withColumn(SCALED_FEATURES, array(*values))

    def sparse_input(self) -> tuple[Column, Column]:
        """Return the indexes and values of a transformed row's sparse input vector."""
        indexes = col(ACTIVE_FEATURES)
        values = array_repeat(lit(1.0), array_size(ACTIVE_FEATURES))
        if self.ranges:
            indexes = concat(
                indexes, lit(list(range(self.vocabulary.size, self.n_features)))
            )
            values = concat(values, SCALED_FEATURES)
        return indexes.alias("indexes"), values.cast("array<float>").alias("values")


@dataclass(frozen=True)
class Classifier:
    encoder: FeatureEncoder
    classes: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        encoder: FeatureEncoder,
        classes: Sequence[str],
        options: TrainingOptions,
    ) -> tuple["Classifier", list[Epoch]]:
        """Train on rows transformed by `encoder`. Each row needs a `label_index` into `classes`."""
        check_model_size(
            encoded_df.sparkSession,
            (encoder.n_features, *options.hidden_layers, len(classes)),
        )
        train_df = encoded_df.select(*encoder.sparse_input(), "label_index")
        network, history = train_network(
            train_df, encoder.n_features, len(classes), options
        )
        return cls(encoder, tuple(classes), network), history

    @staticmethod
    def is_saved(snapshot: Snapshot) -> bool:
        return MODEL in snapshot

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Classifier":
        require_model(snapshot)
        folder = snapshot.folder(MODEL)
        meta = json.loads((folder / "network.json").read_bytes())
        parameters = np.load(io.BytesIO((folder / "parameters.npy").read_bytes()))
        return cls(
            FeatureEncoder.load(snapshot),
            tuple(meta["classes"]),
            Network(tuple(meta["sizes"]), parameters),
        )

    def save(self, transaction: Transaction) -> None:
        """Save the weights and class order. The encoder must be saved separately to the same store."""
        folder = transaction.replace_folder(MODEL)
        buffer = io.BytesIO()
        np.save(buffer, self.network.parameters)
        (folder / "parameters.npy").publish(buffer.getvalue())
        (folder / "network.json").publish(
            json.dumps({"classes": self.classes, "sizes": self.network.sizes}).encode()
        )

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Encode and score `df`, which must contain the feature columns and be unique by `keys`."""
        return self.score(self.encoder.transform(df, keys))

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add `probabilities`, in class order, and `predicted`, the most likely class."""
        layer_sizes = self.network.sizes
        broadcast_parameters = self._shared_parameters

        @arrow_udf("array<double>")
        def predict_proba(indexes: pa.Array, values: pa.Array) -> pa.Array:
            unique_inputs, inverse_indexes = Inputs.from_arrow(
                indexes, values
            ).distinct()
            used_features, inputs = unique_inputs.renumbered()
            # Use double precision so that a row's position in the batch does not affect its result.
            network = Network(layer_sizes, broadcast_parameters.value).restricted_to(
                used_features, np.float64
            )
            probs = network.probabilities(inputs)[inverse_indexes].ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, layer_sizes[-1], dtype=np.int32), probs
            )

        scored_df = encoded_df.withColumn(
            "probabilities", predict_proba(*self.encoder.sparse_input())
        )
        return scored_df.withColumn(
            "predicted", most_likely_class(col("probabilities"), self.classes)
        )

    @cached_property
    def _shared_parameters(self) -> Broadcast:
        spark = self.encoder.vocabulary.entries.sparkSession
        check_model_size(spark, self.network.sizes)
        return spark.sparkContext.broadcast(self.network.parameters)


def check_model_size(spark: SparkSession, sizes: Sequence[int]) -> None:
    """Raise ValueError if a network with these layer sizes exceeds the session's model size limit."""
    n_bytes = 4 * count_parameters(sizes)
    limit = int(spark.conf.get(MODEL_LIMIT_SETTING, str(DEFAULT_MODEL_LIMIT)))
    if n_bytes > limit:
        raise ValueError(
            f"A network of {sizes[0]} inputs takes {n_bytes} bytes; {MODEL_LIMIT_SETTING} allows {limit}"
        )


def require_model(snapshot: Snapshot) -> None:
    if not Classifier.is_saved(snapshot):
        raise RuntimeError(
            "No model has been trained in this output folder; train one first"
        )
