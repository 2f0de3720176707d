"""Conversions between class labels, one-hot arrays and probability arrays, all using a given class order."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    element_at,
    lit,
    nullif,
)


def label_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of the label in `classes`, or null for an unknown label."""
    return (nullif(array_position(lit(list(classes)), label), lit(0)) - 1).cast("int")


def one_hot_label(label: Column, classes: Sequence[str]) -> Column:
    """One-hot encode the label as an array with one 0/1 indicator per class."""
    return array(*((label == name).cast("int") for name in classes))


def most_likely_class(probabilities: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest probability, breaking ties by class order."""
    position = array_position(probabilities, array_max(probabilities))
    return element_at(lit(list(classes)), position.cast("int"))


def is_tied(probabilities: Column) -> Column:
    """Return whether multiple classes share the highest probability."""
    below_max = array_remove(probabilities, array_max(probabilities))
    return array_size(probabilities) - array_size(below_max) > 1


def mean_squared_error(
    probabilities: Column, label: Column, classes: Sequence[str]
) -> Column:
    """Return the per-row mean squared error between the class probabilities and the one-hot target."""
    errors = [
        probabilities[index] - label.isin(name).cast("double")
        for index, name in enumerate(classes)
    ]
    return reduce(add, (error * error for error in errors)) / len(classes)
