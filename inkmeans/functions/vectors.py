"""Column expressions over image vectors and labels.

Everything here is a built-in Spark expression, so it runs inside the JVM next
to the scan and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkmeans import DIM

# Validation reasons, in the order they are tested; a row gets the first that applies.
REASONS = ("null_features", "bad_size", "bad_index", "repeated_index", "bad_value")

MAX_INTENSITY = 255.0


def clean_label(label: Column) -> Column:
    """The delivered label as an int when it is a whole number 0..9, else null.

    Membership in an explicit list of doubles rejects NaN, 7.5, 10, -1 and null alike.
    """
    return F.when(label.isin([float(d) for d in range(10)]), label.cast("int"))


def sparse_reason(features: Column, dim: int = DIM) -> Column:
    """First failed check of a sparse image struct (size, indices, values), or null."""
    size = features.getField("size")
    idx = features.getField("indices")
    val = features.getField("values")
    bad_index = (
        idx.isNull()
        | val.isNull()
        | (F.size(idx) != F.size(val))
        | F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= dim))
    )
    repeated = F.size(F.array_distinct(idx)) != F.size(idx)
    bad_value = F.exists(
        val, lambda v: v.isNull() | F.isnan(v) | (v < 0.0) | (v > MAX_INTENSITY)
    )
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(size.isNull() | (size != dim), F.lit("bad_size"))
        .when(bad_index, F.lit("bad_index"))
        .when(repeated, F.lit("repeated_index"))
        .when(bad_value, F.lit("bad_value"))
    )


def vector_sum(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0), lambda acc, v: acc + v)


def vector_nonzero(vec: Column) -> Column:
    return F.size(F.filter(vec, lambda v: v != 0.0))


def first_nonzero(vec: Column) -> Column:
    """Value at the first non-zero position, null for an all-zero vector."""
    return F.element_at(F.filter(vec, lambda v: v != 0.0), 1)


def is_finite_vector(vec: Column, dim: int) -> Column:
    """True when the vector is non-null, has ``dim`` entries and all are finite."""
    return (
        vec.isNotNull()
        & (F.size(vec) == dim)
        & ~F.exists(vec, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    )
