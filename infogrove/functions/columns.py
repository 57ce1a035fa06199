"""Scalar column expressions: impurity, tie-break keys and tree routing.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions, so
the operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gains are compared after rounding to this many decimals, so that values which
# differ only by floating-point noise tie and fall to the documented tie-break.
GAIN_DECIMALS = 12


def plogp(p: Column) -> Column:
    """``p * log2(p)``, taken as 0 when ``p <= 0``."""
    return F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))


def safe_share(part: Column, whole: Column) -> Column:
    """``part / whole``, or 0 when ``whole`` is 0."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def binary_entropy(zeros: Column, ones: Column) -> Column:
    """Entropy in bits of a side holding class weights ``zeros`` and ``ones``.

    An empty side has entropy 0.  Adding 0.0 turns the ``-0.0`` of a pure side
    into ``0.0``.
    """
    total = zeros + ones
    return -(plogp(safe_share(zeros, total)) + plogp(safe_share(ones, total))) + F.lit(0.0)


def split_entropy(left_zeros: Column, left_ones: Column,
                  right_zeros: Column, right_ones: Column) -> Column:
    """Weighted entropy after a split: ``(W_L*H_L + W_R*H_R) / (W_L + W_R)``.

    Null when the total weight is 0.
    """
    w_left = left_zeros + left_ones
    w_right = right_zeros + right_ones
    weighted = (w_left * binary_entropy(left_zeros, left_ones)
                + w_right * binary_entropy(right_zeros, right_ones))
    return F.try_divide(weighted, w_left + w_right) + F.lit(0.0)


def gain_key(gain: Column) -> Column:
    """The gain as compared when choosing a split."""
    return F.round(gain, GAIN_DECIMALS)


def normalized_value(x: Column) -> Column:
    """A feature value with ``-0.0`` folded into ``0.0``."""
    return F.when(x == 0.0, F.lit(0.0)).otherwise(x)


def feature_at(features: Column, index: Column) -> Column:
    """``features[index]`` (0-based), or null when the array is null, too short,
    or the index is negative."""
    return F.when(index >= 0, F.try_element_at(features, index + F.lit(1)))


def go_right(value: Column, threshold: Column) -> Column:
    """True when a row goes to the right child: ``value > threshold``.

    A missing (null) or NaN value goes left, as does a value equal to the
    threshold.  Spark orders NaN above every number, hence the explicit test.
    """
    return F.coalesce(~F.isnan(value) & (value > threshold), F.lit(False))
