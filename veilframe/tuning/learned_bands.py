"""Learn bands that minimise information loss, using one-dimensional k-means with an error bound.

Spark aggregates the column into a histogram of at most a few thousand bins, and dynamic
programming merges adjacent bins optimally. Bins are then refined until the within-bin squared
error is under 0.1% of the total. By the triangle inequality, the result is then within 7% of the
optimum.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, var_pop, when
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from veilframe.errors import raise_if_invalid
from veilframe.functions.columns import column
from veilframe.plans.rules import Bucket
from veilframe.plans.settings import min_value_errors

_WITHIN_BIN_ERROR_TOLERANCE = 0.001
_BINS_SPLIT_PER_PASS = 16
_NEW_BINS_PER_PASS = 1024


@dataclass(frozen=True, order=True)
class Band:
    """A range of values with their mean, count and sum of squared deviations from the mean."""

    lowest: float
    highest: float
    centre: float
    records: int
    error: float


def learn_bands(df: DataFrame, col_name: str, bands: int) -> list[Band]:
    """Fit ascending bands to a column's finite values, with at most one band per distinct value."""
    raise_if_invalid("band learning", min_value_errors(1, bands=bands))
    value = column(col_name).cast("double")
    values_df = df.select(value.alias("value")).where(F.abs("value") < float("inf"))

    bins = _compute_histogram(values_df, lit(True))
    while True:
        best = _merge_bins_optimally(bins, bands)
        if sum(b.error for b in bins) <= _WITHIN_BIN_ERROR_TOLERANCE * sum(
            b.error for b in best
        ):
            return best
        by_error = sorted(bins, key=lambda bin_: bin_.error, reverse=True)
        to_split = [bin_ for bin_ in by_error[:_BINS_SPLIT_PER_PASS] if bin_.error > 0]
        bins = sorted(
            by_error[len(to_split) :]
            + _compute_histogram(values_df, _sub_bin_index(to_split))
        )


def to_bucket_rule(bands: Sequence[Band], dtype: DataType) -> Bucket:
    """Convert bands to a `Bucket` rule for a `dtype` column, labelling each band with its mean."""
    upper, labels = bands[-1].highest, [band.centre for band in bands]
    if isinstance(dtype, FloatType | DoubleType):
        float_type = np.float32 if isinstance(dtype, FloatType) else np.float64
        upper = float(np.nextafter(float_type(upper), float_type("inf")))
    else:
        scale = 0 if isinstance(dtype, IntegralType) else dtype.scale
        upper = max(
            round(upper + 10**-scale, scale), float(np.nextafter(upper, np.inf))
        )
        labels = [round(label, scale) for label in labels]
    return Bucket([*(band.lowest for band in bands), upper], labels)


def _sub_bin_index(bins: Sequence[Band]) -> Column:
    """Return the index of each value's equal-width sub-bin, or null for values outside `bins`."""
    value = col("value")
    num_sub_bins = _NEW_BINS_PER_PASS // len(bins)
    return coalesce(
        *(
            when(
                value.between(bin_.lowest, bin_.highest),
                floor(
                    (value - bin_.lowest) / (bin_.highest - bin_.lowest) * num_sub_bins
                )
                + index * (num_sub_bins + 1),
            )
            for index, bin_ in enumerate(bins)
        )
    )


def _compute_histogram(values_df: DataFrame, bin_expr: Column) -> list[Band]:
    binned = (
        values_df.withColumn("bin", bin_expr).where("bin IS NOT NULL").groupBy("bin")
    )
    agg_funcs = (F.min, F.max, avg, F.count, var_pop)
    rows = (
        binned.agg(*(agg_func("value") for agg_func in agg_funcs)).drop("bin").collect()
    )
    return [
        Band(
            low,
            high,
            min(max(mean, low), high),
            count,
            variance * count if low < high else 0.0,
        )
        for low, high, mean, count, variance in rows
    ]


def _merge_bins_optimally(bins: Sequence[Band], bands: int) -> list[Band]:
    if len(bins) <= bands:
        return list(bins)
    centres = np.array([bin_.centre for bin_ in bins])
    weights = np.array([bin_.records for bin_ in bins], dtype=float)

    # min_error[b, j] is the minimum error of grouping the first j bins into b bands;
    # band_start[b, j] is the index of the first bin in the last of those bands.
    min_error = np.full((bands + 1, len(bins) + 1), np.inf)
    min_error[0, 0] = 0.0
    band_start = np.zeros(min_error.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        # Measure from the band's last bin to avoid catastrophic cancellation in tight clusters.
        distances = centres[:end] - centres[end - 1]
        total_weight, first_moment, second_moment = (
            np.cumsum((weights[:end] * distances**power)[::-1])[::-1]
            for power in range(3)
        )
        costs = min_error[:-1, :end] + (second_moment - first_moment**2 / total_weight)
        min_error[1:, end], band_start[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries = [len(bins)]
    for band in range(bands, 0, -1):
        boundaries.insert(0, band_start[band, boundaries[0]])
    return [_merge_bins(bins[start:end]) for start, end in pairwise(boundaries)]


def _merge_bins(bins: Sequence[Band]) -> Band:
    lowest, highest = bins[0].lowest, bins[-1].highest
    records = sum(bin_.records for bin_ in bins)
    centre = (
        lowest + sum((bin_.centre - lowest) * bin_.records for bin_ in bins) / records
    )
    error = sum(
        bin_.error + bin_.records * (bin_.centre - centre) ** 2 for bin_ in bins
    )
    return Band(lowest, highest, centre, records, error)
