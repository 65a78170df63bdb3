"""Nearest-centroid land cover models that classify pixels by their band values.

A model is a table with one row per class: ``class_id`` and the centre's value in each band. Centres
are computed from integer sums, so the model is deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, materialize_with_stats, aggregate_by
from landlattice.functions.sql import double

Centres = dict[int, Sequence[float]]

# Bin count range for the histogram that initializes clustering. Nearly uniform pixels may produce fewer bins.
_FEWEST_BINS, _MOST_BINS = 128, 4096
_NUM_RESTARTS = 24
# Clustering stops when an iteration reduces the squared error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def classify_pixels(
    pixels: DataFrame, centres: Centres, bands: Sequence[str], output: str
) -> DataFrame:
    """Add the class ID of the nearest centre, breaking ties by lowest ID."""
    scores = {
        class_id: " + ".join(
            [
                double(np.dot(centre, centre)),
                *(f"{double(-2 * c)} * {band}" for c, band in zip(centre, bands)),
            ]
        )
        for class_id, centre in sorted(centres.items())
    }
    if len(scores) < 2:
        return with_columns(pixels, **{output: f"int({next(iter(scores), 'NULL')})"})
    cases = " ".join(
        f"WHEN {score} THEN {class_id}" for class_id, score in scores.items()
    )
    return with_columns(
        pixels, **{output: f"CASE least({', '.join(scores.values())}) {cases} END"}
    )


def build_model_table(
    spark: SparkSession, centres: Centres, bands: Sequence[str]
) -> DataFrame:
    rows = ", ".join(
        f"struct({class_id}, {', '.join(map(double, centre))})"
        for class_id, centre in centres.items()
    )
    fields = ", ".join(["class_id: int", *(f"{band}: double" for band in bands)])
    return spark.sql(f"SELECT inline(CAST(array({rows}) AS ARRAY<STRUCT<{fields}>>))")


def collect_centres(model: DataFrame, bands: Sequence[str]) -> Centres:
    return {
        class_id: centre
        for class_id, *centre in model.select("class_id", *bands).collect()
    }


def compute_class_means(
    pixels: DataFrame, label: str, bands: Sequence[str]
) -> DataFrame:
    """Fit a minimum-distance classifier by computing the band means and pixel count for each label."""
    means = {band: f"sum({band}) / count(1)" for band in bands}
    return aggregate_by(
        with_columns(pixels, class_id=label), ["class_id"], **means, pixels="count(1)"
    )


def fit_kmeans(
    pixels: DataFrame, bands: Sequence[str], num_clusters: int, seed: int = 0
) -> Centres:
    """Fit k-means on all pixels. ``pixels`` is scanned several times, so it should be materialized.

    Lloyd iterations run on Spark, initialized from the best of many restarts on a bounded histogram of all
    pixels. Unlike a sample, the histogram cannot miss rare outliers. One or two iterations then suffice.
    """
    points, weights = _compute_histogram(pixels, bands)
    if not len(points):
        return {}
    rng = np.random.default_rng(seed)
    error, initial_centres = min(
        (
            _run_weighted_kmeans(points, weights, num_clusters, rng)
            for _ in range(_NUM_RESTARTS)
        ),
        key=lambda run: run[0],
    )
    centres = dict(enumerate(sorted(initial_centres.tolist())))
    while True:
        class_means = compute_class_means(
            classify_pixels(pixels, centres, bands, "_nearest"), "_nearest", bands
        ).collect()
        new_centres = {
            row.class_id: [row[band] for band in bands] for row in sorted(class_means)
        }
        error_reduction = sum(
            row.pixels
            * np.square(
                np.subtract(new_centres[row.class_id], centres[row.class_id])
            ).sum()
            for row in sorted(class_means)
        )
        centres |= new_centres
        if error_reduction <= _CONVERGENCE_TOLERANCE * error:
            return centres


def _compute_histogram(
    pixels: DataFrame, bands: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band means and pixel count for each non-empty bin in band space."""
    bin_columns = [f"_bin_{band}" for band in bands]

    def aggregate_bins(df: DataFrame, source_columns: Sequence[str], shift_bits: int):
        binned = with_columns(
            df,
            **{
                name: f"shiftright({source}, {shift_bits})"
                for name, source in zip(bin_columns, source_columns)
            },
        )
        return materialize_with_stats(
            aggregate_by(
                binned,
                bin_columns,
                **{name: f"sum({name})" for name in ("_pixels", *bands)},
            )
        )

    for shift_bits in (8, 6, 4, 2, 0):
        histogram = aggregate_bins(with_columns(pixels, _pixels="1"), bands, shift_bits)
        if histogram.rows >= _FEWEST_BINS:
            break
    while histogram.rows > _MOST_BINS:
        histogram = aggregate_bins(histogram.df, bin_columns, 1)
    totals = np.array(
        sorted(histogram.df.select("_pixels", *bands).collect()), float
    ).reshape(-1, len(bands) + 1)
    return totals[:, 1:] / totals[:, :1], totals[:, 0]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng
) -> tuple[float, np.ndarray]:
    """Return the squared error and centres of one weighted k-means++ run (Arthur and Vassilvitskii, 2007)."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            np.square(point_values[:, None] - centre_values)
            for point_values, centre_values in zip(points.T, centres.T)
        )

    centres, sampling_weights = points[:0], weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * compute_squared_distances(centres).min(axis=1)
    error = np.inf
    while (
        new_error := weights
        @ (sq_distances := compute_squared_distances(centres)).min(axis=1)
    ) < error * (1 - 1e-4):
        error = new_error
        member_weights = (
            sq_distances.argmin(axis=1) == np.arange(len(centres))[:, None]
        ) * weights
        non_empty = member_weights.any(axis=1)
        centres[non_empty] = (
            member_weights[non_empty]
            @ points
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )
    return error, centres
