"""The eight window features, computed for a whole Arrow batch at once.

Windows of one batch are stacked into a (rows x W) matrix and every feature
is a vectorised NumPy reduction over it; only the peak frequency needs a
transform (one real FFT per batch). The energy uses Parseval's identity,
which equals the sum of the squared one-sided magnitudes:

    even W:  (W·Σx² + (Σx)² + (Σ(-1)^i·x_i)²) / 2
    odd W:   (W·Σx² + (Σx)²) / 2

A window holding a NaN gets NULL for all eight features; a constant window
has standard deviation 0 and NULL kurtosis.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vibrascope.schemas import FEATURES

# Added to the RMS before dividing, so a silent window has crest factor 0.
CREST_EPSILON = 1e-10
# Windows per NumPy pass, whatever the Arrow batch size: 1,024 windows of
# 2,048 doubles is 16 MB, plus the same again for the spectrum.
KERNEL_ROWS = 1024


def window_matrix(samples: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stack a list array of equal-length windows into a matrix.

    Returns the matrix and a mask of rows that are NULL or of another length
    (those rows get NULL features).
    """
    if isinstance(samples, pa.ChunkedArray):
        samples = samples.combine_chunks()
    n = len(samples)
    lengths = samples.value_lengths().to_numpy(zero_copy_only=False)
    lengths = np.where(np.isnan(lengths.astype(float)), 0, lengths).astype(np.int64)
    valid = ~np.asarray(samples.is_null().to_numpy(zero_copy_only=False))
    width = int(np.bincount(lengths[valid]).argmax()) if valid.any() else 0
    good = valid & (lengths == width) & (width > 0)
    matrix = np.zeros((n, max(width, 1)), dtype=np.float64)
    if good.any():
        offsets = samples.offsets.to_numpy()
        values = samples.values.to_numpy(zero_copy_only=False)
        if good.all() and offsets[-1] - offsets[0] == n * width:
            matrix = values[offsets[0]:offsets[-1]].reshape(n, width).astype(np.float64)
        else:
            for i in np.flatnonzero(good):
                matrix[i] = values[offsets[i]:offsets[i] + width]
    return matrix, ~good


class _Statistics:
    """Features of each row of ``x``, each computed when it is first asked for."""

    def __init__(self, x: np.ndarray, fs: float):
        self._x, self._fs = x, fs

    @cached_property
    def mean(self) -> np.ndarray:
        return self._x.mean(axis=1)

    @cached_property
    def _squares(self) -> np.ndarray:
        centred = self._x - self.mean[:, None]
        return centred * centred

    @cached_property
    def _variance(self) -> np.ndarray:
        constant = self._x.max(axis=1) == self._x.min(axis=1)
        return np.where(constant, 0.0, self._squares.mean(axis=1))

    @cached_property
    def std(self) -> np.ndarray:
        return np.sqrt(self._variance)

    @cached_property
    def kurtosis(self) -> np.ndarray:
        m4 = (self._squares * self._squares).mean(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self._variance > 0, m4 / (self._variance * self._variance) - 3.0, np.nan)

    @cached_property
    def _sum_of_squares(self) -> np.ndarray:
        return (self._x * self._x).sum(axis=1)

    @cached_property
    def rms(self) -> np.ndarray:
        return np.sqrt(self._sum_of_squares / self._x.shape[1])

    @cached_property
    def peak(self) -> np.ndarray:
        return np.abs(self._x).max(axis=1)

    @cached_property
    def crest_factor(self) -> np.ndarray:
        return self.peak / (self.rms + CREST_EPSILON)

    @cached_property
    def peak_freq(self) -> np.ndarray:
        return np.abs(np.fft.rfft(self._x, axis=1)).argmax(axis=1) * (self._fs / self._x.shape[1])

    @cached_property
    def spectral_energy(self) -> np.ndarray:
        x, w, total = self._x, self._x.shape[1], self._x.sum(axis=1)
        energy = w * self._sum_of_squares + total * total
        if w % 2 == 0:
            alternating = x[:, 0::2].sum(axis=1) - x[:, 1::2].sum(axis=1)
            energy = energy + alternating * alternating
        return energy / 2.0


def compute_features(x: np.ndarray, fs: float, features: Sequence[str] = FEATURES) -> dict[str, np.ndarray]:
    """The named features of each row of ``x`` (NaN where undefined), and no others."""
    found = _Statistics(x, fs)
    return {name: getattr(found, name) for name in features}


def feature_arrays(samples: pa.Array, fs: float, features: Sequence[str] = FEATURES) -> list[pa.Array]:
    """Arrow arrays of the named features of a list array of windows."""
    x, null_rows = window_matrix(samples)
    bad = null_rows | np.isnan(x).any(axis=1)
    x = np.where(bad[:, None], 0.0, x)
    out = []
    for v in compute_features(x, fs, features).values():
        out.append(pa.array(v, type=pa.float64(), mask=bad | np.isnan(v)))
    return out


def magnitude_arrays(samples: pa.Array) -> pa.Array:
    """One-sided DFT magnitudes of each window as a list array; a window
    holding a NaN gets NULL magnitudes in every bin."""
    x, null_rows = window_matrix(samples)
    bad = null_rows | np.isnan(x).any(axis=1)
    x = np.where(bad[:, None], 0.0, x)
    mags = np.abs(np.fft.rfft(x, axis=1))
    bins = mags.shape[1]
    offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * bins)
    values = pa.array(mags.ravel(), pa.float64(), mask=np.repeat(bad, bins))
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(null_rows))


def _replace_column(schema: T.StructType, drop: str, add: list[T.StructField]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != drop] + add)


def with_features(windows: DataFrame, fs: float, samples_col: str = "samples",
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the window arrays in ``samples_col`` by the named features (all eight by default).

    Runs as one Arrow-batched pass; other columns pass through unchanged.
    """
    out_schema = _replace_column(
        windows.schema, samples_col,
        [T.StructField(f, T.DoubleType(), True) for f in features])
    keep = [f.name for f in windows.schema.fields if f.name != samples_col]

    def task(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, KERNEL_ROWS):
                batch = whole.slice(start, KERNEL_ROWS)
                cols = [batch.column(c) for c in keep]
                feats = feature_arrays(batch.column(samples_col), fs, features)
                yield pa.RecordBatch.from_arrays(cols + feats, names=[*keep, *features])

    return windows.mapInArrow(task, out_schema)


def with_magnitudes(windows: DataFrame, samples_col: str = "samples") -> DataFrame:
    """Replace the window arrays by their one-sided magnitude spectra."""
    out_schema = _replace_column(
        windows.schema, samples_col,
        [T.StructField("magnitudes", T.ArrayType(T.DoubleType()), True)])
    keep = [f.name for f in windows.schema.fields if f.name != samples_col]

    def task(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, KERNEL_ROWS):
                batch = whole.slice(start, KERNEL_ROWS)
                cols = [batch.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays(
                    cols + [magnitude_arrays(batch.column(samples_col))],
                    names=keep + ["magnitudes"])

    return windows.mapInArrow(task, out_schema)
