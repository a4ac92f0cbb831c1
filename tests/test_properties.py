"""Property tests: window counts, array form against long form, the energy
identity, and the feature kernel against direct formulas."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vibrascope.functions.features import compute_features
from vibrascope.operators.samples import complete_windows
from vibrascope.operators.segments import segment_arrays

SMALL = settings(max_examples=8, deadline=None)


@SMALL
@given(n=st.integers(0, 60), w=st.integers(1, 12), s=st.integers(1, 12))
def test_window_count_and_long_form(spark, n, w, s):
    x = [float(i * 7 % 13) - 6.0 for i in range(n)]
    arrays = spark.createDataFrame([("f.mat", x)], "filename string, samples array<double>")
    got = sorted((r.window_index, tuple(r.samples)) for r in segment_arrays(arrays, w, s).collect())
    expected = [(k, tuple(x[k * s:k * s + w])) for k in range((n - w) // s + 1)] if n >= w else []
    assert got == expected
    longform = spark.createDataFrame(
        [("f.mat", i, v, None) for i, v in enumerate(x)],
        "filename string, sample_idx bigint, amplitude double, received_at timestamp_ntz")
    long_got = sorted((r.window_index, tuple(r.samples))
                      for r in complete_windows(longform, w, s).collect())
    assert long_got == expected


@settings(max_examples=50, deadline=None)
@given(w=st.integers(2, 64), seed=st.integers(0, 10_000))
def test_energy_identity_and_formulas(w, seed):
    x = np.random.default_rng(seed).normal(size=(3, w)) * 10
    f = compute_features(x, 12000.0)
    mag = np.abs(np.fft.rfft(x, axis=1))
    assert np.allclose(f["spectral_energy"], (mag ** 2).sum(axis=1), rtol=1e-9)
    assert np.allclose(f["std"], x.std(axis=1))
    assert np.allclose(f["peak_freq"], mag.argmax(axis=1) * 12000.0 / w)
    d = x - x.mean(axis=1, keepdims=True)
    kurt = (d ** 4).mean(axis=1) / (d ** 2).mean(axis=1) ** 2 - 3
    assert np.allclose(f["kurtosis"], kurt)


def test_exact_quantile_of_mostly_equal_values(spark):
    from vibrascope.operators.quantiles import exact_quantile_value
    values = [0.0] * 3000 + [None] * 5 + [float(i) for i in range(1, 101)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    present = [v for v in values if v is not None]
    for q in (0.0, 0.5, 0.9677, 0.98, 1.0):
        assert exact_quantile_value(rows, "x", q) == pytest.approx(float(np.quantile(present, q)))
