from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.matwriter import mat_bytes
from vibrascope.plans.bearings import bearing_fault_frequencies, bearing_fault_frequencies_query

RATE, RPM, BALLS, BALL, PITCH = 12_000, 1800, 9, 8.0, 40.0
HZ = {"outer": 9 * 30 * 0.8 / 2, "inner": 9 * 30 * 1.2 / 2, "ball": 30 * 5 * 0.96, "cage": 30 * 0.8 / 2}


def tables(spark, signals):
    files = [(f"/raw/{n}.mat", None, 1, bytearray(mat_bytes([("X1_DE_time", x)]))) for n, x in signals.items()]
    recordings = spark.createDataFrame(files, "path string, modification_time timestamp_ntz, length long, content binary")
    catalogue = spark.createDataFrame([(n, f"{n}.mat", RPM, RATE) for n in signals] + [(99, "1.mat", 60, RATE)],
                                      "recording_id long, filename string, shaft_speed_rpm int, sampling_rate_hz int")
    geometry = spark.createDataFrame([(n, BALLS, None if n == 7 else BALL, PITCH, 0.0) for n in signals if n != 6],
                                     "recording_id long, n_balls int, ball_diameter_mm double, pitch_diameter_mm double, contact_angle_deg double")
    return recordings, catalogue, geometry


def test_planted_tones_name_the_location(spark):
    time = np.arange(12_001) / RATE
    signals = {n: np.sin(2 * math.pi * hz * time) for n, hz in enumerate(HZ.values(), 1)}
    signals |= {5: np.where(time == 0, np.nan, 1.0), 6: time, 7: time, 8: np.zeros(500), 9: np.zeros(0)}
    rows = {r.recording_id: r for r in bearing_fault_frequencies(*tables(spark, signals)).collect()}
    assert [rows[n].likely_location for n in range(1, 10)] == ["outer", "inner", "ball", "cage"] + [None] * 5
    assert [rows[1][f"{name}_hz"] for name in HZ] == pytest.approx(list(HZ.values()))
    assert rows[5].outer_hz is not None and rows[5].outer_energy is None and rows[8].outer_energy == 0
    assert list(rows[6])[2:] == list(rows[7])[2:] == [None] * 9
    # Direct sums over the bins near one frequency.
    x, n = signals[2], len(time)
    near = [k for k in range(n // 2 + 1) if abs(k * RATE / n - HZ["inner"]) <= 2]
    direct = sum(abs(np.sum(x * np.exp(-2j * math.pi * k * np.arange(n) / n)))**2 for k in near)
    assert rows[2].inner_energy == pytest.approx(direct, rel=1e-9)


def test_stored_tables(spark):
    rows = bearing_fault_frequencies_query(spark, data_dir("sf0.01")).collect()
    assert rows and len({r.filename for r in rows}) == len(rows)
    assert any(r.likely_location for r in rows)
