"""Long-form samples: de-duplication and window assembly against SQL, and
features against the array form."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.operators.samples import complete_windows, dedup_samples
from vibrascope.plans import samples as S


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(S.sample_dedup_query(spark, folder), duck(folder), S.SAMPLE_DEDUP_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(S.sample_segments_query(spark, folder), duck(folder), S.SAMPLE_SEGMENTS_SQL)


def test_dedup_rules_and_small_windows(spark):
    t0, t1 = dt.datetime(2026, 1, 5, 0, 0), dt.datetime(2026, 1, 5, 1, 0)
    nan = float("nan")
    rows = [("a", 0, 1.0, t0), ("a", 0, 1.0, t0), ("a", 0, 9.0, t1),   # copy and resend
            ("a", 1, 2.0, t0), ("a", 1, nan, t0),                       # NaN wins a tie
            ("a", 2, None, t0), ("a", 2, 5.0, t1),                      # NULL first stays
            ("a", 3, 3.0, t0), ("a", 4, 4.0, t0), ("a", 5, 6.0, t0),
            ("a", 7, 7.0, t0)]                                          # 6 is a gap
    df = spark.createDataFrame(
        rows, "filename string, sample_idx bigint, amplitude double, received_at timestamp_ntz")
    got = {r.sample_idx: r for r in dedup_samples(df).collect()}
    assert got[0].amplitude == 1.0 and got[0].received_at == t0
    assert math.isnan(got[1].amplitude)
    assert got[2].amplitude is None
    wins = {r.window_index: r.samples for r in complete_windows(df, 2, 1).collect()}
    # Windows over positions (3,4) and (4,5) are complete; 2 is NULL, 6 missing.
    assert sorted(wins) == [0, 3, 4]
    assert wins[3] == [3.0, 4.0]
    # With stride 3: positions (0,1) and (3,4) complete, (6,7) misses 6.
    assert sorted(r.window_index for r in complete_windows(df, 2, 3).collect()) == [0, 1]


def test_arrival_order_ignores_session_time_zone(spark):
    from vibrascope.operators.samples import ntz_micros
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on that day in New York; both must stay apart.
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00.000123' AS t "
                       "UNION ALL SELECT timestamp_ntz'2026-03-08 03:30:00'")
        got = sorted(r[0] for r in df.select(ntz_micros(df.t)).collect())
        assert got[1] - got[0] == 3_600_000_000 - 123
        rows = spark.createDataFrame(
            [("a", 0, 1.0, dt.datetime(2026, 3, 8, 3, 30)), ("a", 0, 2.0, dt.datetime(2026, 3, 8, 2, 30))],
            "filename string, sample_idx bigint, amplitude double, received_at timestamp_ntz")
        assert dedup_samples(rows).first().amplitude == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
