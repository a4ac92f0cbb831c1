from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_dir, duck
from vibrascope.operators.runs import consecutive_runs
from vibrascope.plans.episodes import HIGH_ENERGY_EPISODES_SQL, high_energy_episodes_query
from vibrascope.plans.windows import above_threshold_query


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episodes_match_sql_and_hold_every_high_window(spark, scale):
    folder = data_dir(scale)
    found = high_energy_episodes_query(spark, folder)
    assert_same(found, duck(folder), HIGH_ENERGY_EPISODES_SQL)
    assert (found.agg(F.sum("n_windows")).first()[0] or 0) == above_threshold_query(spark, folder).count()


def test_runs_across_buckets(spark):
    """Runs that end at, start at and span borders of buckets of four."""
    rng = random.Random(1)
    rows = [(g, i, rng.random()) for g in range(6) for i in range(60) if rng.random() < (0.5, 0.8, 0.95, 1, 0.2, 0.9)[g]]
    expected, last = [], None
    for g, i, value in rows:
        if last == (g, i - 1):
            run = expected[-1]
            expected[-1] = (g, run[1], i, run[3] + 1, max(run[4], value))
        else:
            expected.append((g, i, i, 1, value))
        last = g, i
    found = consecutive_runs(spark.createDataFrame(rows, "g int, i int, v double").repartition(5), "g", "i", "v", bucket_size=4)
    assert sorted(map(tuple, found.collect())) == expected
