"""Outages, onset of damage and the alarm's backtest."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from tests.conftest import assert_same, data_dir, duck
from vibrascope.operators.running import running
from vibrascope.plans.backtest import ALARM_BACKTEST_SQL, alarm_backtest, alarm_backtest_query
from vibrascope.plans.onset import ENERGY_ONSET_SQL, energy_onset, energy_onset_query
from vibrascope.plans.outages import (GATEWAY_OUTAGES_SQL, PACKET_SCHEMA, first_arrivals, gateway_outages_query, outages,
                                      packets_of, store_packets)
from vibrascope.streaming.sample_stream import SAMPLES_SCHEMA, samples_stream

START = dt.datetime(2026, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(gateway_outages_query, GATEWAY_OUTAGES_SQL), (energy_onset_query, ENERGY_ONSET_SQL),
                                        (alarm_backtest_query, ALARM_BACKTEST_SQL)])
def test_results_match_sql(spark, scale, query, sql):
    assert_same(query(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_small_buckets_and_slices_change_nothing(spark, sf001):
    windows, ledger, samples = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("signal_windows", "source_files", "signal_samples"))
    assert_same(energy_onset(windows, ledger, bucket_size=3), duck(sf001), ENERGY_ONSET_SQL)
    assert_same(alarm_backtest(windows, slice_values=50), duck(sf001), ALARM_BACKTEST_SQL)
    assert_same(outages(packets_of(samples), bucket_size=7), duck(sf001), GATEWAY_OUTAGES_SQL)


@pytest.mark.parametrize("how, combine", [("sum", sum), ("min", min), ("max", max)])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_values_across_buckets(spark, how, combine, backwards):
    rows = [(g, i, None if i % 5 == g else (i * 7) % 11) for g in range(3) for i in range(-6, 20) if (i + g) % 4]
    found = running(spark.createDataFrame(rows, "g int, i long, v long"), "g", "i", "v", how, "out", backwards, bucket_size=4)
    for g, i, _, out in found.collect():
        values = [v for h, j, v in rows if h == g and v is not None and (j >= i if backwards else j <= i)]
        assert out == (combine(values) if values else None)


def test_outages_of_a_stream_that_stops(spark, tmp_path):
    """Made up: positions 3-5 never come, 8-9 come after the stop, 12 is resent."""
    def packet(positions, seconds):
        return [("Normal_1.mat", i, None, START + dt.timedelta(seconds=seconds)) for i in positions]

    source, state = tmp_path / "in", (str(tmp_path / "packets"), str(tmp_path / "checkpoint"))
    source.mkdir()

    def arrive(name, rows):
        spark.createDataFrame(rows, SAMPLES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        shutil.copy(next((tmp_path / name).glob("*.parquet")), source / f"{name}.parquet")
        store_packets(samples_stream(spark, str(source)), *state)
        found = outages(spark.read.schema(PACKET_SCHEMA).parquet(state[0]))
        return sorted(tuple(r)[1:] for r in found.collect())

    first = packet(range(3), 0) + packet([6, 7], 1) + packet(range(10, 14), 2)
    assert arrive("a", first) == [(3, 5, 3, 0, None), (8, 9, 2, 0, None)]
    late = START + dt.timedelta(seconds=63)
    assert arrive("b", packet([8, 9], 63) + packet([12], 900)) == [(3, 5, 3, 0, None), (8, 9, 0, 2, late)]
    assert arrive("c", packet([4], 62)) == [
        (3, 5, 2, 1, START + dt.timedelta(seconds=62)), (8, 9, 0, 2, late)]


def test_outages_of_samples_in_any_order(spark, sf001):
    """Packets stay whole, and count position by position only where they overlap."""
    samples = spark.read.parquet(f"{sf001}/signal_samples.parquet")
    packets = packets_of(samples)
    assert first_arrivals(packets).count() * 20 < samples.count()
    mixed = packets_of(samples.orderBy("amplitude"))
    for given in (mixed, packets.unionByName(mixed)):
        assert_same(outages(given), duck(sf001), GATEWAY_OUTAGES_SQL)


def test_empty_tables(spark, sf0001):
    windows, ledger = (spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0) for t in ("signal_windows", "source_files"))
    assert energy_onset(windows, ledger).count() == alarm_backtest(windows).count() == 0
    assert outages(packets_of(spark.createDataFrame([], SAMPLES_SCHEMA))).count() == 0
