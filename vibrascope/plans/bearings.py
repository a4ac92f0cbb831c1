"""Energy at the fault frequencies of each numbered recording's bearing.

A damaged race, ball or cage hits once per passage, at a frequency that follows from
the bearing's geometry and the shaft speed. The register gives the speed, the sampling
rate and the bearing; the energies come from the spectrum of the whole signal, computed
in the task that decoded it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.session import materialize
from vibrascope.sources.recordings import recording_files, select_channels, with_content
from vibrascope.sources.tables import read_table

# In the order that decides between equal energies.
LOCATIONS = ["outer", "inner", "ball", "cage"]
# Spectral bins within this distance of a fault frequency count.
TOLERANCE_HZ = 2.0


def fault_frequencies(catalogue: DataFrame, geometry: DataFrame) -> DataFrame:
    """Each registered file name with its sampling rate and four fault frequencies, which
    are NULL where the bearing's measures are not known. Of several register numbers of
    one name the smallest counts."""
    first = F.min(F.struct("recording_id", "shaft_speed_rpm", "sampling_rate_hz"))
    register = catalogue.groupBy("filename").agg(first.alias("r")).select("filename", "r.*")
    shaft, ball, pitch = F.col("shaft_speed_rpm") / 60.0, F.col("ball_diameter_mm"), F.col("pitch_diameter_mm")
    ratio = F.try_divide(ball, pitch) * F.cos(F.radians("contact_angle_deg"))
    known = F.col("n_balls").isNotNull() & ratio.isNotNull() & F.try_divide(pitch, ball).isNotNull()
    hz = {"outer": F.col("n_balls") * shaft * (1 - ratio) / 2, "inner": F.col("n_balls") * shaft * (1 + ratio) / 2,
          "ball": shaft * F.try_divide(pitch, ball) * (1 - ratio * ratio), "cage": shaft * (1 - ratio) / 2}
    return register.join(geometry, "recording_id", "left").select(
        "filename", "recording_id", "sampling_rate_hz", *(F.when(known, hz[name]).alias(f"{name}_hz") for name in LOCATIONS))


def energies_near(samples: np.ndarray, rate: float, frequencies: list[float], tolerance: float = TOLERANCE_HZ) -> list[float]:
    """Sum of squared one-sided magnitudes in the bins within ``tolerance`` of each frequency."""
    power = np.abs(np.fft.rfft(samples)) ** 2
    at = np.arange(len(power)) * rate / len(samples)
    return [float(power[np.abs(at - f) <= tolerance].sum()) for f in frequencies]


def _with_energies(signals: DataFrame) -> DataFrame:
    """From (filename, samples, sampling rate, frequencies) to filename and the four energies."""
    names = [f"{name}_energy" for name in LOCATIONS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                samples = batch.column(1)[i].values
                samples = np.zeros(0) if samples is None else samples.to_numpy(zero_copy_only=False)
                frequencies = [batch.column(3 + k)[i].as_py() for k in range(len(LOCATIONS))]
                usable = len(samples) and frequencies[0] is not None and not np.isnan(samples).any()
                rows.append(energies_near(samples, batch.column(2)[i].as_py(), frequencies) if usable else [None] * len(LOCATIONS))
            yield pa.record_batch([batch.column(0), *(pa.array([r[k] for r in rows], pa.float64()) for k in range(len(LOCATIONS)))],
                                  ["filename", *names])

    return signals.mapInArrow(measure, "filename string, " + ", ".join(f"{name} double" for name in names))


def bearing_fault_frequencies(recordings: DataFrame, catalogue: DataFrame, geometry: DataFrame) -> DataFrame:
    """Fault frequencies, energies around them and the likely fault location of every
    registered recording.

    Energies are NULL for a signal that is empty, unreadable or holds a NaN, and all but
    the name and number where the bearing's measures are not known. The location is NULL
    if all energies are 0.
    """
    found = recording_files(recordings)
    facts = materialize(found.join(fault_frequencies(catalogue, geometry), "filename"))
    signals = select_channels(with_content(facts.select("path", "filename"), recordings)).select("filename", "samples")
    hz = [f"{name}_hz" for name in LOCATIONS]
    energies = _with_energies(signals.join(facts.select("filename", "sampling_rate_hz", *hz), "filename").select(
        "filename", "samples", "sampling_rate_hz", *hz))
    most = F.greatest(*(f"{name}_energy" for name in LOCATIONS))
    likely = F.when(most <= 0, None)
    for name in LOCATIONS:
        likely = likely.when(F.col(f"{name}_energy") == most, name)
    return facts.join(energies, "filename", "left").select(
        "filename", "recording_id", *hz, *(f"{name}_energy" for name in LOCATIONS), likely.alias("likely_location"))


def bearing_fault_frequencies_query(spark: SparkSession, folder: str) -> DataFrame:
    return bearing_fault_frequencies(*(read_table(spark, folder, name) for name in
                                       ("numbered_recordings", "catalogue", "bearing_geometry")))
