from __future__ import annotations

import os
import struct
import zlib

import numpy as np

from vibrascope.plans.recordings import load_outcome_query, loaded_signals
from vibrascope.plans.spectrograms import spectrogram, spectrogram_images, write_images


def plain_image(x):
    """The image by its definition, window by window."""
    spectra = [np.abs(np.fft.rfft(x[s:s + 2048])) for s in range(0, len(x) - 2047, 512)]
    most = max((m.max() for m in spectra if not np.isnan(m).any()), default=0)
    image = np.zeros((1025, len(spectra)))
    for k, m in enumerate(spectra):
        if most > 0 and not np.isnan(m).any():
            image[:, k] = np.maximum(0, np.round(255 * (1 + np.log10(np.maximum(m / most, 1e-9)) / 4)))[::-1]
    return image


def test_images_match_their_definition(spark, sf0001, tmp_path):
    recordings = spark.read.parquet(f"{sf0001}/recordings.parquet")
    images = spectrogram_images(recordings)
    rows = {r.filename: r for r in images.collect()}
    signals = {r.filename: np.array(r.samples, float) for r in loaded_signals(recordings).collect()}
    loaded = {r.filename: r.n_windows for r in load_outcome_query(spark, sf0001).collect() if r.load_status == "loaded"}
    assert {name: r.width for name, r in rows.items()} == loaded
    for name, r in rows.items():
        pixels = np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width).astype(int)
        assert r.height == 1025 and np.abs(pixels - plain_image(signals[name])).max() <= 1
    for label in {r.class_name for r in rows.values()}:
        splits = [r.split for r in rows.values() if r.class_name == label]
        assert splits.count("test") == len(splits) // 3

    paths = [r.path for r in write_images(images, f"file://{tmp_path}").collect()]
    assert len(set(paths)) == len(rows)
    name, r = min(rows.items(), key=lambda item: len(item[0]))
    data = open(os.path.join(tmp_path, r.split, r.class_name, name.removesuffix(".mat") + ".png"), "rb").read()
    assert struct.unpack(">II", data[16:24]) == (r.width, 1025)
    size = struct.unpack(">I", data[33:37])[0]
    lines = np.frombuffer(zlib.decompress(data[41:41 + size]), np.uint8).reshape(1025, r.width + 1)
    assert lines[:, 1:].tobytes() == r.pixels and not lines[:, 0].any()


def test_silent_and_broken_windows():
    assert not spectrogram(np.zeros(3000)).any()
    assert not spectrogram(np.full(2048, np.nan)).any()
