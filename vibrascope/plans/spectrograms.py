"""Greyscale spectrogram images of recordings, as a labelled folder of image files.

A recording is one row, so its windows, their spectra and its image are made in the task
that decoded it. The same tasks write the image files, to a path that follows from the
file's name, so a repeated task writes the same file again.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibrascope.functions.labels import label_etl
from vibrascope.operators.sampling import seeded_key, smallest_per_group
from vibrascope.plans.recordings import STRIDE, WINDOW_SIZE, loaded_signals
from vibrascope.session import materialize, shared_dir
from vibrascope.sources.tables import read_table

# Greys cover this many powers of ten below the largest magnitude.
DECADES = 4
# Windows that are transformed at a time.
WINDOWS_AT_ONCE = 1024
SEED = 42
TEST_PART = 3


def spectrogram(samples: np.ndarray, window_size: int = WINDOW_SIZE, stride: int = STRIDE) -> np.ndarray:
    """Grey values of a signal: a column for each window, a row for each frequency, highest on top.

    The largest magnitude is 255, and one DECADES powers of ten below it, or less, is 0.
    A window that holds a NaN is 0 and does not count for the largest magnitude.
    """
    windows = np.lib.stride_tricks.sliding_window_view(samples, window_size)[::stride]

    def magnitudes(low: int) -> np.ndarray:
        part = windows[low:low + WINDOWS_AT_ONCE]
        return np.abs(np.fft.rfft(np.where(np.isnan(part).any(axis=1)[:, None], 0.0, part), axis=1))

    starts = range(0, len(windows), WINDOWS_AT_ONCE)
    most = max(magnitudes(low).max() for low in starts)
    pixels = np.zeros((window_size // 2 + 1, len(windows)), np.uint8)
    if most > 0:
        for low in starts:
            with np.errstate(divide="ignore"):
                grey = 255 * (1 + np.log10(magnitudes(low) / most) / DECADES)
            pixels[:, low:low + WINDOWS_AT_ONCE] = np.rint(np.maximum(grey, 0)).T[::-1]
    return pixels


def png_file(pixels: bytes, width: int, height: int) -> bytes:
    """An 8-bit greyscale PNG file."""

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    rows = np.frombuffer(pixels, np.uint8).reshape(height, width)
    lines = np.concatenate((np.zeros((height, 1), np.uint8), rows), axis=1).tobytes()
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))


def image_name(filename: str) -> str:
    """The image's file name: that of the recording with another extension. A name too long
    for a file system is cut and ends in a hash of the whole."""
    stem = filename.removesuffix(".mat")
    if len(stem.encode()) > 250:
        stem = stem.encode()[:200].decode(errors="ignore") + "-" + hashlib.sha256(filename.encode()).hexdigest()[:16]
    return stem + ".png"


def spectrogram_images(recordings: DataFrame) -> DataFrame:
    """One image per recording that loads, with its class and split. Of the c images of a
    class floor(c / 3) are test images, chosen by hash."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pixels = spectrogram(batch.column(1)[i].values.to_numpy(zero_copy_only=False))
                yield pa.record_batch([batch.column(0)[i:i + 1], pa.array([pixels.shape[1]], pa.int32()), pa.array([pixels.shape[0]], pa.int32()),
                                       pa.array([pixels.tobytes()], pa.binary())], ["filename", "width", "height", "pixels"])

    images = loaded_signals(recordings).mapInArrow(draw, "filename string, width int, height int, pixels binary")
    images = materialize(images.withColumn("class_name", label_etl(F.col("filename"))).withColumn("key", seeded_key(SEED, "image", "filename")))
    quotas = {r["class_name"]: r["count"] // TEST_PART for r in images.groupBy("class_name").count().collect()}
    is_test = smallest_per_group(images, "key", "filename", quotas, group="class_name")
    return images.select("filename", "class_name", F.when(is_test, "test").otherwise("train").alias("split"), "width", "height", "pixels")


def write_images(images: DataFrame, folder: str) -> DataFrame:
    """Write every image as ``<folder>/<split>/<class_name>/<image name>`` from the executors and
    return the paths. ``folder`` is a path or URI that all executors can write to."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            paths = []
            for row in batch.to_pylist():
                place = f"{root}/{row['split']}/{row['class_name']}"
                files.create_dir(place, recursive=True)
                paths.append(f"{place}/{image_name(row['filename'])}")
                with files.open_output_stream(paths[-1]) as out:
                    out.write(png_file(row["pixels"], row["width"], row["height"]))
            yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return materialize(images.mapInArrow(write, "path string"))


def spectrogram_images_query(spark: SparkSession, folder: str) -> DataFrame:
    """Images of all stored recordings, also written as a labelled folder under the shared folder."""
    images = materialize(spectrogram_images(read_table(spark, folder, "recordings")))
    target = shared_dir(spark, "spectrograms")
    write_images(images, target if "://" in target or target.startswith("file:") else f"file://{target}")
    return images
