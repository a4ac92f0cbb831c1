"""Window features from the sample stream, as packets arrive.

Samples are sent to every window they belong to and kept in per-window
state (``applyInPandasWithState``) until all W positions hold their winning
copy. A complete window is emitted once, with its features, and its state
shrinks to a marker, so later copies and resends change nothing. A window
whose winning copy of some position is NULL can never complete; its state
is dropped to a marker too. Late packets complete their windows however
late they are, because incomplete windows keep their state.

The output is appended to a Parquet folder through a checkpointed file
sink: after a stop, the query resumes from its checkpoint and no window is
lost or written twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vibrascope.functions.features import compute_features
from vibrascope.functions.labels import label_etl
from vibrascope.operators.samples import ntz_micros
from vibrascope.operators.segments import check_window
from vibrascope.plans.recordings import SAMPLING_RATE_HZ, STRIDE, WINDOW_SIZE
from vibrascope.schemas import FEATURES
from vibrascope.sources.tables import stream_path
from vibrascope.streaming.ingest import ANY_AGE

SAMPLES_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("sample_idx", T.LongType()),
    T.StructField("amplitude", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("closed", T.BooleanType()),
    T.StructField("pos", T.ArrayType(T.LongType())),
    T.StructField("ts", T.ArrayType(T.LongType())),
    T.StructField("amp", T.ArrayType(T.DoubleType())),
    T.StructField("is_null", T.ArrayType(T.BooleanType())),
])

OUTPUT_SCHEMA = T.StructType(
    [T.StructField("filename", T.StringType()), T.StructField("window_index", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES])


def samples_stream(spark: SparkSession, path: str,
                   files_per_batch: int = 100) -> DataFrame:
    """Samples of one Parquet file or a folder of them, of any age, read as a stream."""
    return (spark.readStream.schema(SAMPLES_SCHEMA).option("maxFileAge", ANY_AGE)
            .option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(path)))


def _window_updater(window_size: int, sampling_rate: float):
    def update(key, frames, state):
        filename, window_index = key
        if state.exists and state.get[0]:
            for _ in frames:
                pass
            return
        parts = [pd.DataFrame({"pos": np.asarray(state.get[1], dtype=np.int64),
                               "ts": np.asarray(state.get[2], dtype=np.int64),
                               "amp": np.asarray(state.get[3], dtype=np.float64),
                               "is_null": np.asarray(state.get[4], dtype=bool)})] if state.exists else []
        for pdf in frames:
            parts.append(pd.DataFrame({"pos": pdf["sample_idx"].to_numpy(np.int64),
                                       "ts": pdf["ts"].to_numpy(np.int64),
                                       "amp": pdf["amplitude"].to_numpy(np.float64),
                                       "is_null": pdf["is_null"].to_numpy(bool)}))
        rows = pd.concat(parts, ignore_index=True)
        # Winner per position: earliest arrival, a present value, then the
        # largest amplitude with NaN above every number.
        rank = np.where(np.isnan(rows["amp"]), np.inf, rows["amp"])
        rows = rows.assign(_rank=-rank).sort_values(["pos", "ts", "is_null", "_rank"])
        rows = rows.drop_duplicates("pos", keep="first")
        if rows["is_null"].any():
            state.update((True, [], [], [], []))
            return
        if len(rows) == window_size:
            x = rows["amp"].to_numpy(np.float64)[None, :]
            if np.isnan(x).any():
                feats = {f: np.array([np.nan]) for f in FEATURES}
            else:
                feats = compute_features(x, sampling_rate)
            state.update((True, [], [], [], []))
            out = {"filename": [filename], "window_index": [int(window_index)]}
            for f in FEATURES:
                v = float(feats[f][0])
                out[f] = [None if np.isnan(v) else v]
            yield pd.DataFrame(out)
            return
        state.update((False, rows["pos"].tolist(), rows["ts"].tolist(),
                      rows["amp"].tolist(), rows["is_null"].tolist()))
    return update


def stream_window_features(samples: DataFrame, window_size: int = WINDOW_SIZE,
                           stride: int = STRIDE,
                           sampling_rate: float = SAMPLING_RATE_HZ) -> DataFrame:
    """Streaming DataFrame of complete windows with features and label."""
    check_window(window_size, stride)
    w, s = window_size, stride
    idx = F.col("sample_idx")
    first = F.greatest(F.lit(0), F.ceil((idx - (w - 1)) / F.lit(s)))
    last = F.floor(idx / F.lit(s))
    fanned = (samples.where(idx >= 0)
              .select("filename", "sample_idx", "amplitude",
                      ntz_micros(F.col("received_at")).alias("ts"),
                      F.col("amplitude").isNull().alias("is_null"),
                      F.explode(F.when(first <= last, F.sequence(first, last))).alias("window_index")))
    windows = fanned.groupBy("filename", "window_index").applyInPandasWithState(
        _window_updater(window_size, sampling_rate), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)
    return windows.withColumn("label", label_etl(F.col("filename")))


def run_to_table(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder until its input is drained."""
    query = (stream.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
