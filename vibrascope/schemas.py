"""Stored schemas of the ledger and the feature table, and shared names."""

from pyspark.sql import types as T

# The eight window features, in stored order.
FEATURES = ["mean", "std", "rms", "peak", "crest_factor", "kurtosis",
            "peak_freq", "spectral_energy"]

LEDGER = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("filename", T.StringType(), False),
    T.StructField("machine_condition", T.StringType(), False),
    T.StructField("sampling_rate_hz", T.IntegerType(), False),
    T.StructField("n_windows", T.IntegerType(), False),
    T.StructField("n_skipped", T.IntegerType(), False),
    T.StructField("load_status", T.StringType(), False),
    T.StructField("load_error", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
])

WINDOWS = T.StructType(
    [T.StructField("window_id", T.LongType(), False),
     T.StructField("file_id", T.LongType(), False),
     T.StructField("window_index", T.IntegerType(), False)]
    + [T.StructField(f, T.DoubleType(), True) for f in FEATURES]
    + [T.StructField("label", T.StringType(), False),
       T.StructField("created_at", T.TimestampNTZType(), False)])

LOAD_STATUSES = ("pending", "loaded", "failed")
CONDITIONS = ("normal", "fault")
