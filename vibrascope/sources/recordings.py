"""Recording files: listing, choice of one path per name, and decoding.

Recordings arrive as rows of a binary-file listing: ``path``,
``modification_time``, ``length`` and ``content``. In production they are
read with Spark's ``binaryFile`` source (:func:`read_recording_folder`); a
stored table with the same columns works the same way.

Decoding runs as an Arrow-batched ``mapInArrow`` task per partition of
files, so a partition never holds more than a split of content. A file that
cannot be decoded becomes a row with an error; it never stops the others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vibrascope.functions.labels import base_name
from vibrascope.sources.matfile import choose_channel, decode

LISTING_COLUMNS = ["path", "modification_time", "length"]

VARIABLES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("var_ordinal", T.IntegerType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])

CHANNEL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
    T.StructField("n_samples", T.LongType()),
    T.StructField("error", T.StringType()),
])

# File paths of up to this many bytes in all are broadcast to the content.
MAX_BROADCAST_BYTES = 64 << 20
# Values in a list that Spark still passes on to a Parquet scan one by one.
PUSHED_VALUES = 10
# Files of a load that are looked up by path; a larger load reads the table through.
MAX_NAMED_PATHS = 2_000
# Output batches of decoded samples are cut at about this many values.
MAX_VALUES_PER_BATCH = 4_000_000


def _plain_path(uri: str) -> str:
    """A listed file URI in the form the binary-file source gives ``path``."""
    text = unquote(uri)
    return "file:/" + text[len("file:///"):] if text.startswith("file:///") else text


def read_recording_folder(spark: SparkSession, folder: str,
                          with_content: bool = True) -> DataFrame:
    """All files under ``folder`` at any depth, as a binary-file listing.

    Without content only the listing is read; Spark then opens no file. The
    binary-file source yields no row for a zero-byte file, so those are added
    back from the file index (as empty content), because an empty recording
    must still get a 'failed' outcome. Names starting '.' or '_' are hidden
    by the file index and never recordings.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .load(folder).withColumnRenamed("modificationTime", "modification_time"))
    cols = LISTING_COLUMNS + (["content"] if with_content else [])
    listed = spark.createDataFrame([(_plain_path(u),) for u in df.inputFiles()], "path string")
    empty = (listed.join(df.select("path"), "path", "left_anti")
             .select("path", F.lit(None).cast("timestamp_ntz").alias("modification_time"),
                     F.lit(0).cast("long").alias("length"),
                     F.lit(b"").cast("binary").alias("content")))
    rows = df.select("path", F.col("modification_time").cast("timestamp_ntz"), "length", "content")
    return rows.unionByName(empty).select(*cols)


def open_recordings(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Content of the listed ``files`` under ``folder`` (path, filename, content).

    Spark drops the other files from its file index when it plans the read, so
    they are never opened. The filter names the wanted files or the others,
    whichever are fewer: at most half of what the file index itself holds.
    """
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    uri = F.col("_metadata.file_path")
    listed = source.select("path", uri.alias("uri"))
    wanted, others = (listed.join(files, "path", how) for how in ("left_semi", "left_anti"))
    few_others = others.count() < wanted.count()
    named = uri.isin([r.uri for r in (others if few_others else wanted).select("uri").collect()])
    found = source.where(~named if few_others else named).select(
        "path", base_name(F.col("path")).alias("filename"), "content")
    empty = files.where(F.col("length") == 0).select(
        "path", "filename", F.lit(b"").cast("binary").alias("content"))
    return found.unionByName(empty)


def is_recording_path(path):
    """A '.mat' path (case-sensitive) with no component starting '.' or '_'."""
    return path.endswith(".mat") & ~path.rlike(r"(^|/)[._]")


def recording_files(listing: DataFrame) -> DataFrame:
    """One row per recording base name: the smallest path holding it.

    Reads only listing columns, so content is never touched here.
    """
    files = (listing.select(*LISTING_COLUMNS).where(is_recording_path(F.col("path")))
             .withColumn("filename", base_name(F.col("path"))))
    first = F.min(F.struct("path", "length", "modification_time"))
    return (files.groupBy("filename").agg(first.alias("_f"))
            .select("_f.path", "filename", "_f.length", "_f.modification_time"))


def with_content(files: DataFrame, recordings: DataFrame,
                 max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The chosen files joined to their content (path, filename, content).

    The content side is never shuffled while either the chosen paths or the
    other listed paths fit a broadcast: the smaller of the two is broadcast
    (a semi join with the chosen ones, or an anti join with the others,
    which only listing columns were shuffled to find). Only when both are
    large is the content joined by shuffle.
    """
    def fits(paths: DataFrame) -> bool:
        return (paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0) <= max_broadcast_bytes

    chosen = files.select("path", "filename")
    if fits(chosen):
        return recordings.select("path", "content").join(F.broadcast(chosen), "path")
    others = recordings.select("path").join(chosen, "path", "left_anti")
    if fits(others):
        return (recordings.select("path", "content")
                .join(F.broadcast(others), "path", "left_anti")
                .select("path", base_name(F.col("path")).alias("filename"), "content"))
    return recordings.select("path", "content").join(chosen, "path")


def only_paths(recordings: DataFrame, paths: list[str]) -> DataFrame:
    """The rows of a stored table with one of ``paths``.

    The filter reaches the Parquet scan, which then skips row groups without any of them.
    Spark passes on only short lists as they are (of a longer one just its lowest and
    highest value), so the paths are named in several short lists.
    """
    groups = [paths[i:i + PUSHED_VALUES] for i in range(0, len(paths), PUSHED_VALUES)]
    return recordings.where(reduce(or_, (F.col("path").isin(group) for group in groups), F.lit(False)))


def pending_content(files: DataFrame, recordings: DataFrame, max_named: int = MAX_NAMED_PATHS) -> DataFrame:
    """As :func:`with_content`, for ``files`` that may be a small part of a stored table:
    up to ``max_named`` of them are looked up by path, so most other content is not read."""
    paths = [row.path for row in files.select("path").limit(max_named + 1).collect()]
    return with_content(files, only_paths(recordings, sorted(paths)) if len(paths) <= max_named else recordings)


def _list_array(arrays: list) -> pa.Array:
    sizes = np.array([0 if a is None else a.size for a in arrays], dtype=np.int64)
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32 if sizes.sum() < 2**31 else np.int64)
    np.cumsum(sizes, out=offsets[1:])
    values = (np.concatenate([a for a in arrays if a is not None])
              if any(a is not None for a in arrays) else np.empty(0))
    mask = pa.array([a is None for a in arrays], type=pa.bool_())
    list_type = pa.list_(pa.float64()) if offsets.dtype == np.int32 else pa.large_list(pa.float64())
    cls = pa.ListArray if offsets.dtype == np.int32 else pa.LargeListArray
    arr = cls.from_arrays(pa.array(offsets), pa.array(values, type=pa.float64()), mask=mask)
    return arr.cast(list_type)


def _decode_safely(content):
    try:
        return decode(content), None
    except Exception as exc:
        text = str(exc) or type(exc).__name__
        return None, text


def _variables_task(batches):
    def flush(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()),
             pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.int32()),
             pa.array([r[3] for r in rows], pa.string()),
             _list_array([r[4] for r in rows]),
             pa.array([r[5] for r in rows], pa.string())],
            schema=pa.schema([("path", pa.string()), ("filename", pa.string()),
                              ("var_ordinal", pa.int32()), ("var_name", pa.string()),
                              ("samples", pa.list_(pa.float64())), ("error", pa.string())]))

    for batch in batches:
        paths = batch.column("path").to_pylist()
        names = batch.column("filename").to_pylist()
        contents = batch.column("content")
        rows, n_values = [], 0
        for i in range(batch.num_rows):
            variables, error = _decode_safely(contents[i].as_py())
            if error is not None:
                rows.append((paths[i], names[i], None, None, None, error))
                continue
            for ordinal, (var_name, samples) in enumerate(variables):
                if samples is None:
                    continue
                rows.append((paths[i], names[i], ordinal, var_name, samples, None))
                n_values += samples.size
            if n_values >= MAX_VALUES_PER_BATCH:
                yield flush(rows)
                rows, n_values = [], 0
        if rows:
            yield flush(rows)


def _channel_task(batches):
    schema = pa.schema([("path", pa.string()), ("filename", pa.string()),
                        ("var_name", pa.string()), ("samples", pa.list_(pa.float64())),
                        ("n_samples", pa.int64()), ("error", pa.string())])

    def flush(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()),
             pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.string()),
             _list_array([r[3] for r in rows]),
             pa.array([None if r[3] is None else int(r[3].size) for r in rows], pa.int64()),
             pa.array([r[4] for r in rows], pa.string())], schema=schema)

    for batch in batches:
        paths = batch.column("path").to_pylist()
        names = batch.column("filename").to_pylist()
        contents = batch.column("content")
        rows, n_values = [], 0
        for i in range(batch.num_rows):
            variables, error = _decode_safely(contents[i].as_py())
            if error is not None:
                rows.append((paths[i], names[i], None, None, error))
                continue
            pick = choose_channel(variables)
            if pick is None:
                rows.append((paths[i], names[i], None, None, None))
                continue
            var_name, samples = variables[pick]
            rows.append((paths[i], names[i], var_name, samples, None))
            n_values += samples.size
            if n_values >= MAX_VALUES_PER_BATCH:
                yield flush(rows)
                rows, n_values = [], 0
        if rows:
            yield flush(rows)


def decode_variables(files_with_content: DataFrame) -> DataFrame:
    """One row per numeric variable (file order, ordinals count every
    variable), or one error row for a file that cannot be decoded."""
    return files_with_content.select("path", "filename", "content").mapInArrow(
        _variables_task, VARIABLES_SCHEMA)


def select_channels(files_with_content: DataFrame) -> DataFrame:
    """One row per file with its drive-end channel, decoded in the same task
    that reads the file, so signals are never shuffled to pick a channel.

    The first variable whose name contains 'DE_time' wins, even if empty;
    else the first non-empty numeric variable not starting '__'; else none
    (NULL samples). Unreadable files get NULL samples and an error.
    """
    return files_with_content.select("path", "filename", "content").mapInArrow(
        _channel_task, CHANNEL_SCHEMA)
