"""Recording files ingested as they arrive.

The folder of recordings is read as a file stream; each file is taken once
(the checkpoint remembers which), whatever its modification time. Every
micro-batch runs the load job on its files with ``foreachBatch``: windows
first, then the ledger rows. Names that were already loaded when the
stream started are skipped. A batch replayed after a stop repeats the same
idempotent work, so no file is lost or loaded twice. A file that fails is
not offered again by the stream; a later batch run of the load job
retries it.

Of several paths with one base name the smallest counts, whichever comes
first: the paths each batch used are kept beside the checkpoint, and a later
path of a name is loaded only if it is smaller.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vibrascope.functions.labels import base_name
from vibrascope.plans.audit import integrity_audit
from vibrascope.plans.pipeline import run_load
from vibrascope.plans.recordings import SAMPLING_RATE_HZ, STRIDE, WINDOW_SIZE
from vibrascope.plans.tables import Tables
from vibrascope.session import materialize
from vibrascope.sources.recordings import recording_files
from vibrascope.sources.tables import stream_path

log = logging.getLogger(__name__)

RECORDINGS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Spark's file streams skip files older than a week; recordings are copied with their original times.
ANY_AGE = "36500d"


def recording_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` at any depth as a stream of binary rows."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
            .load(folder).withColumnRenamed("modificationTime", "modification_time")
            .select("path", F.col("modification_time").cast("timestamp_ntz"), "length", "content"))


def recording_table_stream(spark: SparkSession, path: str,
                           files_per_batch: int = 100) -> DataFrame:
    """A stored table of recording rows (one Parquet file or a folder of them) read as a stream."""
    return (spark.readStream.schema(RECORDINGS_SCHEMA).option("maxFileAge", ANY_AGE)
            .option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(path)))


def _unseen(rows: DataFrame, used: str, epoch: int) -> DataFrame:
    """The rows whose base name no earlier batch loaded from a smaller path."""
    if epoch == 0:
        return rows
    earlier = (rows.sparkSession.read.schema("filename string, path string, epoch long").parquet(used)
               .where(F.col("epoch") < epoch).groupBy("filename").agg(F.min("path").alias("_used")))
    return (rows.join(earlier, base_name(F.col("path")) == F.col("filename"), "left")
            .where(F.col("_used").isNull() | (F.col("path") < F.col("_used"))).select(*rows.columns))


def ingest_stream(recordings: DataFrame, tables: Tables, checkpoint: str,
                  window_size: int = WINDOW_SIZE, stride: int = STRIDE,
                  sampling_rate: int = SAMPLING_RATE_HZ) -> None:
    """Run the load job on every batch of arriving files until drained.

    The tables are audited once, before the first batch.
    """
    tables.create()
    log.info("tables before the stream: %s", integrity_audit(tables.windows(), tables.ledger()).collect())
    at_start = materialize(
        tables.ledger().where(F.col("load_status") == "loaded").select("filename").distinct())
    used = f"{checkpoint.rstrip('/')}-paths"

    def load_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.join(at_start, base_name(F.col("path")) == F.col("filename"), "left_anti")
        fresh = _unseen(rows, used, epoch).persist()
        try:
            files = recording_files(fresh).select("filename", "path")
            if files.limit(1).count():
                run_load(fresh, tables, window_size, stride, sampling_rate,
                         run_ts=dt.datetime.now().replace(microsecond=0), full_reload=True, audit=False)
            files.write.mode("overwrite").parquet(f"{used}/epoch={epoch}")
        finally:
            fresh.unpersist()

    query = (recordings.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
