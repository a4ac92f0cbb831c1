"""Gateway outages: stretches of a recording that were lost or came late.

Samples arrive in packets. Every batch of the stream is stored as packets, one row for
neighbouring positions with the same arrival time, so what is kept is a small fraction
of the samples. A batch that is repeated after a stop replaces its own packets. The
report can be made from the stored packets at any time, also while the stream goes on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibrascope.operators.lag import previous_value
from vibrascope.operators.running import DEFAULT_BUCKET, running
from vibrascope.session import materialize, shared_dir
from vibrascope.streaming.sample_stream import samples_stream

LATE_AFTER_SECONDS = 60
PACKET_SCHEMA = "filename string, first_idx long, last_idx long, received_at timestamp_ntz, epoch long"


def _fold(batches):
    """Neighbouring rows that continue a packet, as one row. Packets end at fixed positions too."""
    for batch in batches:
        if not batch.num_rows:
            continue
        filename, sample_idx, received_at = batch.columns
        name = filename.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        place = sample_idx.to_numpy()
        time = received_at.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        cut = (np.diff(name) != 0) | (np.diff(time) != 0) | (np.diff(place) != 1) | (place[1:] % DEFAULT_BUCKET == 0)
        first = np.flatnonzero(np.concatenate([[True], cut]))
        last = np.append(first[1:], len(place)) - 1
        yield pa.RecordBatch.from_arrays(
            [filename.take(pa.array(first)), pa.array(place[first]), pa.array(place[last]), received_at.take(pa.array(first))],
            names=["filename", "first_idx", "last_idx", "received_at"])


def packets_of(samples: DataFrame) -> DataFrame:
    """Positions of a file that arrived at the same time and lie next to each other, as one row each.

    Samples are stored packet by packet, so they are joined where they are read and only packets
    are shuffled. Samples in any other order give more and shorter packets, with the same outages.
    """
    arrivals = samples.where(F.col("sample_idx").isNotNull()).select("filename", "sample_idx", "received_at")
    return arrivals.mapInArrow(_fold, "filename string, first_idx long, last_idx long, received_at timestamp_ntz").distinct()


def store_packets(samples: DataFrame, packets: str, checkpoint: str) -> None:
    """Store the packets of a sample stream in the folder ``packets`` until it is drained."""

    def store(batch: DataFrame, epoch: int) -> None:
        packets_of(batch).write.mode("overwrite").parquet(f"{packets}/epoch={epoch}")

    query = (samples.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def first_arrivals(packets: DataFrame) -> DataFrame:
    """Stretches of positions with the time at which they first arrived: packets as they are,
    but position by position where packets overlap. Packets are cut as by :func:`packets_of`."""
    in_block = Window.partitionBy("filename", F.floor(F.col("first_idx") / F.lit(DEFAULT_BUCKET))).orderBy("first_idx")
    before = F.max("last_idx").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(before >= F.col("first_idx"), F.lit(False)) | F.coalesce(
        F.lead("first_idx").over(in_block) <= F.col("last_idx"), F.lit(False))
    once = packets.groupBy("filename", "first_idx", "last_idx").agg(F.min("received_at").alias("arrived"))
    places = F.when(F.col("_overlaps"), F.sequence("first_idx", "last_idx")).otherwise(F.array("first_idx"))
    return (once.withColumn("_overlaps", overlaps)
            .select("filename", "arrived", F.explode(places).alias("first_idx"), F.when(~F.col("_overlaps"), F.col("last_idx")).alias("_last"))
            .groupBy("filename", "first_idx").agg(F.coalesce(F.max("_last"), "first_idx").alias("last_idx"), F.min("arrived").alias("arrived")))


def outages(packets: DataFrame, late_after: int = LATE_AFTER_SECONDS, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Longest runs of positions that never arrived or arrived late.

    A position's first arrival counts. It is late if that is more than ``late_after``
    seconds after the arrival of some higher position of the file, so all positions of a stretch
    that arrived at once are late or none. A file's last position is never late, so each outage
    ends before a position that came in time.
    """
    stretches = materialize(first_arrivals(packets))
    seen = running(stretches, "filename", "first_idx", "arrived", "min", "from_here", backwards=True, bucket_size=bucket_size)
    late = F.col("arrived") > F.col("from_here") + F.make_dt_interval(secs=F.lit(late_after))
    marked = materialize(seen.select(*stretches.columns, late.alias("late"), F.when(~late, F.col("first_idx")).alias("in_time")))
    # Late positions belong to the outage that ends at the next position that came in time.
    ended = running(marked, "filename", "first_idx", "in_time", "min", "end", backwards=True, bucket_size=bucket_size)
    rows = previous_value(ended, "filename", "first_idx", "last_idx", "before", bucket_size)
    start = F.coalesce(F.col("before") + 1, F.col("first_idx"))
    n_late = F.sum(F.when(F.col("late"), F.col("last_idx") - F.col("first_idx") + 1).otherwise(0))
    return (rows.withColumn("start", start).where(F.col("late") | (F.col("start") < F.col("first_idx")))
            .groupBy("filename", "end").agg(F.min("start").alias("first_idx"), n_late.alias("n_late"),
                                            F.max(F.when(F.col("late"), F.col("arrived"))).alias("recovered_at"))
            .select("filename", "first_idx", (F.col("end") - 1).alias("last_idx"),
                    (F.col("end") - F.col("first_idx") - F.col("n_late")).alias("n_missing"), "n_late", "recovered_at"))


def gateway_outages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of the whole sample table, read as a stream."""
    out = shared_dir(spark, "gateway-outages")
    store_packets(samples_stream(spark, f"{folder}/signal_samples.parquet"), f"{out}/packets", f"{out}/checkpoint")
    return outages(spark.read.schema(PACKET_SCHEMA).parquet(f"{out}/packets"))


GATEWAY_OUTAGES_SQL = """
WITH arrivals AS (SELECT filename, sample_idx, min(received_at) AS arrived FROM signal_samples GROUP BY ALL),
marked AS (SELECT *, coalesce(arrived > INTERVAL 60 SECOND + min(arrived) OVER (
               PARTITION BY filename ORDER BY sample_idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS late
           FROM arrivals),
places AS (SELECT filename, unnest(generate_series(min(sample_idx), max(sample_idx))) AS sample_idx
           FROM arrivals GROUP BY filename),
bad AS (SELECT filename, sample_idx, arrived,
               sample_idx - row_number() OVER (PARTITION BY filename ORDER BY sample_idx) AS run
        FROM places LEFT JOIN marked USING (filename, sample_idx) WHERE late IS NULL OR late)
SELECT filename, min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
       count(*) - count(arrived) AS n_missing, count(arrived) AS n_late, max(arrived) AS recovered_at
FROM bad GROUP BY filename, run
"""
