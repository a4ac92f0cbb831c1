"""Labelled image folders: ``<dataset>/<split>/<class>/<file>``.

Split and class come from the folder names, exactly as written. Only the
listing is used; image content is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibrascope.functions.labels import base_name

IMAGE_SUFFIX = r"(?i)\.(png|jpe?g)$"


def labelled_images(listing: DataFrame) -> DataFrame:
    """Image files of a listing with their split and class folder names."""
    name = base_name(F.col("path"))
    parts = F.split(F.col("path"), "/")
    return (listing.select("path", "length")
            .where(~name.startswith(".") & name.rlike(IMAGE_SUFFIX))
            .select("path", "length",
                    F.element_at(parts, -3).alias("split"),
                    F.element_at(parts, -2).alias("class_name")))


def folder_counts(listing: DataFrame) -> DataFrame:
    """Images, empty images and bytes per (split, class)."""
    return (labelled_images(listing).groupBy("split", "class_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes")))
