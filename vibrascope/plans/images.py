"""Spectrogram-image classification from precomputed embeddings.

Each image of the train and test splits is represented by its embedding of
one model version. A multinomial logistic regression (MLlib) is trained on
the train images and scored on the test images; accuracy is reported as
top-1 and top-5. A class-centroid scorer gives a training-free reference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vibrascope.sources.images import folder_counts, labelled_images
from vibrascope.sources.tables import read_table

EMBEDDING_SIZE = 64
EPOCHS = 20
TOP_K = 5


def labelled_folder_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    return folder_counts(read_table(spark, folder, "image_files"))


def default_model_version(embeddings: DataFrame) -> str | None:
    """The model version with the most non-NULL vectors (ties by name)."""
    row = (embeddings.groupBy("model_version")
           .agg(F.count("embedding").alias("n"))
           .orderBy(F.desc("n"), "model_version").first())
    return None if row is None else row["model_version"]


def embedded_images(files: DataFrame, embeddings: DataFrame,
                    model_version: str | None = None) -> DataFrame:
    """Train and test images with one valid embedding of ``model_version``:
    path, split, class_name, embedding (64 non-NULL numbers)."""
    version = model_version or default_model_version(embeddings)
    valid = (F.size("embedding") == EMBEDDING_SIZE) & (
        F.size(F.filter("embedding", lambda v: v.isNull() | F.isnan(v))) == 0)
    vectors = (embeddings.where((F.col("model_version") == F.lit(version)) & valid)
               .groupBy("image_path").agg(F.first("embedding").alias("embedding")))
    images = labelled_images(files).where(F.col("split").isin("train", "test"))
    return images.join(vectors, images["path"] == vectors["image_path"]).select(
        "path", "split", "class_name",
        F.transform("embedding", lambda v: v.cast("double")).alias("embedding"))


def _rank_of(scores: Column, true_index: Column) -> Column:
    """1-based rank of ``true_index`` in ``scores`` (descending; ties go to
    the smaller index, i.e. the earlier class name)."""
    true_score = F.element_at(scores, true_index + 1)
    ahead = F.filter(F.transform(scores, lambda s, i: F.struct(s.alias("s"), i.alias("i"))),
                     lambda x: (x["s"] > true_score) | ((x["s"] == true_score) & (x["i"] < true_index)))
    return F.size(ahead) + 1


def _accuracy(ranked: DataFrame, n_train: int) -> DataFrame:
    hit1 = F.coalesce((F.col("_rank") <= 1).cast("double"), F.lit(0.0))
    hit5 = F.coalesce((F.col("_rank") <= TOP_K).cast("double"), F.lit(0.0))
    return ranked.agg(F.lit(n_train).cast("long").alias("n_train"),
                      F.count(F.lit(1)).alias("n_test"),
                      F.coalesce(F.avg(hit1), F.lit(0.0)).alias("top1"),
                      F.coalesce(F.avg(hit5), F.lit(0.0)).alias("top5"))


class ClassifierRun:
    """Test predictions of a trained classifier head, and its accuracy."""

    def __init__(self, predictions: DataFrame, n_train: int):
        self.predictions = predictions
        self.n_train = n_train

    def report(self) -> DataFrame:
        return _accuracy(self.predictions, self.n_train).select(
            "n_train", "n_test", "top1", "top5")


def train_classifier(images: DataFrame, epochs: int = EPOCHS) -> ClassifierRun:
    """Multinomial logistic regression from embeddings to class names."""
    train = images.where(F.col("split") == "train").withColumn(
        "features", array_to_vector("embedding")).cache()
    test = images.where(F.col("split") == "test").withColumn(
        "features", array_to_vector("embedding"))
    indexer = StringIndexer(inputCol="class_name", outputCol="label",
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    classes = list(indexer.labels)
    model = LogisticRegression(family="multinomial", maxIter=epochs, regParam=1e-4,
                               featuresCol="features", labelCol="label").fit(
        indexer.transform(train))
    n_train = train.count()
    scored = model.transform(indexer.transform(test))
    names = F.array(*[F.lit(c) for c in classes])
    probs = F.slice(vector_to_array("probability"), 1, len(classes))
    out = scored.select(
        F.col("path").alias("image_path"), F.col("class_name").alias("true_class"),
        probs.alias("_p"), F.col("label").cast("int").alias("_true"))
    best = F.array_position("_p", F.array_max("_p")).cast("int")
    out = out.select(
        "image_path", "true_class",
        F.element_at(names, best).alias("predicted_class"),
        F.array_max("_p").alias("predicted_score"),
        F.when(F.col("_true") < len(classes), _rank_of(F.col("_p"), F.col("_true"))).alias("_rank"))
    return ClassifierRun(out, n_train)


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return embedded_images(read_table(spark, folder, "image_files"),
                           read_table(spark, folder, "image_embeddings"))


def classifier_head_query(spark: SparkSession, folder: str) -> DataFrame:
    return train_classifier(_images(spark, folder)).predictions.drop("_rank")


def image_classifier_experiment_query(spark: SparkSession, folder: str) -> DataFrame:
    return train_classifier(_images(spark, folder)).report()


def centroid_accuracy(images: DataFrame) -> DataFrame:
    """Top-1 and top-5 accuracy of cosine similarity to class centroids."""
    train = images.where(F.col("split") == "train")
    test = images.where(F.col("split") == "test")
    dims = (train.select("class_name", F.posexplode("embedding").alias("d", "v"))
            .groupBy("class_name", "d").agg(F.avg("v").alias("v")))
    centroids = (dims.groupBy("class_name")
                 .agg(F.array_sort(F.collect_list(F.struct("d", "v"))).alias("c"))
                 .orderBy("class_name").collect())
    classes = [r["class_name"] for r in centroids]
    matrix = np.array([[p["v"] for p in r["c"]] for r in centroids]).reshape(
        len(classes), -1) if classes else np.zeros((0, EMBEDDING_SIZE))
    norms = np.linalg.norm(matrix, axis=1)
    unit = matrix / np.where(norms > 0, norms, 1.0)[:, None]
    index = {c: i for i, c in enumerate(classes)}
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("_rank", T.IntegerType())])

    def task(batches):
        for batch in batches:
            emb = batch.column("embedding")
            n = batch.num_rows
            x = (emb.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                 if n else np.zeros((0, unit.shape[1])))
            xn = np.linalg.norm(x, axis=1)
            sims = (x @ unit.T) / np.where(xn > 0, xn, 1.0)[:, None]
            truth = np.array([index.get(c, -1) for c in batch.column("class_name").to_pylist()], dtype=int)
            if len(classes):
                own = sims[np.arange(n), truth][:, None]
                earlier = np.arange(len(classes)) < truth[:, None]
                ranks = ((sims > own) | ((sims == own) & earlier)).sum(axis=1) + 1
            else:
                ranks = np.zeros(n, dtype=int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array(ranks, pa.int32(), mask=truth < 0)], names=["path", "_rank"])

    ranked = test.select("path", "class_name", "embedding").mapInArrow(task, schema)
    return _accuracy(ranked, 0).select("n_test", "top1", "top5")


def topk_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return centroid_accuracy(_images(spark, folder))


LABELLED_FOLDER_SCAN_SQL = """
WITH f AS (SELECT path, length, string_split(path, '/') AS parts,
                  regexp_extract(path, '([^/]*)$', 1) AS name FROM image_files)
SELECT parts[len(parts) - 2] AS split, parts[len(parts) - 1] AS class_name,
       count(*) AS n_files, count(*) FILTER (WHERE length = 0) AS n_empty,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM f WHERE NOT starts_with(name, '.') AND regexp_matches(lower(name), '\\.(png|jpe?g)$')
GROUP BY 1, 2
"""

TOPK_ACCURACY_SQL = """
WITH v AS (SELECT model_version, count(embedding) AS n FROM image_embeddings
           GROUP BY 1 ORDER BY n DESC, model_version LIMIT 1),
f AS (SELECT path, string_split(path, '/') AS parts, regexp_extract(path, '([^/]*)$', 1) AS name
      FROM image_files),
img AS (SELECT path, parts[len(parts) - 2] AS split, parts[len(parts) - 1] AS class_name FROM f
        WHERE NOT starts_with(name, '.') AND regexp_matches(lower(name), '\\.(png|jpe?g)$')),
e AS (SELECT image_path, first(embedding)::DOUBLE[] AS emb FROM image_embeddings
      WHERE model_version = (SELECT model_version FROM v) AND len(embedding) = 64
        AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
      GROUP BY image_path),
ie AS (SELECT i.path, i.split, i.class_name, e.emb FROM img i JOIN e ON i.path = e.image_path
       WHERE i.split IN ('train', 'test')),
dims AS (SELECT class_name, d, avg(x) AS v
         FROM (SELECT class_name, unnest(emb) AS x, unnest(range(64)) AS d FROM ie WHERE split = 'train')
         GROUP BY 1, 2),
cent AS (SELECT class_name, list(v ORDER BY d) AS c FROM dims GROUP BY 1),
sims AS (SELECT t.path, c.class_name AS cls, list_cosine_similarity(t.emb, c.c) AS s
         FROM ie t, cent c WHERE t.split = 'test'),
ranked AS (SELECT path, cls, row_number() OVER (PARTITION BY path ORDER BY s DESC, cls) AS r FROM sims),
tr AS (SELECT t.path, r.r AS rnk FROM ie t LEFT JOIN ranked r ON r.path = t.path AND r.cls = t.class_name
       WHERE t.split = 'test')
SELECT count(*) AS n_test, coalesce(avg(CASE WHEN rnk <= 1 THEN 1.0 ELSE 0.0 END), 0) AS top1,
       coalesce(avg(CASE WHEN rnk <= 5 THEN 1.0 ELSE 0.0 END), 0) AS top5
FROM tr
"""
