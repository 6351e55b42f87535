"""Learned jobs over track audio features, with Spark ML pipelines.

Features are assembled from columns (``VectorAssembler``) and every model trains and
scores as distributed Spark ML stages, so the data never leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import conversion as V
from tracklake.operators import cleaning as C
from tracklake.session import work_root

# Numeric inputs of the popularity model, read from the raw text.
NUMERIC_FEATURES = [
    "duration_ms", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Audio character used for clustering and similarity.
AUDIO_FEATURES = ["energy", "valence", "acousticness", "speechiness", "liveness", "instrumentalness"]


def popularity_examples(latest_raw: DataFrame) -> DataFrame:
    """Latest track versions that pass cleaning, with numeric features and popularity 0-100.

    Columns: id, popularity (double), release_year, explicit (0/1), danceability band and
    the numeric features; rows with any feature missing or not numeric are left out.
    """
    clean = C.clean_tracks(latest_raw)
    pop, _ = V.to_int(F.col("popularity"))
    cols = [F.col("id"), pop.cast("double").alias("label"),
            F.col("release_year").cast("double").alias("release_year"),
            F.when(F.col("explicit") == "1", 1.0).when(F.col("explicit") == "0", 0.0).alias("explicit"),
            F.col("danceability").alias("band")]
    cols += [V.to_double(F.col(c))[0].alias(c) for c in NUMERIC_FEATURES]
    examples = clean.select(*cols)
    features = ["release_year", "explicit"] + NUMERIC_FEATURES
    ok = F.col("label").between(0, 100)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    return examples.filter(ok)


def is_held_out(id_col: str = "id") -> F.Column:
    """Held-out examples: ids whose last character is a digit."""
    return F.col(id_col).rlike(r"[0-9]\z")


def popularity_model(examples: DataFrame) -> DataFrame:
    """Train on examples that are not held out; predict popularity for the held-out ones.

    A linear model over release year, explicit flag, the one-hot danceability band and the
    audio features, fitted from the normal equations: one distributed pass aggregates the
    feature products, so training cost grows linearly with the examples. (Boosted trees
    were tried and were both slower and less accurate on held-out tracks.) Returns
    ``(id, predicted)`` for every held-out example.
    """
    # Every stage of the pipeline reads the examples, so they are worked out once.
    work_root(examples.sparkSession)
    examples = examples.checkpoint()
    train = examples.filter(~is_held_out())
    test = examples.filter(is_held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="band", outputCol="band_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["band_ix"], outputCols=["band_vec"]),
        VectorAssembler(inputCols=["release_year", "explicit", "band_vec"] + NUMERIC_FEATURES,
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label"),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", F.col("prediction").alias("predicted"))


def audio_vectors(tracks: DataFrame) -> DataFrame:
    """Tracks whose six audio features are all present and not NaN, with a feature vector."""
    ok = F.lit(True)
    for c in AUDIO_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    return VectorAssembler(inputCols=AUDIO_FEATURES, outputCol="features").transform(
        tracks.filter(ok).select("id", *AUDIO_FEATURES))


def audio_clusters(tracks: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means clusters of standardized audio features: ``(id, cluster)`` per track."""
    vectors = audio_vectors(tracks).checkpoint()
    points = vectors.count()
    if points == 0:
        return vectors.select("id", F.lit(None).cast("int").alias("cluster"))
    k = min(k, points)
    model = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed),
    ]).fit(vectors)
    return model.transform(vectors).select("id", F.col("cluster").cast("int"))
