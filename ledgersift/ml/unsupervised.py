"""Unsupervised learning on standardised features: k-means segmentation and anomaly detection."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.ml.vectors import VECTOR, fitting_rows
from ledgersift.operators.features import NUMERIC_FEATURES
from ledgersift.operators.labels import LABEL_COLUMN
from ledgersift.operators.ordered import with_group_rank
from ledgersift.operators.sampling import SEED

NUM_SEGMENTS = 8


def _float32_features() -> Column:
    """Round the features to single precision to drop floating-point noise that depends on summation order."""
    return F.array(*NUMERIC_FEATURES).cast("array<float>").cast("array<double>")


def with_segments(
    scaled: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = SEED,
    tolerance: float = 0.01,
    max_iter: int = 300,
) -> DataFrame:
    """Add each account's k-means ``segment``. ``num_segments`` is capped at the number of distinct feature vectors.

    Training stops when no centroid moves by more than ``tolerance`` standard deviations, or after
    ``max_iter`` iterations.
    """
    num_segments = (
        scaled.select(F.xxhash64(_float32_features()))
        .distinct()
        .limit(num_segments)
        .count()
    )
    if num_segments < 2:
        return scaled.withColumn("segment", F.lit(0))
    train_df, _ = fitting_rows(scaled, _float32_features())
    kmeans = KMeans(
        featuresCol=VECTOR,
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=max_iter,
        tol=tolerance,
    )
    vectors = scaled.withColumn(VECTOR, array_to_vector(_float32_features()))
    return kmeans.fit(train_df).transform(vectors).drop(VECTOR)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each account's segment size, segment alert rate and Euclidean distance to the segment centroid."""
    segment_stats = segmented.groupBy("segment").agg(
        F.count("*").alias("segment_size"),
        F.avg(LABEL_COLUMN).alias("segment_alert_rate"),
        *(F.avg(name).alias(f"mean_{name}") for name in NUMERIC_FEATURES),
    )
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in NUMERIC_FEATURES)
    )
    return segmented.join(F.broadcast(segment_stats), "segment").select(
        "acct_id",
        LABEL_COLUMN,
        "segment",
        "segment_size",
        distance.alias("distance"),
        "segment_alert_rate",
    )


def with_anomaly_scores(scaled: DataFrame, ridge: float = 0.1) -> DataFrame:
    """Add each account's Mahalanobis distance from the mean as ``anomaly_score``, and its ``anomaly_rank``.

    The distance is large for extreme values and for unusual combinations of ordinary values. ``ridge``
    is added to the diagonal of the covariance matrix because some features are nearly collinear.
    """
    num_features = len(NUMERIC_FEATURES)
    upper_indices = np.triu_indices(num_features)
    products_sql = ", ".join(
        f"{NUMERIC_FEATURES[i]} * {NUMERIC_FEATURES[j]}" for i, j in zip(*upper_indices)
    )
    moments = (
        scaled.select(F.posexplode(F.expr(f"array({products_sql})")))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    covariance = np.zeros((num_features, num_features))
    for pos, mean in moments:
        i, j = upper_indices[0][pos], upper_indices[1][pos]
        covariance[i, j] = covariance[j, i] = round(mean, 6)

    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + ridge * np.eye(num_features))
    ).tolist()
    whitened_exprs = [
        " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(row[: pos + 1], NUMERIC_FEATURES)
        )
        for pos, row in enumerate(whitening)
    ]
    distance = F.sqrt(sum(F.pow(F.expr(expr), 2) for expr in whitened_exprs))
    scores = scaled.withColumn(
        "anomaly_score", distance.cast("float").cast("double")
    ).drop(*NUMERIC_FEATURES)
    ranked = with_group_rank(scores, [], [-F.col("anomaly_score"), F.col("acct_id")])
    return ranked.withColumnRenamed("rank", "anomaly_rank").drop("group_rows")
