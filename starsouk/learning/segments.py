"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, log1p

from starsouk.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each customer a ``segment_no``, numbered from 1 in ascending order of mean spend.

    Segments are k-means clusters of the log-transformed, standardized RFM features.
    """
    customers = materialize(rfm_df)
    if customers.isEmpty():
        return customers.withColumn("segment_no", lit(1))
    features_df = customers.withColumn(
        "point", array_to_vector(array(*map(log1p, RFM_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    model = Pipeline(stages=[scaler, KMeans(k=num_segments, seed=1)]).fit(features_df)
    clustered_df = model.transform(features_df)

    clusters_by_spend = sorted(
        (spend, cluster)
        for cluster, spend in clustered_df.groupBy("prediction")
        .avg("monetary")
        .collect()
    )
    spend_rank = array_position(
        lit([cluster for _, cluster in clusters_by_spend]), col("prediction")
    )
    return clustered_df.select(
        *customers.columns, spend_rank.cast("int").alias("segment_no")
    )
