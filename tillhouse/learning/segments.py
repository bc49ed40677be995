"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, log1p

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.operators.reuse import materialize
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.sources.raw import RawData

_RFM_COLUMNS = ("spend", "frequency", "recency_days")


def cluster_customers(rfm: DataFrame, count: int) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM metrics.

    Segments are numbered from 0 by ascending spend to keep labels comparable across runs.
    """
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_features = rfm.withColumn(
        "logs", array_to_vector(array(*map(log1p, _RFM_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)
    model = KMeans(k=count, seed=1, initSteps=5, maxIter=100, tol=0.005).fit(
        scaled_features
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return model.transform(scaled_features).select(*rfm.columns, segment)


def customer_segments(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS, count: int = 5
) -> DataFrame:
    """Assign each purchasing customer to an RFM segment for campaign targeting."""
    rfm = compute_rfm_metrics(RawData(spark, data_dir).sales, period)
    return cluster_customers(materialize(rfm, "habits"), count)
