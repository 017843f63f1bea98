"""Market segmentation by clustering postal codes."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, least, lit, log1p

from parcelflow.jobs import job
from parcelflow.operators.metrics import price_per_sqft
from parcelflow.operators.quantiles import median_measures, summarise
from parcelflow.plans import inputs
from parcelflow.sources.storage import materialise


@job
def postal_market_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster postal codes by median price, price per square foot and days on market.

    The medians are log-transformed and standardised so that k-means weights them equally.
    Clusters are numbered in ascending order of price.
    """
    sales = (
        inputs.sales(
            spark,
            data_dir,
            "postal_code",
            "close_price",
            "living_area",
            "days_on_market",
        )
        .where("postal_code IS NOT NULL")
        .where("close_price > 0 AND living_area > 0 AND days_on_market >= 0")
        .withColumn("price_per_sqft", price_per_sqft())
        .drop("living_area")
    )
    measures = median_measures("close_price", "price_per_sqft", "days_on_market")
    medians = materialise(summarise(sales, ["postal_code"], measures))
    if medians.isEmpty():
        return medians.withColumn("cluster_no", lit(0))

    log_medians = (log1p(least(name, lit(sys.float_info.max))) for name in measures)
    features = medians.withColumn("logs", array_to_vector(array(*log_medians)))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        features
    )

    price_levels = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(range(len(price_levels)), key=price_levels.__getitem__)
    cluster_no = array_position(lit(clusters_by_price), col("prediction")) - 1
    return model.transform(features).select(
        *medians.columns, cluster_no.cast("int").alias("cluster_no")
    )
