"""Sender segmentation by transaction count, total amount and number of recipients."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    floor,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.functions.values import is_positive
from tallyhouse.session import run_concurrently
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

_FEATURES = ("n_rows", "total_amount", "n_recipients")
_CELLS_PER_STDDEV = 20
_SEEDS = (1, 2, 3)


def segment_senders(transactions: DataFrame, n_segments: int = 6) -> DataFrame:
    """Return each sender's features and ``segment``, using k-means on standardised log features.

    Senders are first binned into a fine grid, with cells weighted by sender count, so iteration
    cost does not grow with the data. Each sender is then assigned to its nearest centre. Segments
    are numbered from least to most active.
    """
    senders = materialize(
        transactions.filter(col("nameOrig").isNotNull() & is_positive("amount"))
        .groupBy(col("nameOrig").alias("name_sender"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("total_amount"),
            count_distinct("nameDest").alias("n_recipients"),
        )
    )
    log_features = [log1p(feature) for feature in _FEATURES]
    stats = senders.agg(*[array(avg(x), stddev_pop(x)) for x in log_features]).first()
    if stats[0][0] is None:
        return senders.withColumn("segment", lit(1).cast("long"))
    scaled = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_features, stats)
    ]
    cells = materialize(
        senders.groupBy(
            array(*[floor(x * _CELLS_PER_STDDEV) for x in scaled]).alias("cell")
        )
        .agg(
            array(*[avg(x) for x in scaled]).alias("centre"),
            count("*").alias("n_senders"),
        )
        .orderBy("cell")
    )
    centres = sorted(_fit_cluster_centres(cells, n_segments), key=sum)
    distances = array(
        *[sum((x - c) ** 2 for x, c in zip(scaled, centre)) for centre in centres]
    )
    return senders.withColumn(
        "segment", array_position(distances, array_min(distances))
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sender with a positive payment to one of six segments."""
    return segment_senders(datasets.raw_transactions(spark, data_dir))


def _fit_cluster_centres(cells: DataFrame, n_clusters: int) -> list[list[float]]:
    """Run weighted k-means once per seed and return the centres of the lowest-cost model."""
    if len(first_cells := cells.take(n_clusters + 1)) <= n_clusters:
        return [cell.centre for cell in first_cells]
    points = cells.select(array_to_vector(col("centre")).alias("features"), "n_senders")

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, weightCol="n_senders", seed=seed, maxIter=200, tol=2e-3
        )
        return kmeans.fit(points)

    models = run_concurrently(cells.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
