"""Supplier segmentation by spend, order count, buyer count and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tenderlake.analytics.facts import read_spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.session import run_concurrently
from tenderlake.storage.scratch import materialize

_MEASURES = ("spend", "n_orders", "n_buyers", "idle_days")
_SUPPLIERS_PER_PARTITION = 500_000


def compute_supplier_metrics(lines: DataFrame) -> DataFrame:
    """Compute each supplier's spend, order count, buyer count and idle days as of the latest order overall."""
    suppliers = materialize(
        lines.dropna(subset="supplier")
        .groupBy("supplier")
        .agg(
            *alias_columns(
                spend=F.sum("spend"),
                n_orders=count_distinct("order"),
                n_buyers=count_distinct("buyer"),
                last_day=F.max("day"),
            )
        )
    )
    (as_of_date,) = suppliers.agg(F.max("last_day")).first()
    return suppliers.withColumn(
        "idle_days", datediff(lit(as_of_date), "last_day")
    ).drop("last_day")


def assign_segments(
    suppliers: DataFrame, n_segments: int, seeds: tuple[int, ...]
) -> DataFrame:
    """Add a k-means ``cluster`` based on standardized log metrics, using the lowest-cost model across ``seeds``."""
    log_metrics = [log1p(greatest(name, lit(0))) for name in _MEASURES]
    n_suppliers, means, stddevs = suppliers.agg(
        count("*"),
        array([avg(metric) for metric in log_metrics]),
        array([stddev_pop(metric) for metric in log_metrics]),
    ).first()
    if not n_suppliers:
        return suppliers.withColumn("cluster", lit(0))

    # K-means initialization samples rows by partition and position. Fixing both, and rounding away the
    # noise in floating-point sums, makes the segments deterministic.
    scaled = [
        (metric - mean) / (stddev if stddev > 1e-9 else 1)
        for metric, mean, stddev in zip(log_metrics, means, stddevs)
    ]
    with_features = suppliers.withColumn(
        "features", array_to_vector(array([F.round(value, 6) for value in scaled]))
    )
    n_partitions = 2 + n_suppliers // _SUPPLIERS_PER_PARTITION
    training = (
        with_features.repartition(n_partitions, "supplier")
        .sortWithinPartitions("supplier")
        .persist()
    )
    # Only the row solver handles fewer distinct suppliers than segments.
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.005, solver="row")
        for seed in seeds
    ]
    try:
        models = run_concurrently(
            suppliers.sparkSession,
            lambda estimator: estimator.fit(training),
            estimators,
        )
    finally:
        training.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / n_suppliers, 6)
    )
    return (
        best_model.setPredictionCol("cluster").transform(with_features).drop("features")
    )


def supplier_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 5,
    seed: int = 42,
    n_starts: int = 3,
) -> DataFrame:
    """Segment suppliers by spend, order count, buyer count and days since their last order."""
    suppliers = compute_supplier_metrics(
        read_spend_lines(spark, data_dir, "supplier", "buyer")
    )
    return assign_segments(suppliers, n_segments, tuple(range(seed, seed + n_starts)))
