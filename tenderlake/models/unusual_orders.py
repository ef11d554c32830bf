"""Detect orders that are anomalous for their buyer.

Each buyer has a log-normal model of its order amounts and frequency models of its suppliers, weekdays
and product segments. All are leave-one-out estimates, shrunk toward the whole market when the buyer has
few orders. Surprisal is measured in nats, so the four components add up to one anomaly score.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    signum,
    struct,
    var_pop,
    weekday,
)

from tenderlake.analytics.facts import read_spend_lines, spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.operators.joins import join_null_safe, join_skewed
from tenderlake.sources.tables import RECURRING_ORDERS, read_table
from tenderlake.storage.scratch import materialize

# Weight of the market-wide prior, as an equivalent number of the buyer's own orders.
_PRIOR_ORDERS = 10

# Variance floor, so that a 10% deviation is not anomalous even when all amounts are equal.
_MIN_VARIANCE = 0.01

# Maps each categorical feature to its source column.
_BEHAVIOUR_FEATURES = {
    "supplier": "supplier",
    "timing": "weekday",
    "product": "segment",
}

_ORDER_KEYS = ["buyer", "id_oc"]


def score_orders(lines: DataFrame) -> DataFrame:
    """Return one row per buyer and order, with its surprisal components, total score and rank within the buyer.

    Every spend line counts, however small: an order takes the maximum surprisal over each of its suppliers, weekdays
    and segments. ``supplier`` and ``segment`` hold the highest-scoring values.
    """
    lines = lines.dropna(subset="buyer").withColumns(
        {"id_oc": col("order"), "weekday": weekday("day")}
    )
    subtotals = materialize(
        lines.groupBy(*_ORDER_KEYS, *_BEHAVIOUR_FEATURES.values()).agg(
            *alias_columns(day=F.min("day"), spend=F.sum("spend"))
        )
    )
    totals = subtotals.groupBy(_ORDER_KEYS).agg(
        *alias_columns(day=F.min("day"), amount=F.sum("spend"))
    )
    orders = materialize(
        totals.withColumn("size", signum("amount") * log1p(F.abs("amount")))
    )
    n_market, market_mean, market_variance = orders.agg(
        count("*"), avg("size"), var_pop("size")
    ).first()

    deviation = col("size") - lit(market_mean)
    buyer_stats = orders.groupBy("buyer").agg(
        *alias_columns(
            weight=count("*") - 1 + _PRIOR_ORDERS,
            total=F.sum(deviation),
            squares=F.sum(deviation**2),
        )
    )
    mean = (col("total") - deviation) / col("weight")
    variance = (
        col("squares") - deviation**2 + lit(market_variance) * _PRIOR_ORDERS
    ) / col("weight") - mean**2
    scored = join_skewed(orders, buyer_stats, ["buyer"]).withColumn(
        "amount_surprise",
        (deviation - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE)) / 2,
    )
    for feature, column in _BEHAVIOUR_FEATURES.items():
        feature_values = subtotals.select(*_ORDER_KEYS, column).distinct()
        value_counts = feature_values.groupBy("buyer", column).agg(
            count("*").alias("n_own")
        )
        frequencies = join_null_safe(
            value_counts,
            value_counts.groupBy(column).agg(F.sum("n_own").alias("n_all")),
            [column],
        )
        probability = (
            col("n_own") - 1 + col("n_all") / n_market * _PRIOR_ORDERS
        ) / col("weight")
        value_scores = join_skewed(frequencies, buyer_stats, ["buyer"]).select(
            "buyer", column, *alias_columns(surprise=-log(probability))
        )
        most_anomalous = F.max(struct("surprise", column))
        by_order = join_null_safe(
            feature_values, value_scores, ["buyer", column]
        ).groupBy(_ORDER_KEYS)
        score_columns = [
            most_anomalous[column].alias(column),
            most_anomalous["surprise"].alias(f"{feature}_surprise"),
        ]
        scored = scored.join(by_order.agg(*score_columns), _ORDER_KEYS)

    surprisals = {
        name: col(f"{name}_surprise") for name in ("amount", *_BEHAVIOUR_FEATURES)
    }
    top_component = greatest(
        *(
            struct(alias_columns(size=surprisal, part=lit(name)))
            for name, surprisal in surprisals.items()
        )
    )
    score_columns = alias_columns(
        main_reason=top_component["part"], score=F.round(sum(surprisals.values()), 2)
    )
    order_columns = ["id_oc", "buyer", "supplier", "segment", "day", "amount"]
    return _rank_within_buyer(
        materialize(scored.select(*order_columns, *surprisals.values(), *score_columns))
    )


def order_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each buyer's orders by how anomalous their amount, supplier, timing and products are for that buyer."""
    return score_orders(
        read_spend_lines(spark, data_dir, "buyer", "supplier", "segment")
    )


def recurring_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by anomaly score for buyers with recurring purchase patterns, where deviations are clearest."""
    return score_orders(
        spend_lines(
            read_table(spark, data_dir, RECURRING_ORDERS),
            "buyer",
            "supplier",
            "segment",
        )
    )


def _rank_within_buyer(scored: DataFrame) -> DataFrame:
    """Add the ``rank`` by descending score within each buyer. The window runs over distinct scores to stay small."""
    score_window = Window.partitionBy("buyer").orderBy(desc("score"))
    rank = F.sum("count").over(score_window) - col("count") + 1
    ranks = (
        scored.groupBy("buyer", "score").count().withColumn("rank", rank).drop("count")
    )
    return join_skewed(scored, ranks, ["buyer", "score"])
