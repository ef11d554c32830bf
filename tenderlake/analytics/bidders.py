"""How suppliers fare against each other in tenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tenderlake.analytics.facts import bids, read_decided_bids, read_spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.numbers import parse_amount, sum_or_zero
from tenderlake.operators.contests import (
    count_defeated_competitors,
    find_frequent_pairs,
    pagerank,
)
from tenderlake.operators.joins import join_skewed
from tenderlake.sources.tables import BIDDERS, read_table
from tenderlake.storage.scratch import materialize


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bidder by its wins over the wins that chance would give it, with contract and order values."""
    every_bid = materialize(
        bids(read_table(spark, data_dir, BIDDERS), value=parse_amount("monto_contrato"))
    )
    decided = (
        every_bid.groupBy("tender")
        .agg(avg(col("won").cast("int")).alias("chance"))
        .filter("chance > 0")
    )
    n_won = count_if("won")
    n_decided = count("chance")
    expected_wins = F.sum("chance")
    measures = alias_columns(
        n_bids=count("*"),
        n_decided=n_decided,
        n_won=n_won,
        win_rate=try_divide(n_won, n_decided),
        expected_wins=expected_wins,
        score=try_divide(n_won, expected_wins),
        contract_total=sum_or_zero(when(col("won"), col("value"))),
    )
    cards = (
        join_skewed(every_bid, decided, ["tender"], "left")
        .groupBy("supplier")
        .agg(*measures)
    )
    sales = (
        read_spend_lines(spark, data_dir, "supplier")
        .groupBy("supplier")
        .agg(F.sum("spend").alias("order_spend"))
    )
    return cards.join(sales, "supplier", "left").fillna({"order_spend": 0.0})


def bidder_rivalry(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Find the pairs of suppliers that keep meeting in decided tenders, and who wins when they do."""
    decided = read_decided_bids(spark, data_dir)
    activity = decided.groupBy("supplier").count()
    pairs = find_frequent_pairs(decided, min_shared)
    for side in "ab":
        pairs = join_skewed(
            pairs, activity.toDF(f"supplier_{side}", f"n_{side}"), [f"supplier_{side}"]
        )
    n_either = col("n_a") + col("n_b") - col("n_shared")
    return pairs.withColumn("overlap", col("n_shared") / n_either).drop("n_a", "n_b")


def bidder_strength_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score suppliers by whom they beat, so that wins over strong rivals count for more."""
    decided = read_decided_bids(spark, data_dir)
    scores = pagerank(decided, damping, iterations)
    return scores.join(count_defeated_competitors(decided), "supplier", "left").fillna(
        {"n_beaten": 0}
    )
