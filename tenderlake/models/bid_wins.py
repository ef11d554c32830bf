"""Predict a bid's win probability from features known before the award."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import parse_day
from tenderlake.functions.numbers import parse_amount
from tenderlake.functions.rut import rut_body
from tenderlake.functions.text import clean_text, has_value, parse_flag, upper_text
from tenderlake.operators.frames import with_pushdown_barrier
from tenderlake.operators.joins import join_skewed
from tenderlake.operators.regions import standardize_region
from tenderlake.sources.tables import BIDDERS, read_region_map, read_table
from tenderlake.storage.scratch import materialize

FIRST_SCORED_DAY = date(2025, 1, 1)

# Pseudo-count added to actual and expected wins, which shrinks suppliers with little history toward the average.
_PRIOR_WINS = 2.0
_FOLDS = 5


def build_bid_features(bidders: DataFrame, region_map: DataFrame) -> DataFrame:
    """Build bid- and tender-level features for the bids on awarded tenders that have a publication date."""
    parsed_columns = alias_columns(
        tender=clean_text("id_licitacion"),
        supplier=rut_body("rut_raw"),
        won=coalesce(parse_flag("adjudicado"), lit(False)),
        published_on=parse_day("fecha_publicacion"),
        estimate=parse_amount("monto_estimado"),
        region=upper_text("region_empresa"),
        buyer_region=upper_text("region_organismo"),
    )
    parsed = with_pushdown_barrier(
        bidders.filter(has_value("id_licitacion")).select(parsed_columns)
    )
    parsed = standardize_region(
        standardize_region(parsed, region_map), region_map, "buyer_region"
    )
    tender_aggs = [F.max(name).alias(name) for name in ("published_on", "estimate")]
    is_local = coalesce(col("region") == col("buyer_region"), lit(False))
    bid_aggs = alias_columns(won=F.max("won"), is_local=F.max(is_local))

    # Rows without a supplier are not bids, but they can still provide the tender's publication date.
    entries = materialize(
        parsed.groupBy("tender", "supplier").agg(*bid_aggs, *tender_aggs)
    )
    is_bid = col("supplier").isNotNull()
    tenders = entries.groupBy("tender").agg(
        *alias_columns(n_bids=count("supplier"), n_won=count_if(is_bid & col("won"))),
        *tender_aggs
    )
    awarded = tenders.filter(col("n_won") > 0).dropna(subset="published_on")
    return join_skewed(
        entries.filter(is_bid).select("tender", "supplier", "won", "is_local"),
        awarded,
        ["tender"],
    )


def predict_wins(bids: DataFrame, first_scored_day: date) -> DataFrame:
    """Fit a logistic regression on bids before ``first_scored_day`` and return the remaining bids with ``p_win``."""
    is_training = col("published_on") < first_scored_day
    with_strength = materialize(_with_supplier_strength(bids, is_training))
    tender_totals = with_strength.groupBy("tender").agg(
        *alias_columns(all_strength=F.sum("strength"), n_local=count_if("is_local"))
    )
    n_bids = col("n_bids")
    features = [
        log(n_bids),
        1 / n_bids,
        log("strength"),
        log(col("strength") / col("all_strength")),
        col("strength") / col("all_strength"),
        col("is_local").cast("double"),
        col("n_local") / n_bids,
        log1p(greatest("estimate", lit(0))),
        col("estimate").isNull().cast("double"),
    ]
    with_features = join_skewed(with_strength, tender_totals, ["tender"]).withColumn(
        "features", array_to_vector(array(features))
    )

    # The only bid on an awarded tender always wins, so it is excluded from training and needs no prediction.
    contested = with_features.filter(is_training & (n_bids > 1))
    training = materialize(
        contested.select("features", col("won").cast("double").alias("label"))
    )
    scored = with_features.filter(~is_training)
    if training.select("label").distinct().count() < 2:
        win_probability = 1 / n_bids
    else:
        scored = (
            LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4)
            .fit(training)
            .transform(scored)
        )
        win_probability = when(n_bids == 1, 1.0).otherwise(
            vector_to_array("probability")[1]
        )
    return scored.select("tender", "supplier", "won", win_probability.alias("p_win"))


def bid_win_model(
    spark: SparkSession, data_dir: str, *, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on earlier tenders and return the win probability and actual outcome of each later bid."""
    bids = build_bid_features(
        read_table(spark, data_dir, BIDDERS), read_region_map(spark, data_dir)
    )
    return predict_wins(bids, first_scored_day)


def _with_supplier_strength(bids: DataFrame, is_training: Column) -> DataFrame:
    """Add each supplier's ``strength``: the smoothed ratio of its training wins to the wins expected by chance.

    Training bids use out-of-fold values to prevent target leakage.
    """
    with_fold = bids.withColumn(
        "fold",
        when(is_training, pmod(xxhash64("tender"), lit(_FOLDS))).otherwise(_FOLDS),
    )
    fold_stats = (
        with_fold.filter(is_training)
        .groupBy("supplier", col("fold").alias("seen_in"))
        .agg(
            *alias_columns(
                wins=count_if("won"), expected=F.sum(col("n_won") / col("n_bids"))
            )
        )
    )
    strengths = (
        fold_stats.withColumn("fold", explode(sequence(lit(0), lit(_FOLDS))))
        .filter(col("fold") != col("seen_in"))
        .groupBy("supplier", "fold")
        .agg(
            ((F.sum("wins") + _PRIOR_WINS) / (F.sum("expected") + _PRIOR_WINS)).alias(
                "strength"
            )
        )
    )
    return join_skewed(with_fold, strengths, ["supplier", "fold"], "left").fillna(
        {"strength": 1.0}
    )
