"""Tender analytics: competition, savings, time to award, sustainability criteria and linked orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    median,
    when,
    year,
)

from tenderlake.analytics.facts import (
    AWARDED,
    OPEN,
    read_spend_lines,
    read_tender_rows,
    read_tenders,
)
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.dates import working_days_between
from tenderlake.functions.numbers import OUTLIER_LIMIT
from tenderlake.operators.deliveries import summarize_latest, drop_superseded
from tenderlake.operators.joins import join_null_safe, join_skewed
from tenderlake.operators.median import exact_median
from tenderlake.plans.calendar import FIRST_DAY, LAST_DAY
from tenderlake.storage.scratch import materialize


def tender_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bidder counts for closed tenders by year and region, including no-bid and single-bid tenders."""
    header_columns = ("estado", "published_at", "region")
    tender_rows = read_tender_rows(spark, data_dir, *header_columns, "bidder")
    tenders = summarize_latest(
        tender_rows,
        "tender",
        n_bidders=count_distinct("bidder"),
        **{name: F.max(name) for name in header_columns},
    )
    n_bidders = col("n_bidders")
    measures = alias_columns(
        n_tenders=count("*"),
        n_no_bidder=count_if(n_bidders == 0),
        n_single_bidder=count_if(n_bidders == 1),
        mean_bidders=avg(n_bidders),
        max_bidders=F.max(n_bidders),
    )
    closed_tenders = tenders.filter(~col("estado").eqNullSafe(OPEN))
    return closed_tenders.groupBy(year("published_at").alias("year"), "region").agg(
        *measures
    )


def award_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare awarded and estimated amounts by year, sector and currency, excluding non-positive values and outliers."""
    estimated = col("estimated_amount")
    awarded = col("awarded_amount")
    keys = ["year", "sector", "currency"]
    columns = (
        "estado",
        "awarded_at",
        "sector",
        "currency",
        "estimated_amount",
        "awarded_amount",
    )
    tenders = materialize(
        read_tenders(spark, data_dir, *columns)
        .filter(col("estado") == AWARDED)
        .filter(
            (estimated > 0)
            & (awarded > 0)
            & (greatest(estimated, awarded) <= OUTLIER_LIMIT)
        )
        .withColumns({"year": year("awarded_at"), "ratio": awarded / estimated})
    )
    totals = tenders.groupBy(keys).agg(
        *alias_columns(
            n_tenders=count("*"),
            n_over_budget=count_if(awarded > estimated),
            estimated=F.sum(estimated),
            awarded=F.sum(awarded),
        )
    )
    return join_null_safe(
        totals,
        exact_median(tenders, keys, "ratio").select(
            *keys, *alias_columns(median_ratio="median")
        ),
        keys,
    )


def tender_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many working days each buyer takes from closing a tender to awarding it."""
    date_columns = ("closes_at", "awarded_at", "award_due_at")
    close_date, award_date, due_date = (col(name).cast("date") for name in date_columns)
    tenders = (
        read_tenders(spark, data_dir, "estado", "buyer", *date_columns)
        .filter((col("estado") == AWARDED) & col("buyer").isNotNull())
        .filter(
            (close_date >= FIRST_DAY)
            & (close_date <= award_date)
            & (award_date <= LAST_DAY)
        )
        .withColumn("days", working_days_between(close_date, award_date))
    )
    # Spark's median keeps one counter per distinct value. The calendar range limits the cardinality of the durations.
    return tenders.groupBy("buyer").agg(
        *alias_columns(
            n_tenders=count("*"),
            mean_days=avg("days"),
            median_days=median("days"),
            max_days=F.max("days"),
            n_overdue=count_if(award_date > due_date),
        )
    )


def sustainability_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tenders with environmental and social criteria by year and sector, ignoring null flags."""
    tenders = read_tenders(
        spark, data_dir, "published_at", "sector", "is_environmental", "is_social"
    )
    measures = [count("*").alias("n_tenders")]
    for criterion in ("environmental", "social"):
        flag = col(f"is_{criterion}")
        measures += [
            count(flag).alias(f"n_{criterion}_known"),
            avg(flag.cast("int")).alias(f"{criterion}_share"),
        ]
    return tenders.groupBy(year("published_at").alias("year"), "sector").agg(*measures)


def tender_order_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tenders to the orders that reference them, reporting unknown tenders and spend with non-winning suppliers."""
    winner = when(col("awarded_quantity") > 0, col("bidder")).alias("supplier")
    tender_rows = read_tender_rows(
        spark, data_dir, "estado", "bidder", "awarded_quantity"
    )
    offers = materialize(
        tender_rows.groupBy("tender", "periodo", winner).agg(
            F.max("estado").alias("estado")
        )
    )
    tenders = summarize_latest(
        offers, "tender", estado=F.max("estado"), n_winners=count("supplier")
    )
    winners = drop_superseded(offers, offers, "tender").select(
        "tender", "supplier", lit(True).alias("won")
    )

    is_non_winner = col("supplier").isNotNull() & col("won").isNull()
    spend_lines = read_spend_lines(spark, data_dir, "tender", "supplier").dropna(
        subset="tender"
    )
    order_totals = (
        join_skewed(spend_lines, winners, ["tender", "supplier"], "left")
        .groupBy("tender")
        .agg(
            *alias_columns(
                n_orders=count_distinct("order"),
                spend=F.sum("spend"),
                non_winner_spend=F.sum(when(is_non_winner, col("spend"))),
                first_order=F.min("day"),
            )
        )
    )
    measures = ["n_winners", "n_orders", "spend", "non_winner_spend"]
    joined = tenders.join(order_totals, "tender", "full").fillna(0, measures)
    return joined.select(
        "tender",
        col("periodo").isNotNull().alias("known"),
        "estado",
        *measures,
        "first_order",
    )
