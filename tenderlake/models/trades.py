"""Classify a tender's trade from its title and description."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract_all,
)

from tenderlake.analytics.facts import read_tenders
from tenderlake.functions.columns import alias_columns
from tenderlake.functions.text import clean_text, upper_text
from tenderlake.sources.tables import BIDDERS, read_table
from tenderlake.storage.scratch import materialize

FIRST_SCORED_DAY = date(2025, 1, 1)

_N_FEATURES = 1 << 16

# Term frequency multiplier for title words, since descriptions are mostly boilerplate.
_TITLE_WEIGHT = 3


def classify_trades(tenders: DataFrame, is_training: Column) -> DataFrame:
    """Learn ``label`` from ``title`` and ``description``, and return non-training tenders with a ``predicted`` label.

    Uses complement naive Bayes on hashed TF-IDF features, which fits in one pass and is robust to class imbalance.
    """
    title_words = flatten(array_repeat(_words("title"), _TITLE_WEIGHT))
    tokenized = tenders.withColumn("words", concat(title_words, _words("description")))
    term_counts = HashingTF(
        numFeatures=_N_FEATURES, inputCol="words", outputCol="counts"
    ).transform(tokenized)
    dataset = materialize(
        term_counts.select(
            "tender", "label", "counts", is_training.eqNullSafe(True).alias("trains")
        )
    )
    training = dataset.filter("trains")
    scoring = dataset.filter("NOT trains")

    indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
    if len(indexer.labels) < 2:
        only_label = lit(next(iter(indexer.labels), None)).cast("string")
        return scoring.select("tender", "label", only_label.alias("predicted"))
    stages = [
        IDF(inputCol="counts", outputCol="features", minDocFreq=1),
        NaiveBayes(
            labelCol="class",
            modelType="complement",
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training))
    return model.transform(scoring).select("tender", "label", "predicted")


def tender_trade_classifier(
    spark: SparkSession, data_dir: str, *, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the trade of later, undated and unlabelled tenders, training on labels from the bidder extracts."""
    extracts = (
        read_table(spark, data_dir, BIDDERS)
        .select("id_licitacion", "rubro_licitacion")
        .distinct()
    )
    labels = extracts.groupBy(alias_columns(tender=clean_text("id_licitacion"))).agg(
        F.max(upper_text("rubro_licitacion")).alias("label")
    )
    tenders = read_tenders(
        spark, data_dir, "title", "description", "published_at"
    ).join(labels, "tender", "left")
    is_before_cutoff = col("published_at").cast("date") < first_scored_day
    return classify_trades(tenders, is_before_cutoff & col("label").isNotNull())


def _words(column: str) -> Column:
    return regexp_extract_all(coalesce(column, lit("")), lit(r"[\p{L}\p{M}\d]+"), 0)
