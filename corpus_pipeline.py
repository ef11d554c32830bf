"""Training data pipeline: filter, deduplicate and pack raw documents into token sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, whose labelled documents are
used to train the two classifiers. All stages except the last preserve the input columns and return an empty
DataFrame for empty input. Texts are never truncated for processing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tenderlake.llm.line_chunks import remove_repeated_chunks
from tenderlake.llm.near_duplicates import drop_near_duplicates
from tenderlake.llm.queries import (
    DECISION_THRESHOLD,
    learn_corpus_lexicon,
    fit_corpus_quality_model,
    pack_with_checksums,
)
from tenderlake.sources.tables import read_table
from tenderlake.storage.scratch import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return docs.filter(
        fit_corpus_quality_model(spark, sf_dir).score("text") >= DECISION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon classifies as toxic. Documents with null or empty text are kept."""
    return docs.filter(
        learn_corpus_lexicon(spark, sf_dir).score("text") < DECISION_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that become empty as a result.

    Documents whose text was already null or empty are kept. ``n_chars`` is recomputed if present.
    """
    deduplicated = remove_repeated_chunks(docs, drop_emptied=True)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents' token IDs as segments of 2,048-token sequences. Null text is treated as an empty string."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
