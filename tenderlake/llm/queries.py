"""Jobs that run the operators on a data directory with ``documents``, ``labels``, ``embeddings`` and ``pages`` tables.

When an operator's output is large, its job returns checksums that can be used to compare runs.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, sha2, size, substring, to_json

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.byte_bpe import ByteBpe, read_ranks
from tenderlake.llm.expressions import let
from tenderlake.llm.labelled import HeldOutFold
from tenderlake.llm.lexicon_learning import learn_lexicon
from tenderlake.llm.line_chunks import remove_repeated_chunks
from tenderlake.llm.near_duplicates import cluster_near_duplicates
from tenderlake.llm.neighbours import nearest_neighbours
from tenderlake.llm.packing import pack_documents
from tenderlake.llm.quality import QualityModel, fit_quality_model
from tenderlake.llm.style_tree import extract_main_text
from tenderlake.llm.toxicity import Lexicon
from tenderlake.llm.vocabularies import tokenizer_file
from tenderlake.llm.word_encoder import WordEncoder
from tenderlake.sources.tables import read_table

# These folds are held out from training and used to evaluate the classifiers.
QUALITY_FOLD = HeldOutFold(n_folds=3, remainder=1)
TOXICITY_FOLD = HeldOutFold(n_folds=5, remainder=0)
DECISION_THRESHOLD = 0.5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each segment's location and checksum."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a lexicon trained on the labelled documents."""
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        learn_corpus_lexicon(spark, data_dir),
        TOXICITY_FOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model trained on the labelled documents."""
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        fit_corpus_quality_model(spark, data_dir),
        QUALITY_FOLD,
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the nearest neighbours, among all embeddings, of each one whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and report each document's removed line numbers."""
    cleaned = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), report=True
    )
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level BPE vocabulary."""
    bpe = ByteBpe(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    ids_csv = let(
        to_json("ids").cast("binary"),
        lambda ids_json: substring(ids_json, 2, length(ids_json) - 2),
    )
    return encoded.select(
        "doc_id",
        *alias_columns(
            n_tokens=size("ids").cast("long"),
            ids_sha256=sha2(ids_csv, 256),
            decoded_sha256=sha2(bpe.decode("ids"), 256),
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents using the lowercase word vocabulary and add a CRC-32 of each segment's token ids."""
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"), drops_white_space=True)
    segments = pack_documents(documents, encoder, separator_id=1).withColumn(
        "ids_crc32", _crc32_of_ids("ids")
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _crc32_of_ids(ids_column: str) -> Column:
    @arrow_udf("long")
    def crc32_of_ids(segments: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(segment.values.to_numpy().astype("<u4"))
                for segment in segments
            ],
            pa.int64(),
        )

    return crc32_of_ids(ids_column)


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, fold: HeldOutFold
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~fold.holds_row())
        .select("doc_id", col(column).alias("label"))
    )


def _predict_labels(
    documents: DataFrame, model: QualityModel | Lexicon, fold: HeldOutFold
) -> DataFrame:
    scored = documents.select(
        "doc_id", *alias_columns(held_out=fold.holds_row(), score=model.score("text"))
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
