"""Tests for the toxicity and quality classifiers: handwritten cases and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tenderlake.llm import quality
from tenderlake.llm.folding import tokenize_folded
from tenderlake.llm.labelled import sample_training_examples
from tenderlake.llm.lexicon_learning import learn_lexicon
from tenderlake.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    scale_features,
)
from tenderlake.llm.queries import quality_scores, toxicity_scores
from tenderlake.llm.toxicity import Lexicon
from tenderlake.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, words


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_scores(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts), "score").select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


# Synthetic, deliberately obfuscated spellings.
@pytest.mark.parametrize(
    "spelling",
    [
        "VILLAIN!",
        "v1ll41n",
        "vi11@in",
        "vіllаіn",
        "ｖｉｌｌａｉｎ",
        "vil​lain",
        "«𝐯illain»",
    ],
)
def test_folding_normalises_obfuscated_spellings(spelling):
    assert tokenize_folded(spelling) == tokenize_folded("villain")


def test_folding_preserves_accents_and_drops_numeric_tokens():
    assert tokenize_folded("AÑO año ano, 455 $5 r2") == ["año", "año", "ano", "r2"]


def test_toxicity_score_depends_on_term_weight_text_length_and_context(spark):
    # The abusive phrases are synthetic test data.
    lexicon = Lexicon({"rat": 1.0, "blight*": 0.5, "go away": 3.0}, ["lab rat"])
    raw_scores = {
        "you R4T": 1.0,
        "rate the brat": 0.0,
        "blighted blighter": 1.0,
        "go,\naway": 3.0,
        "a lab rat": 0.0,
        "a lab rat, you rat": 1.0,
        "word " * 399 + "rat": 0.5,
        "word " * 999_998 + "go away": 0.03,
    }
    expected = [raw / (1 + raw) for raw in raw_scores.values()] + [0.0] * len(
        EDGE_CASE_TEXTS
    )
    assert collect_scores(
        spark, lexicon, [*raw_scores, *EDGE_CASE_TEXTS]
    ) == pytest.approx(expected)


def test_learns_lexicon_with_stems_and_exceptions(spark):
    # Synthetic toxic terms: "zork" with any suffix, and "yelp" except in "quiet yelp".
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        tokens = words(rng, 40)
        if doc_id % 5 == 0:
            tokens[3], tokens[20], tokens[30] = (
                f"zork{tokens[3]}",
                "yelp",
                f"zork{tokens[30]}",
            )
        elif doc_id % 20 == 1:
            tokens[5] = tokens[25] = "quiet yelp"
        rows.append((doc_id, " ".join(tokens)))
    rows += [(400 + 5 * i, rows[0][1]) for i in range(200)]
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows])
    lexicon = learn_lexicon(make_documents_df(spark, rows, "label", "term"), labels_df)
    assert set(lexicon.weights) == {"zork*", *tokenize_folded("yelp")}
    assert " ".join(tokenize_folded("quiet yelp")) in lexicon.exceptions
    predictions = [
        score >= 0.5
        for score in collect_scores(
            spark, lexicon, ["Z0RKish y3lp", "quiet yelp, quiet yelp", "ba ce"]
        )
    ]
    assert predictions == [True, False, False]


def test_unseen_features_are_neutral():
    ratios = log_count_ratios(np.array([[10.0, 0, 0, 5], [0, 100, 0, 50]]))
    assert ratios[0] < 0 < ratios[1] and ratios[2] == 0 and abs(ratios[3]) < 0.1


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(40)]
    ratios = rng.normal(size=12)
    targets = rng.choice([-1, 1], len(rows))

    def objective(weights):
        margins = np.array(
            [scale_features(row, ratios) @ weights[row] + weights[-1] for row in rows]
        )
        return weights @ weights / 2 + np.maximum(0, 1 - targets * margins).sum()

    solution = dual_coordinate_descent(rows, targets, ratios, 1.0, tolerance=1e-6)
    assert all(
        objective(solution) < objective(solution + step) + 1e-3
        for step in rng.normal(0, 0.03, (300, 13))
    )


@pytest.mark.parametrize("features_per_shard", [8_000_000, 10_000])
def test_quality_model_separates_corrupted_text_from_prose(
    spark, monkeypatch, features_per_shard
):
    monkeypatch.setattr(quality, "FEATURES_PER_SHARD", features_per_shard)
    rng = random.Random(1)
    # Synthetic, deliberately corrupted text.
    corruptions = [
        " | ".join,
        lambda tokens: " ".join(tokens).upper(),
        lambda tokens: " ".join(f"{word} " * 5 for word in tokens),
    ]
    formatters = [
        *corruptions,
        *[lambda tokens: " ".join(tokens).capitalize() + "."] * 7,
    ]
    texts = [
        formatters[doc_id % 10](words(rng, rng.randint(10, 80)))
        for doc_id in range(600)
    ]
    is_prose = [doc_id % 10 >= len(corruptions) for doc_id in range(600)]
    labels_df = labels(
        spark, [(doc_id, int(is_prose[doc_id])) for doc_id in range(400)]
    )
    model = fit_quality_model(
        make_documents_df(spark, [*enumerate(texts), (3, None)], "label", "features"),
        labels_df,
    )

    assert (
        np.mean(
            (np.array(collect_scores(spark, model, texts[400:])) >= 0.5)
            == is_prose[400:]
        )
        > 0.97
    )
    long_prose_score, *edge_scores = collect_scores(
        spark, model, [" ".join(texts[3::10]) * 100, *EDGE_CASE_TEXTS]
    )
    assert (
        long_prose_score > 0.5
        and edge_scores[0] == edge_scores[1]
        and all(0 <= score <= 1 for score in edge_scores)
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(50)])
    dirty_labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0), (99, 1)],
    )
    assert_same_rows(
        sample_training_examples(docs_df, dirty_labels_df, 10), [("1", 1), ("5", 0)]
    )
    assert (
        sample_training_examples(
            docs_df, labels(spark, [(doc_id, 1) for doc_id in range(50)]), 10
        ).count()
        == 10
    )


def test_models_trained_on_empty_input_reject_nothing(spark):
    empty_inputs = make_documents_df(spark, []), labels(spark, [])
    model = fit_quality_model(*empty_inputs)
    lexicon = learn_lexicon(*empty_inputs)
    assert collect_scores(spark, model, ["a text", None]) == [0.5, 0.5]
    assert collect_scores(spark, lexicon, ["a text", None]) == [0.0, 0.0]
    assert collect_scores(spark, model, []) == collect_scores(spark, lexicon, []) == []


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_recall_is_high_for_both_classes(spark, large_data, job, label):
    held_out_df = (
        job(spark, large_data)
        .filter("held_out")
        .join(read_table(spark, large_data, "labels"), "doc_id")
    )
    recalls = (
        held_out_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)
