"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.awkward_data import read_rows
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_lines,
    make_sentence,
)


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_data, name, stage):
    extra_cols = ("score", "kept", "label", "document", "ids")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "x"),
        (None, "No id here."),
        (20, make_sentence(random.Random(0), 100_000)),
    ]
    result_df = stage(spark, make_documents_df(spark, rows, *extra_cols), small_data)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        assert result_df.columns == ["doc_id", "text", *extra_cols]
        assert set(result_df.collect()) <= {(*row, *extra_cols) for row in rows}
    assert (
        stage(spark, make_documents_df(spark, [], *extra_cols), small_data).count() == 0
    )


def test_line_deduplication_updates_n_chars(spark, corpus):
    rng = random.Random(1)
    passage = make_sentence(rng, 70)
    unique_line = make_lines(rng, 1)[0]
    rows = [(1, passage, 0), (2, f"{unique_line}\n{passage}", 0), (3, passage, 0)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, corpus)
    assert_same_rows(
        deduped_df, [(1, passage, len(passage)), (2, unique_line, len(unique_line))]
    )


def test_pipeline_packs_clean_documents_without_duplicates(spark, corpus):
    segments = (
        corpus_pipeline.run(spark, corpus).orderBy("sequence_id", "offset").collect()
    )
    starts = list(
        accumulate((len(segment.ids) for segment in segments[:-1]), initial=0)
    )
    assert [
        segment.sequence_id * 2048 + segment.offset for segment in segments
    ] == starts

    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}
    packed_ids = {segment.doc_id for segment in segments}
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)

    def compute_retention_rate(**filters):
        matching_ids = [
            row["doc_id"]
            for row in read_rows(corpus, "labels")
            if filters.items() <= row.items()
        ]
        return len(packed_ids.intersection(matching_ids)) / len(matching_ids)

    assert compute_retention_rate(quality=1, toxic=0) > 0.85
    assert (
        compute_retention_rate(quality=0) < 0.05
        and compute_retention_rate(toxic=1) < 0.15
    )
