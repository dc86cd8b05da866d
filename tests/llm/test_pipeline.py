"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import random

import pytest

import corpus_pipeline
from rillworks.llm.tables import CheckpointStore
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import make_df, sort_rows, collect_tuples

INSULTS = ["idiot", "moron", "pathetic", "scum", "worthless"]
CLEAN_DOCUMENTS = [(n, random_text(n, 100)) for n in range(60)]
REJECTED_BY_STAGE = {
    "toxicity": [
        (
            100 + n,
            " ".join([random_text(100 + n, 40), *random.Random(n).sample(INSULTS, 3)]),
        )
        for n in range(12)
    ],
    "exact_dedup": [
        (200, random_text(1, 100).replace(" ", "\n")),
        *(edge_case_documents()[n] for n in (0, 1, 4, 9)),
    ],
    "near_dedup": [(300, random_text(2, 95)), (301, random_text(2, 100).upper())],
    "decontamination": [(400, f"{random_text(400, 50)} {random_text(999, 12)}")],
    "sentencepiece": [],
}
RETAINED_EDGE_CASES = [edge_case_documents()[n] for n in (2, 3, 5, 6, 7, 8, 10)]


@pytest.fixture
def tables(spark, tmp_path):
    labels = [*((n, 0) for n in range(30)), *((100 + n, 1) for n in range(8))]
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_df(
        spark, [(1, random_text(999, 30))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, tables):
    remaining_rows = [
        *CLEAN_DOCUMENTS,
        *RETAINED_EDGE_CASES,
        *(row for rows in REJECTED_BY_STAGE.values() for row in rows),
    ]
    input_df = docs_df = make_documents_df(spark, remaining_rows)
    with CheckpointStore(spark) as checkpoints:
        for name, stage in corpus_pipeline.STAGES:
            docs_df = checkpoints.store(stage(spark, docs_df, tables))
            for row in REJECTED_BY_STAGE[name]:
                remaining_rows.remove(row)
            if name != "sentencepiece":
                assert docs_df.dtypes == input_df.dtypes
                assert collect_tuples(docs_df.select("doc_id", "text")) == sort_rows(
                    remaining_rows
                ), name
        assert collect_tuples(docs_df.select("doc_id", "round_trip")) == sort_rows(
            (doc_id, True) for doc_id, _ in remaining_rows
        )


def test_pipeline_handles_empty_input(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    result_df = corpus_pipeline.run(spark, tables)
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert result_df.isEmpty()
