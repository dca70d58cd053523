"""Test that each pipeline stage handles its injected cases and leaves other documents unchanged."""

import pytest

import corpus_pipeline
from dumpstage.llm.tables import read_corpus_table
from dumpstage.llm.workspace import Workspace
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCS = {i: random_text(200, i) for i in range(60)}
LOW_QUALITY_DOCS = {
    100 + i: random_text(80, -i).upper().replace(" ", "!! ") for i in range(20)
}
QUESTION = random_text(30, "question")
# The email address is synthetic.
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: apply_random_edits(CLEAN_DOCS[2], 2, 0),
    202: f"{random_text(90, 'a')} {QUESTION} {random_text(90, 'b')}",
    203: f"{random_text(90, 'c')} jo@mail.example {random_text(90, 'd')}",
}


def to_document_rows(rows):
    return [
        (i, text, None, ("a", "b", None)[(i or 0) % 3], len(text or ""))
        for i, text in rows
    ]


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=to_document_rows(
            [
                *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
                (3, CLEAN_DOCS[3]),
            ]
        ),
        labels=[
            (i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | LOW_QUALITY_DOCS if i % 2
        ],
        benchmark=[(1, QUESTION)],
    )
    stage_dfs = [
        with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            Workspace(spark).keep(stage(spark, stage_dfs[-1], corpus_dir), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, decontaminated, masked, blocks = (
        df.collect() for df in stage_dfs[1:]
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*CLEAN_DOCS, 3, *INJECTED_DOCS]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN_DOCS, 202, 203]
    assert sorted(row.doc_id for row in decontaminated) == [*CLEAN_DOCS, 203]
    expected_texts = CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("jo@mail.example", "<EMAIL>")
    }
    assert {row.doc_id: row.text for row in masked} == expected_texts
    assert all(row.n_chars == len(row.text) for row in masked)
    assert {
        doc_id for block in blocks for doc_id in block.doc_ids
    } <= expected_texts.keys()
    n_words = sum(len(text.split()) for text in expected_texts.values())
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    blocks_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=to_document_rows(rows))
    )
    output_doc_ids = {
        doc_id for block in blocks_df.collect() for doc_id in block.doc_ids
    }
    assert output_doc_ids == {doc_id for doc_id, _ in rows} - {9001, 9002, 9003, 9005}
