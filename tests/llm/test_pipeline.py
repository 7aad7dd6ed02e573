"""Tests for the corpus pipeline. The documents and the email address they contain are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm import queries
from quotelake.llm.corpus import store
from quotelake.llm.packing import assemble_sequences
from quotelake.llm.tokens import ID_TYPE, vocabulary_path
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    collect_sorted_rows,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(100 + seed, generate_prose(150, 100 + seed)) for seed in range(20)]
    uppercase_row = (200, generate_prose(150, 200).upper())
    duplicate_row = (201, clean_rows[0][1].replace("\n", " "))
    repeated_passage_row = (202, f"{generate_prose(300, 202)}\n{clean_rows[1][1]}")
    pii_row = (203, f"{generate_prose(150, 203)} jane.roe@example.org")
    rows = [
        *clean_rows,
        uppercase_row,
        duplicate_row,
        repeated_passage_row,
        pii_row,
        *make_edge_case_documents(),
    ]
    conflicting_columns = ["'own' AS passages", "'own' AS n_replaced"]
    docs_df = input_df = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", *conflicting_columns
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(collect_sorted_rows(docs_df, "doc_id", "text")))
    filtered, doc_deduped, passage_deduped, redacted = stage_outputs
    assert not {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        200,
    } & filtered.keys() and filtered.keys() - doc_deduped.keys() == {201}
    assert passage_deduped == doc_deduped | {202: generate_prose(300, 202)}
    assert {
        doc_id
        for doc_id in passage_deduped
        if redacted[doc_id] != passage_deduped[doc_id]
    } == {203}
    assert dict(clean_rows).items() <= redacted.items()
    assert docs_df.filter(
        "n_chars != length(text) OR passages != 'own' OR n_replaced != 'own'"
    ).isEmpty()

    _, packing_stage = corpus_pipeline.STAGES[-1]
    assert collect_sorted_rows(
        packing_stage(spark, docs_df, "").filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_prose(60, 1)), (2, generate_prose(60, 1))]],
    ids=["no rows", "two copies"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id", "offset") == [
        (1, 0, 0)
    ] * bool(rows)


def test_stored_output_contains_sequence_token_ids(spark):
    texts = {1: generate_prose(60, 1), 2: generate_prose(90, 2)}
    _, packing_stage = corpus_pipeline.STAGES[-1]
    packed_df = store(
        packing_stage(spark, create_documents_df(spark, list(texts.items())), ""),
        "packed",
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    expected = []
    for doc_id in sequence.doc_ids:
        expected += [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT_ID,
        ]
    assert sorted(sequence.doc_ids) == [1, 2]
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == expected


def test_empty_document_filter_does_not_reevaluate_passage_removal_udf(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_prose(60, 1)), (2, generate_prose(60, 1))]
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython [cut(")
        == 1
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, generate_prose(60, 1))
    ]
