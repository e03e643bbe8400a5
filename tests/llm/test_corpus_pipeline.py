"""End-to-end tests for the corpus pipeline. The injected documents and email address are synthetic."""

from __future__ import annotations

import re
import shutil

import pytest

import corpus_pipeline
from tallyway.llm.queries import read_corpus_table
from tallyway.sources.storage import staged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)


@pytest.fixture
def folder(data_root, tmp_path):
    shutil.copyfile(
        data_root / "sf0.001" / "benchmark.parquet", tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_changes_only_targeted_rows(spark, data_root, folder):
    texts = sorted(
        {
            text
            for (text,) in sample_rows(data_root, "documents", "text")
            if not re.search("[0-9]", text)
        }
    )
    clean_texts = [" ".join(reversed(text.split())) for text in texts[::12]]
    benchmark_text = sample_rows(data_root, "benchmark", "text")[0][0]
    long_text = " ".join(clean_texts) * 40
    injected_rows = [
        (100, "жук"),
        (101, clean_texts[0].replace(" ", "\n")),
        (102, benchmark_text),
        (103, "write to a@b.example today"),
    ]
    data_dir = write_documents(
        folder,
        [*enumerate(clean_texts), *EDGE_CASE_ROWS, *injected_rows, (104, long_text)],
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "score", "contaminated", "ids"
    )
    expected_dtypes, affected_ids = docs.dtypes, []
    before = docs.collect()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        after = docs.collect()
        affected_ids.append(
            {row.doc_id for row in before if after.count(row) < before.count(row)}
        )
        before = after
    assert affected_ids[0] - {-5} == {None, -1, -2, -3, -4, 100}
    assert affected_ids[1:] == [{-6, 101}, {102}, {103}]
    assert [(row.text, row.n_chars) for row in before if row.doc_id == 103] == [
        ("write to [EMAIL] today", 22)
    ]
    assert preserves_conflicting_columns(docs)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in before}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, write_documents(folder, [])).count() == 0
