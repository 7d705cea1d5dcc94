"""Tests for the corpus pipeline, covering end-to-end output and per-stage edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(700, 40)


@pytest.fixture
def folder(tmp_path):
    # The password and email address are synthetic.
    sensitive_text = f"{prose(33)} password: hunter22 ann [at] mail.example"
    texts = [
        *map(prose, range(30)),
        prose(3).upper(),
        f"{prose(31)} {BENCHMARK_ITEM}",
        "404 - 12",
        sensitive_text,
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "north", "source": "ab"[n % 3 == 1]}
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_drops_or_redacts_injected_cases_and_keeps_clean_documents(spark, folder):
    results = corpus_pipeline.run(spark, folder).collect()
    # Source 'a' has a high enough mixing weight that each of its documents is sampled at least once.
    expected_ids = {33, *(n for n in range(30) if n % 3 != 1)}
    assert {row.doc_id for row in results if row.source == "a"} == expected_ids
    assert 31 not in {row.doc_id for row in results}
    assert all(
        row.text.endswith(" [SECRET] [EMAIL]") for row in results if row.doc_id == 33
    )
    assert all(row.n_chars == len(row.text) and row.copy in (1, 2) for row in results)
    assert len(results) == pytest.approx(1.5 * 31, abs=1)


@pytest.mark.parametrize(
    ("name", "rows_lost"),
    [
        ("language_id", 5),
        ("near_dedup", 3),
        ("decontamination", 0),
        ("pii", 0),
        ("mixing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, rows_lost):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_documents(spark, make_edge_case_rows())
    result_df = stage(
        spark,
        with_conflicting_columns(docs, "score", "fingerprint", "leaks", "copy"),
        folder,
    )
    assert result_df.drop("copy").dtypes == docs.dtypes
    rows = result_df.collect()
    assert rows_lost is None or len(rows) == len(make_edge_case_rows()) - rows_lost
    assert len(rows) <= 2 * len(make_edge_case_rows())
    assert {None, 9100, 9200} <= {row.doc_id for row in rows}
    assert stage(spark, make_documents(spark, []), folder).collect() == []
