"""Tests for the corpus jobs CLI."""

import runpy
import sys

import pyarrow.parquet as pq

from tests.llm.corpus import create_docs_df


def test_cli_writes_job_result(spark, tmp_path, monkeypatch):
    # The password is a dummy test value.
    docs_df = create_docs_df(spark, [(1, "password=made-up-1"), (2, None)])
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    result_path = tmp_path / "result"
    monkeypatch.setattr(
        sys, "argv", ["llm", "scan_secrets", str(tmp_path), f"--result={result_path}"]
    )
    runpy.run_module("packcast.llm", run_name="__main__")
    assert pq.read_table(result_path).sort_by("doc_id")["n_assign"].to_pylist() == [
        1,
        0,
    ]
