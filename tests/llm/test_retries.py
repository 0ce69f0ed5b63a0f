"""Test that a run with failed and retried tasks produces the same corpus as a failure-free run."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.support import get_single_output_path

# Crash the Python worker on the first attempt of every task that reads texts in Python.
# The shared SparkSession does not retry tasks, so this must run in a separate process.
FAULT_INJECTION_SCRIPT = """
import os, sys
from pyspark import TaskContext
from pyspark.sql import SparkSession
from packcast.llm import texts

def slices_then_death(batch, slices=texts.bounded_slices):
    yield from slices(batch)
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)

texts.bounded_slices = slices_then_death
import corpus_pipeline

data_dir, output_dir = sys.argv[1:]
settings = {
    "spark.master": "local[2,2]",
    "spark.checkpoint.dir": f"{output_dir}/shared",
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.enabled": "false",
}
spark = SparkSession.builder.config(map=settings).getOrCreate()
corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
"""


def _read_ids_by_document(output_dir):
    chunks = pq.read_table(
        get_single_output_path(output_dir, "corpus_pipeline", "packing")
    )
    ids_by_doc = {}
    for chunk in chunks.sort_by("start").to_pylist():
        ids_by_doc.setdefault(chunk["doc_id"], []).extend(chunk["ids"])
    return ids_by_doc


def test_worker_crashes_cause_no_data_loss_or_duplicates(spark, small_dir, tmp_path):
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            FAULT_INJECTION_SCRIPT,
            small_dir,
            tmp_path / "disturbed",
        ],
        cwd=Path(corpus_pipeline.__file__).parent,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert "Python worker exited unexpectedly" in result.stderr
    corpus_pipeline.run(spark, small_dir, output_dir=str(tmp_path / "calm"))
    expected = _read_ids_by_document(tmp_path / "calm")
    assert expected and _read_ids_by_document(tmp_path / "disturbed") == expected
