"""End-to-end pipeline tests on a synthetic corpus with duplicates, contamination and secrets."""

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from packcast.llm.texts import BATCH_BYTES_CONF
from packcast.llm.tokenizing import tokenizer_path
from packcast.runtime import create_local_df
from tests.llm.corpus import create_docs_df, generate_words
from tests.support import get_single_output_path


def _run_pipeline(spark, data_dir, doc_rows, labels, benchmark_items):
    tables = {
        "documents": create_docs_df(spark, doc_rows),
        "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_df(
            spark, enumerate(benchmark_items), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return corpus_pipeline.run(spark, str(data_dir), output_dir=str(data_dir))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_docs = {doc_id: " ".join(generate_words(doc_id, 60)) for doc_id in range(100)}
    clean_docs |= {100: None, 101: "", 102: " ".join(generate_words(102, 30_000))}
    low_quality_docs = {
        doc_id: " ".join(generate_words(doc_id, 1) * 60) for doc_id in range(200, 260)
    }
    item = " ".join(generate_words(900, 20))
    secret_template = " ".join(generate_words(901, 60)) + " password={}"
    injected_docs = {
        300: clean_docs[1],
        301: clean_docs[2] + " more",
        400: " ".join([*generate_words(902, 60), item]),
        500: secret_template.format("made-up-123"),
    }
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in clean_docs | low_quality_docs
        if doc_id % 4 < 3
    ]
    rows = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        (5, clean_docs[5]),
    ]
    chunks_df = _run_pipeline(spark, tmp_path, rows, labels, [item])

    extra_ids_by_stage = [[300, 301, 400, 500, 5], [400, 500], [500], [500]]
    for (name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_output = pq.read_table(
            get_single_output_path(tmp_path, "corpus_pipeline", name)
        )
        assert stage_output.column_names == create_docs_df(spark, []).columns
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(
            [*clean_docs, *extra_ids]
        )

    steps = pq.read_table(get_single_output_path(tmp_path, "corpus_pipeline", "steps"))
    assert steps.num_rows == chunks_df.select("sequence_id").distinct().count()

    token_ids_by_doc = {}
    for chunk in sorted(chunks_df.collect()):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(chunk.ids)
    decode = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode
    decoded_texts = {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_docs | {
        100: "",
        500: secret_template.format("[REDACTED]"),
    }


def test_empty_input_returns_no_sequences_and_preserves_session_config(spark, tmp_path):
    spark.conf.unset(BATCH_BYTES_CONF)
    assert _run_pipeline(spark, tmp_path, [], [], []).isEmpty()
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None
