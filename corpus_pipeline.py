"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the input table
directory. The first four stages preserve the input columns.

``run`` restores the session configuration when it finishes. A stage called directly returns a
lazily evaluated DataFrame, so its Arrow batch size limit remains set on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packcast.llm.decontamination import drop_contaminated
from packcast.llm.near_dedup import drop_near_duplicates
from packcast.llm.packing import (
    balance_steps,
    pack_documents,
    explode_pieces,
    load_training_encoder,
)
from packcast.llm.quality import filter_by_quality_score, train_quality_model
from packcast.llm.secret_scan import redact_secrets
from packcast.llm.texts import limit_text_batch_size, set_text_batch_limit
from packcast.sources.runs import Run
from packcast.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below 0.5.

    All rows are kept if there are no labels, and empty input yields empty output. Null text is
    scored as an empty string, long text is not truncated, and duplicate rows get the same score.
    Other columns pass through unchanged, regardless of name.
    """
    set_text_batch_limit(spark)
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with five-word shingle similarity of at least 0.8.

    Duplicate rows are reduced to one, but rows with no words or no id are always kept. Long text is
    not truncated. Empty input yields empty output, and other columns pass through regardless of name.
    """
    set_text_batch_limit(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage or a rare short benchmark item.

    Rows with null or empty text are kept, long text is not truncated, and rows sharing an id are
    kept or dropped together. Empty input yields empty output, and other columns pass through
    regardless of name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. All rows are kept, including duplicates, and null text stays null.

    Long text is not truncated, and empty input yields empty output. Other columns pass through
    regardless of name, except that ``n_chars`` is updated when the text changes.
    """
    set_text_batch_limit(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and position.

    Null or empty text encodes to just the end-of-text token, long text is split into pieces, and
    duplicate rows are packed separately. Empty input yields empty output, and other columns are
    ignored regardless of name.
    """
    set_text_batch_limit(spark)
    return explode_pieces(pack_documents(docs, load_training_encoder(spark)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Also writes a ``steps`` table that assigns each sequence a load-balanced training step and rank.
    """
    pipeline_run = Run.start(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    with limit_text_batch_size(spark):
        for name, stage in STAGES:
            docs = pipeline_run.save(stage(spark, docs, sf_dir), name)
    pipeline_run.save(balance_steps(docs.where("offset = 0")), "steps")
    return docs
