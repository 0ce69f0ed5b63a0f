"""Jobs that apply each corpus operator to a whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    transform,
)

from packcast.llm.chat import format_conversations
from packcast.llm.decontamination import flag_contaminated
from packcast.llm.embedding_dedup import group_similar_vectors
from packcast.llm.licenses import scan_licenses
from packcast.llm.near_dedup import NearDedupConfig, find_near_duplicate_groups
from packcast.llm.packing import (
    balance_steps,
    pack_documents,
    explode_pieces,
    load_training_encoder,
)
from packcast.llm.periodic_runs import RepetitionRule, find_runs
from packcast.llm.quality import train_quality_model
from packcast.llm.quality_rules import QualityRules, evaluate_documents
from packcast.llm.secret_scan import PATTERNS, secret_spans
from packcast.llm.texts import limit_text_batch_size
from packcast.llm.token_files import write_token_files
from packcast.llm.tokenizing import TextEncoder, ids_checksum, tokenizer_path
from packcast.llm.url_filter import (
    DEFAULT_SUFFIXES,
    ReputationConfig,
    Rule,
    classify_urls,
    read_suffix_list,
    url_path,
)
from packcast.llm.whitening import WhiteningModel
from packcast.operators.skew import salted_join
from packcast.sources.runs import Run
from packcast.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, then read back each document's location and checksum."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    # This tokenizer normalises every word, so a larger word cache pays off.
    encoder = TextEncoder.load(spark, tokenizer_file, end_id=2, max_words=1_000_000)
    path = Run.start(spark, "export_token_ids", output_dir).path("corpus")
    files = write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    return (
        files.documents().withColumn("ids_crc32", ids_checksum(col("ids"))).drop("ids")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``base_sha256`` hashes the spans matched by the fixed patterns; ``spans`` lists all findings.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", secret_spans(col("text")).alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingles and mark one per group to keep."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, NearDedupConfig(threshold))


def score_quality(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier, holding out a third of the labels, and score all documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    model.save(spark, Run.start(spark, "score_quality", output_dir).path("model"))
    score = model.score(col("text")).alias("score")
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document that shares a passage with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def group_similar_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings by cosine similarity and mark one per group to keep."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the role order in each conversation and render it as training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save packed sequences and their training steps, and return each document piece's location."""
    docs = read_table(spark, data_dir, "documents")
    run = Run.start(spark, "pack_sequences", output_dir)
    encoder = load_training_encoder(spark, tokenizer_dir)
    with limit_text_batch_size(spark):
        sequences = run.save(pack_documents(docs, encoder), "sequences")
    steps = run.save(balance_steps(sequences), "steps")
    pieces = explode_pieces(sequences).withColumn("ids_crc32", ids_checksum(col("ids")))
    return pieces.join(steps, "sequence_id").select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "window", "step", "rank"),
    )


def scan_file_licenses(
    spark: SparkSession, data_dir: str, *, table: str = "files"
) -> DataFrame:
    """Detect the effective licence for each row of a table of ``doc_id``, ``path`` and ``text``."""
    return scan_licenses(read_table(spark, data_dir, table))


def filter_urls(
    spark: SparkSession, data_dir: str, *, suffix_list: str | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels using the last number in the URL path as ``doc_id``. A page is
    ``bad`` if that document is low quality or toxic. ``suffix_list`` is a Public Suffix List file.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path(col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(quality = 0, toxic = 1) as bad"
    )
    keyed_pages = pages.select(
        "page_id", "url", doc_id.try_cast("long").alias("doc_id")
    )
    suffixes = read_suffix_list(spark, suffix_list) if suffix_list else DEFAULT_SUFFIXES
    labeled_pages = salted_join(keyed_pages, labels, ["doc_id"], "page_id")
    return classify_urls(
        pages, labeled_pages, URL_RULES, ReputationConfig(suffixes=suffixes)
    )


def find_periodic_runs(
    spark: SparkSession, data_dir: str, *, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Return the periodic runs in each document and its text with the repetition removed."""
    return find_runs(read_table(spark, data_dir, "documents"), rule)


def apply_quality_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: QualityRules = QualityRules(),
    with_texts: bool = False,
) -> DataFrame:
    """Evaluate each document's quality after removing menus, notices and unpunctuated lines."""
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"), rules)
    return evaluated if with_texts else evaluated.drop("cleaned")


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    n_components: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a PCA whitening model, and return the whitened embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = WhiteningModel.fit(vectors, n_components)
    Run.start(spark, "whiten_embeddings", output_dir).save(model.table(spark), "model")
    return model.apply(vectors).select("vec_id", "whitened")
