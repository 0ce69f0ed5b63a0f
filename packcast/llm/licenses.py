"""Detect the licence of each file in a directory tree, using only built-in Spark functions.

Passages with licensing keywords are matched to templates by the cosine similarity of their sparse
TF-IDF vectors of unigrams and bigrams. A single word can change the licence while barely affecting
the similarity, so a template must also cover the passage's version and restrictions. A file without
its own notice inherits from the nearest ancestor directory that has a licence file. Only the
extracted passages and the paths are shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from packcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from packcast.operators.skew import salted_join
from packcast.runtime import broadcast_if_small, create_local_df, stored

MIN_SIMILARITY = 0.55

# Assigned to a licence file or notice that matches no template. Overrides inherited licences.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_NAME = (
    r"(?i)\A(un)?(licen[cs]e|copying)([-_][^.]*(\.[0-9]+)?)?(\.(md|rst|txt))?\z"
)

# Only passages that contain one of these keywords are compared with the templates.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "ed under",
)

_SELF = -1
_SENTENCE_END = r"[.!?;]\s"

# Patterns for a file's own licence notice and for a negated notice, up to the end of the sentence.
_REST_OF_SENTENCE = r"(?:[^.!?;\n]|[.!?;](?=\S)|\n(?!\h*+\R)){0,200}+"
_NOTICE = (
    r"(?i)spdx-license-identifier:.*"
    r"|(?:licen[cs]ed under|(?:released|distributed) under(?=[^.]{0,80}licen))"
    + _REST_OF_SENTENCE
)
_NEGATED_NOTICE = (
    r"(?i)\bn(?:ot|ever|o longer) (?:be )?(?:licen[cs]ed|released|distributed) under"
    r"(?=[^.]{0,80}(?:licen|gpl|\bcc\b|creative commons))" + _REST_OF_SENTENCE
)

# Qualifiers that distinguish related licences. A notice's restrictions apply to the whole file.
_RESTRICTIONS = {
    "noncommercial": r"non-?\s?commercial|\bby-nc\b",
    "noderivatives": r"\bno-?\s?deriv|\b(?:by|nc)-nd\b",
}
_VARIANTS = {
    "sharealike": r"share-?\s?alike|\b(?:by|nc)-sa\b",
    "affero": r"affero|\bagpl",
    "lesser": r"(?:lesser|library)\W+general|\blgpl",
}
_VERSION = (
    r"(?:version|\bv\.?|gpl-?v?|licen[cs]e,?|apache|\b(?:by|nc|nd|sa)|attribution|commercial"
    r"|derivatives|alike)[\s*#/-]*+([0-9](?:\.[1-9])?)(?:\.0)?(?![0-9]|\.[0-9])"
)
_SPDX_ID = r"spdx-license-identifier:[\s(]*+([\w.-]+?)(?:-only|-or-later)?\.?(?![\w.-])"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the effective ``license`` for each input row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``license_file``, ``header`` (a notice anywhere in the text) or ``inherited``.
    ``similarity`` is the cosine similarity of the best-matching passage and ``license_path`` is the
    file that contains it. All four are null if no licence is found.

    Within a file or a directory, matches are ranked by these criteria, in order:

    1. A licence grant ranks above a bare reservation of rights.
    2. A whole line or paragraph ranks above an excerpt, which may refer to another work's licence.
    3. A passage that states its template's version ranks above one that omits it.
    4. Higher similarity ranks first, with ties broken by licence name.

    A licence file, or a notice such as "licensed under" or an SPDX tag, that matches no template
    gives ``NOASSERTION``. So does one with a different version or extra restrictions, or one that
    only negates a licence.

    Paths are split on slashes, ignoring empty and ``.`` segments. A file with a null path cannot
    inherit a licence, and a null or empty text has no notice. Rows with the same id and path are
    treated as one file and get the same result. Empty input gives empty output, and other columns
    are ignored. Each text is scanned in full by the task that reads it, regardless of length.
    """
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    parsed = files.select(
        struct("doc_id", "path").alias("file"), parts.alias("parts"), "text"
    )
    is_license_file = try_element_at("parts", lit(-1)).rlike(LICENSE_FILE_NAME)
    parsed = parsed.select(
        "file",
        F.slice("parts", 1, greatest(size("parts") - 1, lit(0))).alias("directory"),
        coalesce(is_license_file, lit(False)).alias("is_license_file"),
        "text",
    )
    matches = _best_matches(
        _extract_passages(parsed, templates), templates, min_similarity
    )
    own_finding = coalesce("own", when(col("is_license_file"), _unknown_finding()))
    tree = stored(
        parsed.drop("text").join(matches, "file", "left").withColumn("own", own_finding)
    )

    resolved = salted_join(tree, _nearest_licenses(tree), ["directory"], "file", "left")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("nearest").isNotNull(), "inherited")
    )
    finding = coalesce("own", "nearest")
    return resolved.select(
        "file.*",
        finding["license"].alias("license"),
        origin.alias("origin"),
        F.abs(finding["negated_similarity"]).alias("similarity"),
        finding["path"].alias("license_path"),
    )


def _extract_passages(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Extract distinct lines and paragraphs with a keyword, plus the full text of licence files.

    Unrelated words on the same line lower a notice's similarity, so each sentence with a keyword
    and each quotation of a template is also a passage, marked ``is_excerpt``. ``qualifiers`` lists
    what a matching licence must cover, and ``has_notice`` is true if the file has its own notice.
    """

    def has_keyword(text: Column) -> Column:
        return text.rlike(f"(?i){'|'.join(LICENSE_KEYWORDS)}")

    full_text = array(when(col("is_license_file"), col("text")))
    blocks = concat(split("text", r"\R"), split("text", r"\n\h*+\r?\n"), full_text)
    blocks = F.filter(blocks, has_keyword)
    sentences = flatten(transform(blocks, lambda block: split(block, _SENTENCE_END)))
    quotations = regexp_extract_all("text", lit(_build_template_pattern(templates)), 1)
    excerpts = F.filter(concat(sentences, quotations), has_keyword)
    notices = lower(array_join(regexp_extract_all("text", lit(_NOTICE), 0), "\n"))
    first_spdx_id = F.slice(regexp_extract_all("notices", lit(_SPDX_ID)), 1, 1)
    file_qualifiers = concat(
        first_spdx_id, _matching_pattern_names(col("notices"), _RESTRICTIONS)
    ).alias("of_file")
    qualifiers = array_union("of_file", _extract_qualifiers(col("passage"))).alias(
        "qualifiers"
    )
    return (
        files.where(has_keyword(col("text")))
        .withColumn(
            "text",
            regexp_replace("text", _NEGATED_NOTICE, "licensed under unnamed terms"),
        )
        .withColumn("notices", notices)
        .select("*", file_qualifiers, (col("notices") != "").alias("has_notice"))
        .select("*", posexplode(array(blocks, excerpts)).alias("kind", "passages"))
        .select(
            "file",
            "of_file",
            "has_notice",
            "kind",
            explode("passages").alias("passage"),
        )
        .groupBy("file", "of_file", "has_notice", "passage")
        .agg((F.min("kind") == 1).alias("is_excerpt"))
        .select("file", "passage", "is_excerpt", "has_notice", qualifiers)
    )


def _extract_qualifiers(passage: Column) -> Column:
    """Extract the versions, restrictions and variants mentioned in a passage."""
    text = lower(passage)
    versions = regexp_extract_all(text, lit(_VERSION))
    return concat(versions, _matching_pattern_names(text, _RESTRICTIONS | _VARIANTS))


def _matching_pattern_names(text: Column, patterns: Mapping[str, str]) -> Column:
    matches = (when(text.rlike(pattern), name) for name, pattern in patterns.items())
    return array_compact(array(*matches))


def _build_template_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex that captures a template, or one of its sentences, anywhere in a text.

    Case, punctuation and line breaks are ignored, and "the" is optional. Longer phrases are tried
    first, and phrases with the same first word are grouped so that it is only tested once.
    """
    separator = r"[^\p{L}0-9]*+"
    boundary = r"(?!(?<=\p{L})\p{L}|(?<=[0-9])(?:[0-9]|\.[1-9]))"
    word_patterns = {
        "the": "(?:the)?",
        "license": "licen[cs]e",
        "licensed": "licen[cs]ed",
    }
    phrases = {
        tuple(
            re.findall(r"[0-9]+|[^\W\d_]+", part.lower().replace("licence", "license"))
        )
        for _, text in templates
        for part in (text, *re.split(_SENTENCE_END, text))
    }
    suffixes_by_prefix = defaultdict(list)
    for words in sorted(phrases, key=lambda words: (-len(words), words)):
        if len(words) > 1:
            prefix = words[0].replace("license", word_patterns["license"])
            suffixes_by_prefix[prefix].append(
                separator.join(word_patterns.get(word, word) for word in words[1:])
            )
    alternation = "|".join(
        f"{prefix}{separator}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return rf"(?iu)(?<![a-z])(?=({alternation}){boundary})"


def _term_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per hashed ``term`` of each ``passage``, with its sublinear frequency ``tf``.

    Terms are counted by run length in the sorted array, which avoids a shuffle.
    """
    words = regexp_extract_all(
        lower("passage"), lit(r"[0-9]++(?:\.[0-9]++)?|\p{L}++"), 0
    )
    unigrams = "transform(words, word -> xxhash64(replace(word, 'licence', 'license')))"
    bigrams = "transform(slice(hashes, 2, size(hashes)), (word, at) -> xxhash64(hashes[at], word))"
    run_ends = "filter(transform(terms, (_, at) -> at), at -> not terms[at] <=> get(terms, at + 1))"
    return (
        df.select(*keys, words.alias("words"))
        .selectExpr(*keys, f"{unigrams} as hashes")
        .selectExpr(*keys, f"sort_array(concat(hashes, {bigrams})) as terms")
        .selectExpr(*keys, "terms", f"{run_ends} as ends")
        .selectExpr(*keys, "terms", "ends", "posexplode_outer(ends) as (run, last)")
        .selectExpr(
            *keys,
            "terms[last] as term",
            "1 + ln(last - coalesce(get(ends, run - 1), -1)) as tf",
        )
    )


def _idf(doc_freq: Column, n_licenses: int) -> Column:
    """Compute inverse document frequency, treating all templates of a licence as one document."""
    return 1 + ln((1 + n_licenses) / (1 + doc_freq))


def _build_postings(templates_df: DataFrame, n_licenses: int) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``idf`` and normalised template weights."""
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    terms = _term_counts(templates_df, "template", "license")
    terms = terms.withColumn("idf", _idf(doc_freq, n_licenses))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    postings = collect_list(struct("template", "weight")).alias("postings")
    return (
        terms.withColumn("weight", weight / norm).groupBy("term", "idf").agg(postings)
    )


def _best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each file's top-ranked finding, if any, in the ``own`` column."""
    rows = [(i, *template) for i, template in enumerate(templates)]
    n_licenses = len(dict(templates))
    schema = "template int, license string, passage string"
    templates_df = create_local_df(passages.sparkSession, rows, schema).coalesce(1)
    postings = broadcast_if_small(_build_postings(templates_df, n_licenses))
    passage_key = struct(
        xxhash64("passage"), "is_excerpt", "has_notice", "qualifiers"
    ).alias("unit")
    # Partition by file up front so that the many term products are summed without a shuffle.
    partitioned = passages.select("file", passage_key, "passage").repartition("file")
    terms = _term_counts(partitioned, "file", "unit")
    weight = col("tf") * coalesce("idf", _idf(lit(0), n_licenses))
    # Also take each passage's dot product with itself, to get its norm in the same aggregation.
    self_posting = array(struct(lit(_SELF).alias("template"), weight.alias("weight")))
    all_postings = coalesce(concat("postings", self_posting), self_posting)
    dot_products = (
        terms.join(postings, "term", "left")
        .select("file", "unit", weight.alias("own_weight"), inline(all_postings))
        .groupBy("file", "unit", "template")
        .agg(F.sum(col("own_weight") * col("weight")).alias("dot"))
    )
    squared_norm = F.max(when(col("template") == _SELF, col("dot")))
    cosine = col("dot") / sqrt(squared_norm.over(Window.partitionBy("file", "unit")))
    # Round so that floating-point summation order does not affect tie-breaking.
    matches = dot_products.withColumn("cosine", F.round(cosine, 9))
    matches = matches.where(
        (col("template") == _SELF) | (col("cosine") >= min_similarity)
    )
    is_compatible = size(array_except("unit.qualifiers", "accounts_for")) == 0
    is_vague = size(array_except("names", "unit.qualifiers")) > 0
    finding = _make_finding(
        col("license"), col("cosine"), col("unit.is_excerpt"), is_vague
    )
    finding = when(is_compatible, finding).when(
        col("unit.has_notice"), _unknown_finding()
    )
    enriched = matches.join(
        broadcast_if_small(_template_qualifiers(templates_df)), "template", "left"
    )
    return enriched.groupBy("file").agg(F.min(finding).alias("own"))


def _template_qualifiers(templates_df: DataFrame) -> DataFrame:
    """Return each template's qualifiers (``names``) and all of its licence's (``accounts_for``)."""
    templates_df = templates_df.withColumn("names", _extract_qualifiers(col("passage")))
    qualifiers = array_append("names", lower("license"))
    license_qualifiers = flatten(
        collect_set(qualifiers).over(Window.partitionBy("license"))
    )
    return templates_df.select(
        "template", "license", "names", license_qualifiers.alias("accounts_for")
    )


def _unknown_finding() -> Column:
    return _make_finding(lit(UNKNOWN_LICENSE), lit(0.0), lit(True), lit(True))


def _make_finding(
    license_id: Column, similarity: Column, is_excerpt: Column, is_vague: Column
) -> Column:
    """Build a finding struct whose fields are ordered so that the best match sorts first."""
    return struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE).alias("grants_nothing"),
        is_excerpt.alias("is_excerpt"),
        is_vague.alias("is_vague"),
        (-similarity).alias("negated_similarity"),
        license_id.alias("license"),
        col("file.path").alias("path"),
    )


def _nearest_licenses(tree: DataFrame) -> DataFrame:
    """Return the finding of the ``nearest`` licence file at or above each ``directory``, if any."""
    declared = tree.where("is_license_file").groupBy(col("directory").alias("ancestor"))
    declared = declared.agg(F.min("own").alias("declared"))
    prefixes = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = tree.select("directory").dropna().distinct()
    ancestors = directories.selectExpr("directory", f"explode({prefixes}) as ancestor")
    candidates = salted_join(ancestors, declared, ["ancestor"], "directory")
    return candidates.groupBy("directory").agg(
        max_by("declared", size("ancestor")).alias("nearest")
    )
