"""Tests for line-level cleaning against a reference implementation. All pages are synthetic."""

import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col, length, lit

from packcast.llm import jobs
from packcast.llm.quality_rules import (
    LINE_RULES,
    NAVIGATION_PHRASES,
    BOILERPLATE_PHRASES,
    QualityRules,
    clean_documents,
    evaluate_documents,
)
from packcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

LINE_RULE_CASES = {
    "Home | Our products | About us": "navigation",
    "Shop|Garden|Tools": "navigation",
    "News » World » Europe": "navigation",
    "  [Read more]\r": "navigation",
    "1,204 likes": "navigation",
    "Page 2 of 17": "navigation",
    "© 2020 Somebody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "BUY!! NOW!! or never.": "punctuation",
    "cheap*** pills$$$ here.": "punctuation",
    "Photo of a harbour": "punctuation",
    "Keywords " + " ".join(generate_words(0, 250)) + ".": "punctuation",
    "« Oui » dit-elle, « non » dit-il.": None,
    "Home.": None,
    'She asked: "Is it really true?!"': None,
    "The pipe a | b feeds one program into the next, and c | d does much the same again.": None,
    "It was late. Write to us at nobody@example.org": None,
    "これは文です。": None,
    "A sentence that is so long that\nit had to be wrapped over as many as\nthree lines.": None,
    " \t": None,
}


def _generate_article(seed, n_words):
    words = generate_words(seed, n_words)
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def _find_failed_rule(line, prev_lines, passage_words):
    words = split_words(line)
    n_separators = sum(
        len(re.findall(r"[|¦•·→]+|^[>»›/]+$", w)) - (w in ("«", "‹")) for w in words
    )
    normalized = regex.sub(r"^[^\pL\pN]+|[^\pL\pN.!?]+$", "", line.lower())
    is_link = normalized in NAVIGATION_PHRASES or re.fullmatch(
        r"[\d,]+ likes|page \d+ of \d+", normalized
    )
    if (
        is_link
        or n_separators > 1
        and (len(words) - n_separators) / (n_separators + 1) <= 4
    ):
        return "navigation"
    is_boilerplate = len(words) <= 30 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    )
    if is_boilerplate or len(words) >= 3 and line in prev_lines:
        return "boilerplate"
    n_symbol_run_words = sum(
        bool(re.search(r"[!?#*$%&@^~=|<>]{2}", word)) for word in words
    )
    n_sentence_ends = sum(
        word.rstrip("\"')]»*_").endswith((*".!?:。",)) for word in passage_words
    )
    if (
        n_symbol_run_words > max(1, 0.3 * len(words))
        or len(passage_words) > 200 * n_sentence_ends
    ):
        return "punctuation"
    return None


def _reference_quality_result(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    passages = []
    for prev_line, line in zip(["", *lines], lines):
        is_continuation = (
            len(split_words(prev_line)) >= 6 and line.lstrip()[:1].islower()
        )
        passages.append(passages[-1] if is_continuation else [])
        passages[-1] += split_words(line)
    failed_rules = [
        _find_failed_rule(line, lines[:i], passages[i]) for i, line in enumerate(lines)
    ]
    cleaned = "\n".join(line for line, rule in zip(lines, failed_rules) if not rule)
    n_chars = len("".join(words))
    n_removed_chars = n_chars - len("".join(split_words(cleaned)))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        *(len(words), n_chars, sum(map((text or "").count, "#*$%&|<>"))),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        *(
            len(repeated_positions),
            base_failed,
            not base_failed and 10 * n_removed_chars <= 3 * n_chars,
        ),
        *(
            *map(failed_rules.count, LINE_RULES),
            n_removed_chars,
            None if text is None else cleaned,
        ),
    )


def test_each_line_fails_expected_rule(spark):
    article = _generate_article(1, 2000)
    docs_df = create_docs_df(
        spark, enumerate(f"{line}\n{article}" for line in LINE_RULE_CASES)
    )
    for row, (line, expected_rule) in zip(
        sorted(evaluate_documents(docs_df).collect()), LINE_RULE_CASES.items()
    ):
        assert all(
            row[f"{rule}_lines"] == (rule == expected_rule) for rule in LINE_RULES
        ), line
        assert row.kept and row.cleaned == (
            article if expected_rule else f"{line}\n{article}"
        )


def test_metrics_and_filter_results_match_reference(spark, small_dir):
    rng = random.Random(3)
    fragments = [
        *LINE_RULE_CASES,
        "",
        "a b a b a b a",
        *(_generate_article(seed, 40) for seed in range(25)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["x y", "z x y z", "x y\nz x\r\ny z"] * 2,
        *("\n".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(150)),
        *(row.text for row in read_table(spark, small_dir, "documents").collect()),
        _generate_article(2, 400_000) + "\nMenu",
    ]
    evaluated_df = evaluate_documents(
        create_docs_df(spark, enumerate(texts)).coalesce(2)
    )
    assert [row[1:] for row in collect_sorted_rows(evaluated_df)] == list(
        map(_reference_quality_result, texts)
    )
    assert "Exchange" not in get_physical_plan(evaluated_df)


def test_document_exactly_at_threshold_passes(spark):
    def make_numbered_text(n_words):
        return " ".join(f"W{i:02d}." for i in range(n_words))

    passing = [
        make_numbered_text(50),
        f"{make_numbered_text(45)} {make_numbered_text(15)}",
        f"{make_numbered_text(70)}\n{'X' * 120}",
    ]
    failing = [
        make_numbered_text(49),
        f"{make_numbered_text(44)} {make_numbered_text(15)}",
        f"{make_numbered_text(70)}\n{'X' * 121}",
    ]
    evaluated_df = evaluate_documents(
        create_docs_df(spark, enumerate(passing + failing))
    )
    results = [
        row[1:]
        for row in collect_sorted_rows(
            evaluated_df.select("doc_id", "base_failed", "kept")
        )
    ]
    assert results == [
        *[(False, True)] * 3,
        (True, False),
        (True, False),
        (False, False),
    ]


def test_cleaning_preserves_schema_and_evaluates_udf_once(spark):
    article = _generate_article(1, 80)
    menu = " | ".join(generate_words(2, 60))
    input_rows = [
        (1, f"Menu\n{article}"),
        (1, f"Menu\n{article}"),
        (None, article),
        (2, None),
    ]
    input_rows += [(3, ""), (4, f"{menu}\n{article}")]
    docs_df, expected_df = (
        create_docs_df(spark, rows).withColumn("n_chars", length("text"))
        for rows in (input_rows, [(1, article), (1, article), (None, article)])
    )
    conflicting_cols = dict.fromkeys(["report", "row", "cleaned"], lit(0))
    cleaned_df = clean_documents(docs_df.withColumns(conflicting_cols))
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        expected_df.withColumns(conflicting_cols)
    )
    assert cleaned_df.dtypes == docs_df.withColumns(conflicting_cols).dtypes
    assert get_physical_plan(clean_documents(docs_df)).count("ArrowEvalPython") == 1
    assert (
        clean_documents(docs_df.limit(0)).isEmpty()
        and evaluate_documents(docs_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(
    "notices, expected", [((), 0), (("alle rechte (c)x", "impressum"), 2)]
)
def test_boilerplate_phrases_are_configurable(spark, notices, expected):
    docs_df = create_docs_df(
        spark, [(1, "Alle Rechte (c)x.\nZum Impressum.\nAll rights reserved.\n")]
    )
    rules = QualityRules(notices=notices, link_texts=())
    assert evaluate_documents(docs_df, rules).first().boilerplate_lines == expected


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, small_dir):
    evaluated_df = jobs.apply_quality_rules(spark, small_dir).where("not base_failed")
    labelled_df = evaluated_df.join(read_table(spark, small_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.2
