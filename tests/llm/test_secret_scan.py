"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from packcast.llm import jobs
from packcast.llm.secret_scan import PATTERNS, find_spans, redact_secrets
from packcast.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_words
from tests.support import collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SYNTAX_FRAGMENTS = [
    *"\"'`=:+()[]{}<>$\\ \na1.",
    "pwd",
    "token",
    "b3X9-q",
    "set",
    "://",
    "@",
    "|",
]


def _lex_spans(text):
    spans = (span for span in find_spans(text) if span.kind not in PATTERNS)
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.mark.parametrize(
    "line",
    [
        'db_password = "{}"',
        "dbPassword: str = '{}'",
        "const clientSecret := `{}`;",
        'settings["api-key"] = "{}"',
        '{{"auth": {{"private_key": "{}"}}}}',
        "'passphrase' => '{}',",
        "connect(host='db', pwd='{}')",
        'export AWS_SECRET_ACCESS_KEY="{}"',
        "note: password = '{}'",
        '<add key="smtp.password" value="{}"/>',
        '{{"name": "API_TOKEN", "value": "{}"}}',
        'System.setProperty("db.password", "{}");',
        "define('DB_PASSWORD', '{}');",
        'chosen = os.environ.get("DB_PASSWORD", "{}")',
        '#define WIFI_PASSWORD "{}"',
        *('PGPASSWORD="{}"', 'dbpassword = "{}"', 'apitoken = "{}"', 'SECRETKEY: "{}"'),
        'secret_key = os.getenv("X") or "{}"',
        "const token = process.env.TOKEN || options['t'] || '{}';",
        '$password = $_ENV["P"] ?? "{}";',
        "script: |\n  cd there\n  export PWD_SECRET='{}'",
    ],
)
def test_detects_literals_assigned_to_sensitive_names(line):
    assert _lex_spans(line.format("m@de up $ecret #1")) == [
        ("literal", "m@de up $ecret #1")
    ]


@pytest.mark.parametrize(
    "line",
    [
        *(
            "DB_PASS={}",
            "  pwd: {}",
            "<secret>{}</secret>",
            "x --pwd={}",
            "ENV DB_PASSWORD {}",
        ),
        "- name: DB_PASSWORD\n  value: {}",
    ],
)
def test_detects_unquoted_config_values(line):
    assert _lex_spans(line.format("m@de-up!9")) == [("literal", "m@de-up!9")]


def test_fully_redacts_secret_with_placeholder_prefix(spark):
    texts = [
        'PASSWORD = "my-M4de!Up#99"',
        'key = "m4De-uP-9x7Qz2Lk8Vw3"',
        'DB_PASS = "made up"',
    ]
    redacted_rows = collect_sorted_rows(
        redact_secrets(create_docs_df(spark, enumerate(texts)))
    )
    assert [row[1].partition(" = ")[2] for row in redacted_rows] == ['"[REDACTED]"'] * 3


def test_detects_constant_used_as_fallback():
    assert _lex_spans('spare = "m@de-up!9"\ntoken = fetch() or spare') == [
        ("constant", "m@de-up!9")
    ]


def test_detects_multiline_values():
    block = "-----MADE UP-----\n    bWFkZSB1cA==\n    -----END-----"
    assert _lex_spans(f"tls:\n  private_key: |\n    {block}\n  port: 1") == [
        ("literal", block)
    ]
    assert _lex_spans('secret = """made "up"\n77"""') == [("literal", 'made "up"\n77')]


def test_redacts_password_in_connection_url(spark):
    line = 'dsn = "postgres://app:{}@db.example:5432/main"'
    redacted_df = redact_secrets(create_docs_df(spark, [(1, line.format("m4de-up"))]))
    assert redacted_df.first().text == line.format("[REDACTED]")


def test_propagates_constants_to_sensitive_names():
    source = 'a = "old-1"\na = "made"\nb = a + "-up"\nb += "-42"\nc = "other"\npassword = b\n'
    assert _lex_spans(source) == [
        ("constant", "made"),
        ("constant", "-up"),
        ("constant", "-42"),
    ]
    shell_source = 'PART=m4de-up\nUNUSED=n0t-this\nTOKEN="v1.${PART}"'
    assert _lex_spans(shell_source) == [("constant", "m4de-up"), ("literal", "v1.")]
    concat_source = 'secret = (\n  "made"\n  "up-77"\n)'
    assert _lex_spans(concat_source) == [("literal", "made"), ("literal", "up-77")]


@pytest.mark.parametrize(
    "line",
    [
        'greeting = "hello there 123"',
        'password_file = "/etc/made/up.txt"',
        'tokenizer = "byte-pairs-50k"',
        'password = "<your password>"',
        'password = "xxxxxxxxxxxx"',
        'password = os.environ["MADE_UP"]',
        "password = ${FROM_OUTSIDE}",
        "pwd = user_input",
        'if password == "made-up-1":',
        'sort_key = "last_name"',
        'the first pass: "well done, everyone"',
        '{"key": "background-color-primary-button"}',
        *(
            'compass = "N 51.5 W 0.1"',
            "OLDPWD=/home/user1/src",
            'token = "your-api-token-here"',
        ),
        'password = os.getenv("P") or other_variable',
        'print("password", "was not accepted")',
        'os.getenv("DB_PASSWORD", fallback)',
        '<add key="colour" value="dark-blue-7"/>',
        'dsn = f"postgres://app:{from_outside}@db.example"',
        "https://example.org:8080/users/@someone",
    ],
)
def test_ignores_non_secret_assignments(line):
    assert _lex_spans(line) == []


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(SYNTAX_FRAGMENTS)).map("".join))
def test_spans_are_sorted_and_in_bounds(text):
    spans = find_spans(text)
    assert all(
        0 <= span.start <= span.secret_start < span.end <= len(text) for span in spans
    )
    assert [span.start for span in spans] == sorted(span.start for span in spans)


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a = a + a\n",
        'a = "',
        "a += 'x'\n",
        "token",
        "a=`${",
        "://a:",
        "a: |\n ",
        "a=b.get(",
    ]
    + ["a=b or ", "a=b[", "a=f(b=c) or "],
)
def test_handles_pathological_repetitive_input(unit):
    assert _lex_spans(unit * 20_000 + "\n`\npwd = 'made-up-123'")[-1] == (
        "literal",
        "made-up-123",
    )


def _expected_digest(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": list(re.finditer("AKIA[A-Z0-9]{16,}", text)),
        "hex": list(re.finditer("[0-9a-f]{24,}", text)),
    }
    spans = sorted(
        (m.start(), kind_idx, kind, m.end())
        for kind_idx, kind in enumerate(matches)
        for m in matches[kind]
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return *map(len, matches.values()), hashlib.sha256(serialized.encode()).hexdigest()


def test_job_returns_pattern_match_counts_and_digest(spark, small_dir, tmp_path):
    texts = [
        f"😀 API_KEY' : \"{'ab12' * 6}\" {ACCESS_KEY} {ACCESS_KEY[:-1]} token=short ſecret=abcdefg",
        " ".join(generate_words(1, 200_000)) + " passwd=made-up",
        *EDGE_CASE_TEXTS,
        *(row.text for row in read_table(spark, small_dir, "documents").collect()),
    ]
    pq.write_table(
        create_docs_df(spark, enumerate(texts)).toArrow(),
        tmp_path / "documents.parquet",
    )
    result = collect_sorted_rows(jobs.scan_secrets(spark, str(tmp_path)))
    assert [row[1:5] for row in result] == [
        _expected_digest(text or "") for text in texts
    ]
    assert result[0][5] == "assign:2:38,hex:14:38,literal:14:38,access:40:60"


def test_redaction_replaces_only_secrets(spark):
    input_texts = [
        f'é token = "{"ab12" * 6}" and {ACCESS_KEY}.',
        "pwd = 'made up!'",
        None,
        "",
        "clean",
    ]
    expected_texts = [
        'é token = "[REDACTED]" and [REDACTED].',
        "pwd = '[REDACTED]'",
        None,
        "",
        "clean",
    ]
    docs_df, expected_df = (
        create_docs_df(spark, zip([1, 1, None, 3, 4], texts)).withColumn(
            "n_chars", length("text")
        )
        for texts in (input_texts, expected_texts)
    )
    assert collect_sorted_rows(redact_secrets(docs_df)) == collect_sorted_rows(
        expected_df
    )
    assert (
        redact_secrets(docs_df).dtypes == docs_df.dtypes
        and redact_secrets(docs_df.limit(0)).isEmpty()
    )
