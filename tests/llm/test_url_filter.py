"""Tests for URL rules and host reputation, using synthetic URLs."""

from collections import defaultdict

import numpy as np
import pytest

from packcast.llm import jobs
from packcast.llm.url_filter import (
    ReputationConfig,
    Rule,
    _with_ancestors,
    beta_quantile,
    host_reputation,
    classify_urls,
    read_suffix_list,
)
from packcast.runtime import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_rows


def _score_urls(spark, urls, outcomes=()):
    pages_df = add_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    )
    labelled_df = add_conflicting_columns(
        create_local_df(spark, outcomes, "url string, bad boolean")
    )
    return sorted(classify_urls(pages_df, labelled_df, jobs.URL_RULES).collect())


def test_beta_quantiles_match_closed_forms_and_simulation():
    shapes = np.array([0.2, 1, 7, 5000])
    assert beta_quantile(shapes, np.ones(4), 0.05) == pytest.approx(
        0.05 ** (1 / shapes), rel=0.01
    )
    alpha = np.array([2.5, 300, 4e8])
    beta = np.array([9, 0.7, 6e8])
    simulated = np.quantile(
        np.random.default_rng(0).beta(alpha, beta, (400_000, 3)), 0.05, axis=0
    )
    np.testing.assert_allclose(beta_quantile(alpha, beta, 0.05), simulated, atol=1e-3)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://M.EXAMPLE.org/es/É?x#y",
            "m.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        (
            f"x://{'a.' * 50_000}com/fr/",
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        *[(None, "", "", None, "allow")] * 2,
    ]
    results = _score_urls(spark, [case[0] for case in cases])
    assert [row[1:5] for row in results] == [case[1:] for case in cases]
    assert {(row.n_labelled, row.bad_share) for row in results} == {(0, 0.5)}


def test_host_reputation_shrinks_toward_domain_prior(spark):
    def make_outcomes(host, n_bad, n_good):
        return [
            (f"http://{host}/", bad)
            for bad in [True] * n_bad + [False] * n_good + [None]
        ]

    outcomes = make_outcomes("once.good0.net", 1, 0) + make_outcomes(
        "User@hacked.good1.net.:8080", 3000, 30
    )
    for i in range(12):
        outcomes += make_outcomes(f"h{i}.spam.co.uk", 19, 1)
        outcomes += [
            row for d in range(6) for row in make_outcomes(f"h{i}.good{d}.net", 1, 19)
        ]
    expected = {
        "h0.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "new.other.co.uk": "allow",
        "once.good0.net": "allow",
        "hacked.good1.net": "block",
        "new.good1.net": "allow",
        "10.0.0.1": "allow",
    }
    by_host = {
        row.host: row
        for row in _score_urls(spark, [f"http://{h}/" for h in expected], outcomes)
    }
    assert {host: row.verdict for host, row in by_host.items()} == expected
    assert by_host["hacked.good1.net"].bad_share == pytest.approx(3000 / 3030, abs=0.01)
    assert (
        by_host["once.good0.net"].bad_share < 0.5
        and by_host["new.good1.net"].bad_share < 0.25
    )
    assert all(0 <= row.bad_share_bound < row.bad_share for row in by_host.values())


def test_longest_public_suffix_applies_unless_exception_rule_matches(spark, tmp_path):
    rules = "// A comment\n\nuk\nco.uk\n*.sch.uk\n!own.sch.uk\neu.cloud.example.com a note\n"
    (tmp_path / "suffixes.dat").write_text(rules)

    def resolve_domains(suffixes, hosts):
        sites_df = _with_ancestors(
            create_local_df(spark, zip(hosts), "site string"), suffixes
        )
        return {
            row.site: row.domain.removeprefix(f"{row.suffix}/")
            for row in sites_df.collect()
        }

    expected_custom = {
        **{
            "a.b.co.uk": "b.co.uk",
            "a.b.uk": "b.uk",
            "co.uk": "co.uk",
            "a.b.test": "b.test",
        },
        **{"a.b.kent.sch.uk": "b.kent.sch.uk", "a.own.sch.uk": "own.sch.uk", "": ""},
        **{
            "a.b.eu.cloud.example.com": "b.eu.cloud.example.com",
            "10.0.0.1": "10.0.0.1",
        },
        "a.cloud.example.com": "example.com",
    }
    assert (
        resolve_domains(
            read_suffix_list(spark, str(tmp_path / "suffixes.dat")), expected_custom
        )
        == expected_custom
    )
    expected_default = {
        "www.a.com.ar": "a.com.ar",
        "www.b.ac.jp": "b.ac.jp",
        "a.co.com": "co.com",
    }
    assert (
        resolve_domains(ReputationConfig().suffixes, expected_default)
        == expected_default
    )


def _reference_posteriors(counts):
    """Map ``(pages, bad)`` counts to ``(alpha, alpha + beta)``. A key's parent is ``key[1:]``."""
    if () in counts:
        return {(): (counts[()][1] + 1, counts[()][0] + 2)}
    groups = defaultdict(list)
    for key, key_counts in counts.items():
        groups[key[1:]].append(key_counts)
    groups = {parent: np.transpose(members) for parent, members in groups.items()}
    dof = len(counts) - len(groups)
    strength = dof
    if dof:
        ms_between = (
            sum(n @ (k / n - sum(k) / sum(n)) ** 2 for n, k in groups.values()) / dof
        )
        effective_size = (
            sum(n.sum() - n @ n / n.sum() for n, _ in groups.values()) / dof
        )
        n, k = np.transpose(list(counts.values()))
        if ms_between > (ms_within := k @ (1 - k / n) / (n.sum() - len(n))):
            strength = min(dof, effective_size * ms_within / (ms_between - ms_within))
    strength = max(strength, 2)
    parent_posteriors = _reference_posteriors(
        {
            parent: group @ ((strength + 1) / (strength + group[0]))
            for parent, group in groups.items()
        }
    )
    posteriors = {}
    for key, (n, k) in counts.items():
        alpha, total = parent_posteriors[key[1:]] - np.array([k, n]) * (
            strength + 1
        ) / (strength + n)
        prior_weight = strength * total / (strength + total + 1)
        posteriors[key] = prior_weight * alpha / total + k, prior_weight + n
    return posteriors


def test_posteriors_match_reference_implementation(spark):
    rng, counts = np.random.default_rng(0), {}
    for suffix, domain in np.ndindex(3, 4):
        bad_rate = rng.beta(1 + suffix, 3)
        for host in range(rng.integers(1, 5)):
            n = int(rng.integers(1, 40))
            counts[f"h{host}", f"d{domain}", f"s{suffix}"] = n, rng.binomial(
                n, bad_rate ** (1 + host)
            )
    rows = [
        (f"x://{'.'.join(key)}", i < k)
        for key, (n, k) in counts.items()
        for i in range(n)
    ]
    outcomes_df = create_local_df(spark, rows, "url string, bad boolean")
    actual = host_reputation(outcomes_df, outcomes_df).collect()
    expected = _reference_posteriors(counts)
    assert len(actual) == len(counts)
    for site, _, bad_share, lower_bound in actual:
        alpha, total = expected[tuple(site.split("."))]
        assert bad_share == pytest.approx(alpha / total)
        assert (
            0.045
            < (rng.beta(alpha, total - alpha, 50_000) < lower_bound).mean()
            < 0.055
        )


def test_block_rule_wins_length_tie_and_duplicate_pages_are_preserved(spark):
    pages_df = create_local_df(
        spark, [(1, "x://a.org/bc", None)] * 2, "page_id int, url string, bad int"
    )
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/bc")]
    result_df = classify_urls(pages_df, pages_df, rules).select(
        "page_id", "rule", "verdict"
    )
    assert collect_sorted_rows(result_df) == [(1, "org/bc", "block")] * 2


def test_filter_urls_job_classifies_every_page_using_document_labels(spark, small_dir):
    results = collect_sorted_rows(
        jobs.filter_urls(spark, small_dir).select("page_id", "n_labelled")
    )
    assert [page_id for page_id, _ in results] == list(range(50)) and any(
        n for _, n in results
    )


def test_empty_input_produces_no_verdicts(spark):
    assert _score_urls(spark, []) == []
