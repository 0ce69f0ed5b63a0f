"""Tests for license matching and inheritance, using synthetic files."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from packcast.llm import jobs
from packcast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from packcast.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from packcast.runtime import create_local_df
from tests.llm.corpus import generate_words, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

MIT = "Released under the MIT Licence."
GPL_NOTICE = "Distributed under the GNU General Public License, version 2"

# The title and the start of the waiver, quoted verbatim from the CC0 legal code.
CC0_LICENSE_TEXT = """Creative Commons Legal Code

CC0 1.0 Universal

2. Waiver. To the greatest extent permitted by, but not in contravention
of, applicable law, Affirmer hereby overtly, fully, permanently,
irrevocably and unconditionally waives, abandons, and surrenders all of
Affirmer's Copyright and Related Rights and associated claims and causes
of action, whether now known or unknown (including existing as well as
future claims and causes of action), in the Work (i) in all territories
worldwide, (ii) for the maximum duration provided by applicable law or
treaty (including future time extensions), (iii) in any current or future
medium and for any number of copies, and (iv) for any purpose whatsoever,
including without limitation commercial, advertising or promotional
purposes (the "Waiver").
"""


def _create_files_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, path string, text string")
    )


def _count_terms(text):
    words = re.findall(
        r"[0-9]+(?:\.[0-9]+)?|[a-z]+", text.lower().replace("licence", "license")
    )
    return Counter([*words, *zip(words, words[1:])])


def _find_best_cosine_match(text):
    license_terms = {
        (license_id, term)
        for license_id, template in TEMPLATES
        for term in _count_terms(template)
    }
    doc_freq = Counter(term for _, term in license_terms)
    n_licenses = len(dict(TEMPLATES))

    def compute_tfidf_vector(passage):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + n_licenses) / (1 + doc_freq[term])))
            for term, count in _count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = compute_tfidf_vector(text)
    cosine, license_id = max(
        (
            sum(
                query_vector.get(term, 0) * weight
                for term, weight in compute_tfidf_vector(template).items()
            ),
            license_id,
        )
        for license_id, template in TEMPLATES
    )
    return license_id, pytest.approx(cosine)


def test_matches_notices_by_tfidf_cosine_similarity(spark):
    notices = {
        MIT: "MIT",
        GPL_NOTICE: "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Text is licensed under CC BY 4.0": "CC-BY-4.0",
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "Copyright 2020 Somebody. All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    result_df = scan_licenses(
        _create_files_df(spark, [(i, None, text) for i, text in enumerate(notices)])
    )
    matches = [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("doc_id", "license", "similarity")
        )
    ]
    assert matches == list(map(_find_best_cosine_match, notices))
    assert [license_id for license_id, _ in matches] == list(notices.values())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_detects_license_in_wrapped_comment_header(spark):
    templates = [
        (license_id, text) for license_id, text in TEMPLATES if len(text) > 150
    ]
    headers = (re.sub(r"(.{50,}?) ", "\\1\r\n * ", text) for _, text in templates)
    sources = [
        f"/* All rights reserved.\r\n * {header} */\r\n\r\nint x;" for header in headers
    ]
    result_df = scan_licenses(
        _create_files_df(spark, [(i, f"{i}.c", text) for i, text in enumerate(sources)])
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        license_id for license_id, _ in templates
    ]


def test_detects_notice_in_middle_of_line(spark):
    filler = " ".join(generate_words(1, 40))
    # The copyright holder and the notices are fictional.
    notices = {
        f"Copyright (c) 2019 Jane Doe and contributors. {MIT}": "MIT",
        f"All rights reserved.\n{filler}. {GPL_NOTICE}. {filler}": "GPL-2.0",
        f"{filler} Licensed under CC BY-NC 4.0 {filler}": "CC-BY-NC-4.0",
        f"{filler} released under\n# the MIT licence {filler}": "MIT",
        f"{GPL_NOTICE}\n\n{filler}. {MIT} {filler}": "GPL-2.0",
        f"{filler} all rights reserved {filler}": ALL_RIGHTS_RESERVED,
        f"{filler}. This work is licensed under the Acme terms. {filler}": UNKNOWN_LICENSE,
        f"{filler}. They lost their licence. All rights have limits. {filler}": None,
        **{f"{filler} {text} {filler}": license_id for license_id, text in TEMPLATES},
    }
    result_df = scan_licenses(
        _create_files_df(spark, [(i, None, text) for i, text in enumerate(notices)])
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == list(notices.values())


def test_license_must_match_notice_version_and_restrictions(spark):
    prefix = "This work is licensed under the Creative Commons Attribution"
    notices = {
        f"{prefix}-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
        f"{prefix}-NonCommercial-\n# NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
        f"{prefix}-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        f"{prefix} 4.0 International License.": "CC-BY-4.0",
        f"{prefix} 2.5 License.": UNKNOWN_LICENSE,
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0": "CC-BY-NC-ND-4.0",
        "SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "SPDX-License-Identifier: BSD-4-Clause": UNKNOWN_LICENSE,
        f"SPDX-License-Identifier: Elastic-2.0\n\nIt bundles a parser. {MIT}": UNKNOWN_LICENSE,
        "This file is not licensed under the MIT License.": UNKNOWN_LICENSE,
        f"It is no longer released under the MIT License. {GPL_NOTICE}": "GPL-2.0",
        "Released under the MIT License for non-commercial use only.": UNKNOWN_LICENSE,
        "Licensed under the Apache License, Version 1.1": UNKNOWN_LICENSE,
        "Tool version 1.4, released under the ISC License.": "ISC",
        "Licensed under the GNU Library General Public License, version 2.": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
        "Released under the MIT License\nReleased under the ISC License": "ISC",
        "The rights activist was not released under the amnesty.": "MIT",
    }
    files = [(i, f"src/{i}.c", text) for i, text in enumerate(notices)]
    result_df = scan_licenses(_create_files_df(spark, [*files, (99, "LICENSE", MIT)]))
    assert (
        dict(zip(notices, (row[2] for row in collect_sorted_rows(result_df))))
        == notices
    )


def test_job_reads_files_table(spark, tmp_path):
    files_df = _create_files_df(
        spark, [(1, "p/COPYING", GPL_NOTICE), (2, "p/a.c", "x")]
    )
    pq.write_table(files_df.toArrow(), tmp_path / "files.parquet")
    result_df = jobs.scan_file_licenses(spark, str(tmp_path)).select(
        "license", "origin"
    )
    assert collect_sorted_rows(result_df) == [
        ("GPL-2.0", "inherited"),
        ("GPL-2.0", "license_file"),
    ]


def test_cc0_legal_code_is_detected_and_inherited(spark):
    files = [
        (1, "LICENSE", MIT),
        (2, "data/LICENSE", CC0_LICENSE_TEXT),
        (3, "data/a.csv", "x"),
    ]
    result_df = scan_licenses(_create_files_df(spark, files))
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        "MIT",
        "CC0-1.0",
        "CC0-1.0",
    ]


def test_files_inherit_from_nearest_license_file(spark):
    long_text = " ".join(generate_words(1, 50_000))
    files = [
        (1, "p/LICENSE", MIT, "MIT", "license_file", "p/LICENSE"),
        (2, "p/src/deep/a.c", None, "MIT", "inherited", "p/LICENSE"),
        (2, "p/src/deep/a.c", None, "MIT", "inherited", "p/LICENSE"),
        (
            3,
            "p/lib/COPYING.txt",
            GPL_NOTICE,
            "GPL-2.0",
            "license_file",
            "p/lib/COPYING.txt",
        ),
        (
            4,
            "p/lib/LICENSE.md",
            "",
            UNKNOWN_LICENSE,
            "license_file",
            "p/lib/LICENSE.md",
        ),
        (5, "/p//lib/./b.c", "", "GPL-2.0", "inherited", "p/lib/COPYING.txt"),
        (
            6,
            "p/library/license.py",
            "a driving licence",
            "MIT",
            "inherited",
            "p/LICENSE",
        ),
        (7, "p/lib/c.c", f"{long_text}\n{MIT}", "MIT", "header", "p/lib/c.c"),
        (
            8,
            "p/own/licence",
            "Ask us first.",
            UNKNOWN_LICENSE,
            "license_file",
            "p/own/licence",
        ),
        (9, "p/own/d.c", "x", UNKNOWN_LICENSE, "inherited", "p/own/licence"),
        (10, "q/e.c", "x", None, None, None),
        (11, "", "x", None, None, None),
        (None, None, None, None, None, None),
    ]
    result_df = scan_licenses(
        _create_files_df(spark, [file[:3] for file in files])
    ).drop("similarity")
    assert collect_sorted_rows(result_df) == [(*file[:2], *file[3:]) for file in files]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(_create_files_df(spark, [])).isEmpty()
