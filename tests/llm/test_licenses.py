from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelmend.llm import queries
from panelmend.llm.characters import character_tables
from panelmend.llm.license_templates import STANDARD_TEMPLATES, Template
from panelmend.llm.licenses import ScanOptions, TemplateIndex, align, scan_licenses
from panelmend.llm.texts import Texts
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    create_documents_df,
    words,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def matches(texts: list[str], templates=STANDARD_TEMPLATES) -> list[list[tuple]]:
    return TemplateIndex(templates, ScanOptions(), character_tables()).matches(
        Texts.of(pa.array(texts))
    )


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    score_matrix = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, template_token in enumerate(template):
        for j, text_token in enumerate(text):
            diagonal_score = score_matrix[i][j] + (
                2 if template_token == text_token else -1
            )
            score_matrix[i + 1][j + 1] = max(
                0,
                diagonal_score,
                score_matrix[i][j + 1] - 1,
                score_matrix[i + 1][j] - 1,
            )
    score, alignment = align(template, text, -12, 12)
    assert score == max(map(max, score_matrix))
    assert all(template[i] == text[j] for i, j in alignment.items())


def test_align_returns_first_exact_match_and_ignores_matches_outside_band():
    assert align("abc", "abc-abc-abc", 1, 8) == (6, {0: 4, 1: 5, 2: 6})
    assert align("abc", "abc-abx-abc", 1, 7) == (4, {0: 4, 1: 5})


def test_each_standard_template_matches_its_own_license():
    texts = [
        f"Größe {template.text.replace('[', '').replace(']', '')} more"
        for template in STANDARD_TEMPLATES
    ]
    for template, text, text_matches in zip(
        STANDARD_TEMPLATES, texts, matches(texts), strict=True
    ):
        assert text_matches == [
            (template.license, 1.0, 6, len(text.removesuffix(" more").rstrip(".")))
        ]


def test_reports_coverage_and_span_of_edited_text():
    clauses = [f"clause{i}" for i in range(100)]
    edited_clauses = [
        *clauses[:20],
        "other",
        *clauses[21:50],
        *words(Random(1), 6),
        *clauses[50:80],
        *clauses[84:],
    ]
    text = "Intro. " + "\n * ".join(edited_clauses).upper() + " outro"
    templates = [Template("Made-Up", " ".join(clauses))]
    assert matches([text, " ".join(clauses[:79])], templates) == [
        [("Made-Up", 0.95, 7, len(text) - 6)],
        [],
    ]


def test_near_misses_and_notices_split_across_texts_do_not_match():
    texts = [
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert matches([*texts, "All rights", "reserved"]) == [[]] * 4


def test_breaks_ties_by_template_order_and_rejects_short_templates():
    assert matches(
        ["a b c"], [Template("first", "a b c"), Template("second", "A, B, C")]
    ) == [[("first", 1.0, 0, 5)]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        matches([""], [Template("short", "two words")])


def test_handles_edge_cases_and_notices_at_end_of_long_text(spark):
    start = len(long_text := generate_text(Random(2), 150_000) + " ")
    documents = [
        *make_edge_case_documents(),
        (99, long_text + "All rights reserved. " * 2),
    ]
    rows = (
        scan_licenses(create_documents_df(spark, documents, licenses=0))
        .select("doc_id", "licenses")
        .collect()
    )
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    expected.append(
        (
            99,
            [
                (ALL_RIGHTS_RESERVED, 1.0, start, start + 19),
                (ALL_RIGHTS_RESERVED, 1.0, start + 21, start + 40),
            ],
        )
    )
    assert_same_rows(
        [(doc_id, list(map(tuple, licenses))) for doc_id, licenses in rows], expected
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_job_exact_matches_agree_with_substring_search(spark, medium_tables):
    notices = {
        "MIT": "Released under the MIT License",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        ALL_RIGHTS_RESERVED: "All rights reserved",
    }
    result_df = queries.document_licenses(spark, medium_tables).join(
        queries.documents(spark, medium_tables), "doc_id"
    )
    detected_licenses = set()
    for row in result_df.collect():
        exact_matches = {
            match.license: row.text[match.start : match.end]
            for match in row.matches
            if match.coverage == 1
        }
        assert exact_matches == {
            license_id: notice
            for license_id, notice in notices.items()
            if notice in row.text
        }
        detected_licenses.add(row.license)
    assert detected_licenses == {*notices, None}


def test_reports_all_matches_in_text_with_thousands_of_notices(spark):
    line = "Licensed under the MIT License.\n"
    n_lines = 20_000
    license_matches = (
        scan_licenses(create_documents_df(spark, [(1, line * n_lines)]))
        .first()
        .licenses
    )
    expected = [("MIT", i * len(line)) for i in range(n_lines)]
    assert [(match.license, match.start) for match in license_matches] == expected
