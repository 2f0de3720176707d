import re
from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import queries
from panelmend.llm.repeats import remove_repeats
from panelmend.llm.suffix_arrays import SuffixArray, previous_smaller_indices
from tests.helpers import force_large_table_paths, assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    Document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    create_documents_df,
)


def brute_force_remove_repeats(
    documents: list[Document], min_length: int, keep_first: bool
) -> list[tuple]:
    encoded = [
        (-1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    occurrences = defaultdict(list)
    for sort_key, data in encoded:
        for start in range(len(data) - min_length + 1):
            occurrences[data[start : start + min_length]].append((sort_key, start))
    first_occurrences = {
        window: min(positions)
        for window, positions in occurrences.items()
        if len(positions) > 1
    }

    results = []
    for (doc_id, text), (sort_key, data) in zip(documents, encoded):
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - min_length + 1):
            first = first_occurrences.get(data[start : start + min_length])
            if first and not (keep_first and first == (sort_key, start)):
                mask[start : start + min_length] = b"r" * min_length
        kept_parts = [data[slice(*run.span())] for run in re.finditer(b"k+", mask)]
        remaining_text = (
            None
            if text is None
            else "".join(part.decode(errors="ignore") for part in kept_parts)
        )
        results.append(
            (
                doc_id,
                remaining_text,
                len(data),
                [run.span() for run in re.finditer(b"r+", mask)],
                b"".join(kept_parts),
            )
        )
    return results


def collect_results(result_df) -> list[tuple]:
    return [
        (row.doc_id, row.text, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]


def make_documents_with_repeats() -> list[Document]:
    """Build near duplicates, a passage in many contexts, periodic texts, and repeats ending inside a multi-byte character."""
    random = Random(4)
    base = generate_text(random, 120)
    passage = generate_text(random, 30)
    texts = [replace_random_words(random, base, n_edits) for n_edits in range(8)]
    texts += [
        f"{generate_text(random, 9)} {passage[random.randrange(9) :]} {generate_text(random, 9)}"
        for _ in range(25)
    ]
    texts += [
        "a" * 500,
        "a" * 39,
        "ab" * 90,
        "xyz" * 14,
        "é" + "ü" * 25 + "é",
        "ĩ" + "ü" * 25 + "è",
        passage[:40],
    ]
    texts += ["".join(random.choices("ab", [30, 1], k=300)) for _ in range(6)]
    return list(zip(random.sample(range(1_000), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 20),
)
def test_suffix_order_and_longest_previous_factors_match_brute_force(data, depth):
    depth = min(depth, len(data))
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffix_array = SuffixArray(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[start] for start in suffix_array.order] == sorted(windows)
    for start, (length, source) in enumerate(
        zip(*suffix_array.longest_previous_factors())
    ):
        assert length == max(
            (len(commonprefix([windows[start], other])) for other in windows[:start]),
            default=0,
        )
        assert not length or (
            source < start and windows[source][:length] == windows[start][:length]
        )


@given(st.lists(st.integers(0, 50), min_size=1))
def test_previous_smaller_indices_match_brute_force(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller_indices(np.array(values)).tolist() == expected


def test_keeps_first_occurrence_and_removes_later_ones(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "<<a shared passage>>"),
            (1, "[a shared passage]"),
            (3, "twice over! twice over!"),
        ],
    )
    result_df = remove_repeats(docs_df, min_length=10).select("doc_id", "text")
    assert_same_rows(
        result_df, [(1, "[a shared passage]"), (2, "<<>>"), (3, "twice over! ")]
    )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("max_variants", [2_000, 2])
def test_removal_matches_brute_force_with_and_without_splitting_skewed_anchors(
    spark, keep_first, max_variants
):
    with force_large_table_paths(spark):
        result_df = remove_repeats(
            create_documents_df(spark, make_documents_with_repeats()),
            40,
            keep_first,
            max_variants,
        )
        assert_same_rows(
            collect_results(result_df),
            brute_force_remove_repeats(make_documents_with_repeats(), 40, keep_first),
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_case_documents_and_column_name_collisions(spark, keep_first):
    result_df = remove_repeats(
        create_documents_df(
            spark, make_edge_case_documents(), kept=0, doc=1, row=2, spans=3
        ),
        24,
        keep_first,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "spans",
        "n_bytes",
        "removed",
        "kept",
    ]
    assert_same_rows(
        collect_results(result_df.filter("doc + row + spans = 6")),
        brute_force_remove_repeats(make_edge_case_documents(), 24, keep_first),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, []), 10).collect() == []


def test_repeated_passages_job_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.repeated_passages(spark, small_tables),
        "repeated_passages",
        small_tables,
    )
