from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelmend.llm import candidate_groups, queries
from panelmend.llm.components import find_connected_components
from panelmend.llm.minhash import match_threshold, shingle_sets, minhash_signatures
from panelmend.llm.near_duplicates import (
    NearDuplicateOptions,
    drop_near_duplicates,
    group_near_duplicates,
)
from panelmend.llm.texts import Texts
from tests.helpers import (
    force_large_table_paths,
    assert_matches_sql,
    assert_same_rows,
    settings,
    create_df,
)
from tests.llm.corpora import (
    Document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    create_documents_df,
)


def brute_force_near_duplicates(
    documents: list[Document], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in documents:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_clusters() -> list[Document]:
    """Build a large cluster near the similarity threshold, a long chain, pairs at and just below it, and short texts."""
    random = Random(5)
    base = generate_text(random, 100)
    chain = [generate_text(random, 80)]
    texts = [
        replace_random_words(random, base, random.randint(0, 4)) for _ in range(120)
    ]
    texts += [replace_random_words(random, text, 1) for text in texts[:30]]
    while len(chain) < 30:
        chain.append(replace_random_words(random, chain[-1], 1))
    words = [f"w{i}" for i in range(300)]
    texts += [
        *chain,
        *(
            " ".join(words[start:end])
            for start, end in [(0, 104), (0, 84), (150, 254), (150, 233)]
        ),
    ]
    texts += ["Two Words", "two\twords\n", "two words more", "ÄB", "äb", "", " "]
    texts += [generate_text(random, 50) for _ in range(9)]
    return list(zip(random.sample(range(10_000), len(texts)), texts))


def test_minhash_collision_rate_estimates_jaccard_similarity():
    words = [f"w{i}" for i in range(1_000)]
    shingles = shingle_sets(
        Texts.of(pa.array([" ".join(words[:804]), " ".join(words[200:])])), 5
    )
    signature_a, signature_b = minhash_signatures(shingles, 2_048)
    assert np.mean(signature_a == signature_b) == pytest.approx(600 / 996, abs=0.04)
    assert len({*signature_a, *signature_b}) == 4_096 - np.sum(
        signature_a == signature_b
    )


def test_match_threshold_respects_false_negative_rate():
    assert [match_threshold(4, 0.5, rate) for rate in (0.01, 1 / 16, 5 / 16, 0.5)] == [
        1,
        1,
        2,
        2,
    ]
    assert match_threshold(64, 1.0, 1e-7) == 64


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = Random(6).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 7),
        (None, 7),
        (300, 300),
    ]
    expected = [
        *((node, 100) for node in range(101, 200)),
        *((node, 1) for node in [*range(2, 40), 50]),
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, edges, "one long, other long")),
        expected,
    )


@pytest.mark.parametrize(
    ("block_documents", "regroupings"), [(1_000, 3), (12, 3), (12, 0)]
)
def test_groups_match_brute_force_with_and_without_block_splitting(
    spark, monkeypatch, block_documents, regroupings
):
    monkeypatch.setattr(candidate_groups, "_REGROUPINGS", regroupings)
    monkeypatch.setattr(candidate_groups, "_FEW_BLOCKS", 3)
    with force_large_table_paths(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    ):
        groups_df = group_near_duplicates(
            create_documents_df(spark, make_near_duplicate_clusters()),
            NearDuplicateOptions(block_documents=block_documents),
        )
        assert_same_rows(
            groups_df, brute_force_near_duplicates(make_near_duplicate_clusters(), 80)
        )


def test_documents_sharing_only_a_template_skip_cross_block_comparison(
    spark, monkeypatch
):
    random = Random(8)
    template = generate_text(random, 150)
    texts = [
        " ".join([template, *(f"own{doc}-{n}" for n in range(random.randint(25, 40)))])
        for doc in range(200)
    ]
    documents = list(
        enumerate(
            [*texts, *(replace_random_words(random, text, 1) for text in texts[:20])]
        )
    )
    original_join = candidate_groups._join_across_blocks
    compared_counts = []

    def count_and_join(states_df, *args):
        compared_counts.append(states_df.filter("n_novel > 0").count())
        return original_join(states_df, *args)

    monkeypatch.setattr(candidate_groups, "_join_across_blocks", count_and_join)
    monkeypatch.setattr(candidate_groups, "_FEW_BLOCKS", 1)
    groups_df = group_near_duplicates(
        create_documents_df(spark, documents), NearDuplicateOptions(block_documents=20)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(documents, 80))
    assert (
        groups_df.filter("NOT kept").count() == 20
        and compared_counts
        and sum(compared_counts) < 10
    )


def test_edge_case_documents_get_expected_groups(spark):
    long_text = make_edge_case_documents()[5][1]
    docs_df = create_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (30, replace_random_words(Random(7), long_text, 100)),
        ],
        kept=1,
        id=2,
        digest=3,
    )
    expected = [
        (doc_id, doc_id, True)
        for doc_id in (0, 1, 2, 3, 4, 5, 6, 20, 20, 21, 21, None, None)
    ]
    assert_same_rows(
        group_near_duplicates(docs_df).drop("n_shingles"),
        [*expected, (7, 6, False), (30, 5, False)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, make_edge_case_documents(), kept=0, doc=1, row=2)
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*document, 0, 1, 2)
            for document in set(make_edge_case_documents())
            if document[0] != 7
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_job_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_tables),
        "near_duplicate_groups",
        medium_tables,
    )
