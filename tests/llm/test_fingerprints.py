from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelmend.llm.fingerprints import (
    fingerprint_similarity,
    parse_phrase_levels,
    extract_phrases,
    with_fingerprints,
)
from panelmend.llm.texts import Texts
from tests.helpers import create_df
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    create_documents_df,
)


def parse_phrases(texts: list[str]) -> list[set[tuple[int, int, int, int]]]:
    """Return each text's phrases as (level, start, length, hash) tuples."""
    batch = Texts.of(pa.array(texts, pa.string()))
    phrases = [set() for _ in texts]
    for level_index, level in enumerate(parse_phrase_levels(batch)):
        for phrase_hash, start, length, text_index in zip(
            *(column.tolist() for column in level)
        ):
            phrases[text_index].add(
                (
                    level_index,
                    start - int(batch.offsets[text_index]),
                    length,
                    phrase_hash,
                )
            )
    return phrases


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=80) | st.text(), max_size=5))
def test_each_level_partitions_text_independently_of_batch(texts):
    for text, phrases in zip(texts, parse_phrases(texts)):
        assert phrases == parse_phrases([text])[0]
        end_by_level = defaultdict(int)
        for level, start, length, _ in sorted(phrases):
            assert start == end_by_level[level]
            end_by_level[level] += length
        assert set(end_by_level.values()) == ({len(text.encode())} if text else set())


def test_deterministic_coin_tossing_bounds_phrase_length_on_increasing_bytes():
    first_level = next(
        parse_phrase_levels(Texts(np.arange(256, dtype=np.uint8), np.array([0, 256])))
    )
    assert 2 <= first_level.lengths.min() and first_level.lengths.max() <= 11


@pytest.mark.parametrize("offset", [1, 2, 7, 100])
def test_interior_phrases_are_shift_invariant(offset):
    rng = Random(offset)
    passage = generate_text(rng, 600)
    standalone, embedded = parse_phrases(
        [passage, generate_text(rng, 100)[:offset] + passage + generate_text(rng, 50)]
    )
    interior = {
        phrase
        for phrase in standalone
        if phrase[0] < 3 and 400 < phrase[1] < len(passage) - 400
    }
    assert len(interior) > 1_000
    assert {
        (level, start + offset, length, phrase_hash)
        for level, start, length, phrase_hash in interior
    } <= embedded


def test_root_hash_is_sensitive_to_order_and_run_length():
    texts = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab\0", repeat=length)
    ]
    texts += [
        "a" * n_a + "b" * n_b
        for n_a, n_b in product((255, 256, 257, 4_096, 8_192), repeat=2)
    ]
    # A Thue-Morse word and its complement collide under any single polynomial hash modulo 2 ** 64.
    texts += [
        "".join(pair[i.bit_count() % 2] for i in range(4_096)) for pair in ("ab", "ba")
    ]
    assert len({max(phrases)[3] for phrases in parse_phrases(texts)}) == len(texts)


def test_similarity_decreases_as_more_text_changes(spark):
    rng = Random(8)
    text = generate_text(rng, 1_500)
    other_text = generate_text(rng, 1_500)
    half = len(text) // 2
    variants = [
        text,
        text[half:] + text[:half],
        replace_random_words(rng, text, 30),
        text[:half] + other_text[:half],
        other_text,
        None,
    ]
    fingerprints = dict(
        with_fingerprints(create_documents_df(spark, enumerate(variants)))
        .select("doc_id", "fingerprint")
        .collect()
    )
    pairs = [
        *((fingerprints[0], fingerprints[i]) for i in range(6)),
        (fingerprints[5], fingerprints[5]),
        (fingerprints[0], None),
    ]
    scores_df = create_df(spark, pairs, "one string, other string").select(
        fingerprint_similarity(col("one"), col("other"))
    )
    (
        identical,
        rotated,
        edited,
        half_replaced,
        unrelated,
        one_empty,
        both_empty,
        one_null,
    ) = (row[0] for row in scores_df.collect())
    assert (identical, one_empty, both_empty, one_null) == (1, 0, 1, None)
    assert rotated > 0.9 and rotated > edited > half_replaced > 0.2 and unrelated < 0.1


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    rows = with_fingerprints(
        create_documents_df(spark, make_edge_case_documents(), fingerprint=0, names=1)
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows if row.names == 1}
    assert len(rows) == len(make_edge_case_documents())
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[""] == "0" * 16
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_matching_phrase_hashes_locate_shared_passage(spark):
    rng = Random(9)
    passage = generate_text(rng, 200)
    texts = [
        generate_text(rng, 33) + passage,
        passage + generate_text(rng, 50),
        generate_text(rng, 200),
        None,
    ]
    occurrences_by_hash = defaultdict(set)
    for row in extract_phrases(create_documents_df(spark, enumerate(texts))).collect():
        occurrences_by_hash[row.name].add(
            (row.doc_id, texts[row.doc_id][row.start : row.start + row.length])
        )
    shared_phrases = [
        dict(occurrences)
        for occurrences in occurrences_by_hash.values()
        if len(occurrences) > 1
    ]
    assert shared_phrases and all(
        by_doc.keys() == {0, 1} and by_doc[0] == by_doc[1] and by_doc[0] in passage
        for by_doc in shared_phrases
    )
