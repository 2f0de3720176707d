from random import Random

from pyspark.sql.functions import lit

import corpus_pipeline
from panelmend.llm import queries
from panelmend.sources.scratch import stage
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_documents,
    create_documents_df,
)


def test_each_stage_removes_targeted_documents_and_keeps_clean_ones(
    spark, medium_tables, library_ids
):
    corpus_df = queries.documents(spark, medium_tables)
    high_quality_df = corpus_df.join(
        queries.labels(spark, medium_tables).filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    samples = (
        high_quality_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .take(4)
    )
    # Synthetic documents: high-quality samples with their word order reversed, plus deliberately corrupted variants.
    text_a, text_b, text_c, text_d = (
        " ".join(reversed(row.text.split(" "))) for row in samples
    )
    passage = " ".join(text_d.split(" ")[:51])
    injected_texts = {
        "original": text_a,
        "first_with_passage": f"{text_b} {passage}",
        "later_with_passage": f"{text_c}\n{passage}",
        "without_letters": "12 345 " * 50,
        "junk": text_d.replace(" ", "$$$ "),
        "copy": text_a,
        "near_copy": replace_random_words(Random(1), text_a, 3),
    }
    doc_ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    injected_df = create_documents_df(
        spark,
        [(doc_ids[name], text) for name, text in injected_texts.items()],
        lang="en",
        source="test",
        n_chars=0,
    )
    docs_df = corpus_df.unionByName(injected_df).withColumns(
        {"lang_score": lit("mine"), "rest": lit("mine")}
    )

    columns = docs_df.columns
    row_counts = [docs_df.count()]
    removed_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, medium_tables), "docs")
        rows = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.columns == columns and {
            (row.lang_score, row.rest) for row in rows.values()
        } == {("mine", "mine")}
        row_counts.append(len(rows))
        removed_by_stage.append(
            {name for name in injected_texts if doc_ids[name] not in rows}.difference(
                *removed_by_stage
            )
        )
        if len(removed_by_stage) == 2:
            assert (
                high_quality_df.join(docs_df, "doc_id", "left_anti").count()
                <= 0.01 * high_quality_df.count()
            )
    assert removed_by_stage == [
        {"without_letters"},
        {"junk"},
        {"copy", "near_copy"},
        set(),
    ]
    assert (
        row_counts[0] > row_counts[1] > row_counts[2] > row_counts[3] >= row_counts[4]
    )
    assert [rows[doc_ids[name]].text for name in list(injected_texts)[:3]] == [
        text_a,
        f"{text_b} {passage}",
        f"{text_c}\n",
    ]
    assert all(row.n_chars == len(row.text) for row in rows.values())

    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, medium_tables)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(row.text)) + 1 for doc_id, row in rows.items()
    }


def test_pipeline_handles_edge_cases_and_empty_corpus(spark, tmp_path):
    # The document with a null id sorts before its duplicates 6 and 7, so deduplication keeps it.
    for name, documents, expected in [
        ("odd", make_edge_case_documents(), {3, 4, 5, 20, 21, None}),
        ("empty", [], set()),
    ]:
        folder = tmp_path / name
        create_documents_df(
            spark, documents, lang="aa", source="test", n_chars=0
        ).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(
            f"{folder}/labels.parquet"
        )
        assert {
            row.doc_id for row in corpus_pipeline.run(spark, str(folder)).collect()
        } == expected
