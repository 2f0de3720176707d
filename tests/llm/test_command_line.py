import pytest

import corpus_pipeline
from panelmend.llm import __main__ as command_line
from panelmend.llm import queries
from panelmend.sources.store import Store


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert {job.__name__ for job in command_line.JOBS} <= set(
        capsys.readouterr().out.split()
    )


def test_job_writes_result_to_table_named_after_job(spark, small_tables, tmp_path):
    command_line.main(["document_fingerprints", small_tables, str(tmp_path)])
    fingerprints = dict(Store(spark, tmp_path).read("document_fingerprints").collect())
    texts = dict(
        queries.documents(spark, small_tables).select("doc_id", "text").collect()
    )
    assert fingerprints.keys() == texts.keys()
    assert len(set(fingerprints.values())) == len(
        {text or "" for text in texts.values()}
    )


def test_pipeline_writes_complete_sequences(
    spark, small_tables, tmp_path, monkeypatch, library_ids
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([small_tables, str(tmp_path)])
    lengths = [
        len(row.ids) // 4 for row in Store(spark, tmp_path).read("sequences").collect()
    ]
    documents = queries.documents(spark, small_tables).collect()
    assert max(lengths) <= queries.SEQUENCE_TOKENS
    assert sum(lengths) == sum(len(library_ids(row.text)) + 1 for row in documents)
