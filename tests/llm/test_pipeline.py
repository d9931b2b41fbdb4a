"""Tests for resuming the pipeline after a failure. The real stages are covered by ``test_queries``."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, make_failing_df
from tests.llm.corpus import documents


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, docs_df, directory):
        calls.append("first")
        return docs_df.filter("doc_id > 1")

    def drop_last(spark, docs_df, directory):
        calls.append("last")
        return (
            make_failing_df(docs_df)
            if calls.count("last") == 1
            else docs_df.filter("doc_id < 3")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("last", drop_last)]
    )
    tables_dir, work_dir, output_dir = (
        str(tmp_path / name) for name in ("tables", "work", "output")
    )
    documents(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    argv = ["--tables", tables_dir, "--work", work_dir, "--output", output_dir]
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["first", "last", "last"]
    assert_same_rows(spark.read.parquet(output_dir), [(2, "b")])

    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, str(tmp_path / "other tables"), work_dir)
