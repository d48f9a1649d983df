"""Tests for the text jobs: parity with reference SQL, empty inputs and query plans."""

import re

import pytest

from tests.llm.samples import assert_matches_sql
from tests.test_lost_work import losing_shuffle_output
from windrun import cli
from windrun.llm import jobs, jobs_sql, line_dedup
from windrun.parallel import map_concurrently

REFERENCE_QUERIES = {
    jobs.repeated_passage_report: jobs_sql.REPEATED_PASSAGES,
    jobs.deduplicated_lines: jobs_sql.DEDUPLICATED_LINES,
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
    jobs.language_model_scores: jobs_sql.UNIGRAM_SCORES,
    jobs.archived_pages: jobs_sql.PAGE_RECORDS,
    jobs.infilling_examples: jobs_sql.INFILLING_EXAMPLES,
    jobs.embedding_clusters: jobs_sql.EMBEDDING_CLUSTERS,
    jobs.similar_document_groups: jobs_sql.SIMILAR_DOCUMENTS,
}


@pytest.mark.parametrize("losses", [0, 8], ids=["undisturbed", "losing shuffle output"])
def test_jobs_match_reference_sql(spark, text_dir, unmerged, losses):
    def check_job(job):
        assert_matches_sql(job(spark, text_dir), text_dir, REFERENCE_QUERIES[job])

    with losing_shuffle_output(spark, losses, seconds_apart=1.5):
        map_concurrently(spark, check_job, REFERENCE_QUERIES)


def test_all_jobs_handle_empty_tables(spark, empty_text_dir):
    jobs_by_name = cli.find_jobs([jobs])
    rows_by_job = map_concurrently(
        spark,
        lambda name: jobs_by_name[name](spark, empty_text_dir).collect(),
        jobs_by_name,
    )
    assert rows_by_job == dict.fromkeys(jobs_by_name, [])


def test_quality_rules_use_single_projection_without_python_udfs_or_shuffle(
    spark, text_dir, capsys
):
    jobs.quality_verdicts(spark, text_dir).where("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and not re.search(
        "Python|Arrow|Pandas|Exchange", plan
    )


def test_line_dedup_plan_has_no_python_udfs(spark, text_dir, capsys, monkeypatch):
    monkeypatch.setattr(line_dedup, "materialize", lambda df, label: df)
    jobs.deduplicated_lines(spark, text_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cli_runs_text_job(spark, small_dir, out):
    cli.main(["quality_verdicts", small_dir, "--save", out], [jobs])
    assert (
        spark.read.parquet(out).count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
