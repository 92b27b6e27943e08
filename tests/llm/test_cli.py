"""Tests for the corpus jobs CLI."""

import inspect

import pytest

from coursemart.llm import cli, jobs
from tests.support import collect_sorted_tuples


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    functions = inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs and callable(member)
    )
    job_names = {
        name
        for name, job in functions
        if "source_dir" in inspect.signature(job).parameters
    } - {"read_table"}
    assert len(job_names) == len(cli.JOBS) and job_names <= set(
        capsys.readouterr().out.split()
    )


def test_job_writes_result_and_does_not_overwrite_existing_output(
    spark, corpus_dir, tmp_path, capsys
):
    output_path = str(tmp_path / "verdicts")
    cli.main(["url_verdicts", corpus_dir, output_path], spark)
    with pytest.raises(SystemExit):
        cli.main(["near_copy_groups", corpus_dir, output_path], spark)
    assert "exists already" in capsys.readouterr().err
    pages_df = jobs.read_table(spark, corpus_dir, "pages")
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "page_id"
    ) == collect_sorted_tuples(pages_df, "page_id")
