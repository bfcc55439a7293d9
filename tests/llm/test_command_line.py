"""Tests for running the text jobs from the command line."""

import runpy

import pytest

from routeledger.cli import build_parser
from routeledger.llm.jobs import JOBS
from tests.llm.support import documents
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", JOBS)
def test_job_requires_only_data_dir(name):
    assert (
        build_parser(JOBS).parse_args([name, "--data-dir", "corpus"]).data_dir
        == "corpus"
    )


def test_job_writes_result_to_output_path(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, "a\nb"), (2, "b\na"), (3, "a")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "result")
    arguments = [
        "document_fingerprints",
        "--data-dir",
        str(tmp_path),
        "--output",
        output_path,
    ]
    monkeypatch.setattr("sys.argv", ["routeledger.llm", *arguments])
    with pytest.raises(SystemExit, match="^0$"):
        runpy.run_module("routeledger.llm", run_name="__main__")
    fingerprints = dict(collect_sorted_rows(spark.read.parquet(output_path)))
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
