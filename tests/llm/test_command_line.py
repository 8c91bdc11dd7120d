"""Tests for running corpus jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from scorefold.llm.__main__ import main
from scorefold.operators.relational import create_small_df
from tests.support.rows import assert_same_rows


def test_job_writes_output(spark, tmp_path):
    rows = [(1, "a/LICENSE", "MIT License"), (2, "a/b.c", "int b;")]
    create_small_df(spark, rows, "doc_id long, path string, text string").write.parquet(
        f"{tmp_path}/files.parquet"
    )
    main(["licenses", "--input", str(tmp_path), "--output", f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result").select(
        "doc_id", "license", "origin"
    )
    assert_same_rows(output_df, [(1, "MIT", "own"), (2, "MIT", "inherited")])


def test_existing_output_directory_is_not_overwritten(spark, corpus_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["quality-rules", "--input", corpus_dir, "--output", str(tmp_path)])
