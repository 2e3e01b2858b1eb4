import pytest
from pyspark.errors import AnalysisException

from accrue.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_writes_output_and_fails_if_it_already_exists(spark, sample_dir, tmp_path):
    args = ["url_verdicts", "--input", sample_dir, "--output", str(tmp_path / "out")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert spark.read.parquet(str(tmp_path / "out")).count() == pages.count()
