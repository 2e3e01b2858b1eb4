import inspect

import pytest

from accrue.catalog import discover_jobs
from accrue.cli import main
from tests.support import metric, table


def test_lists_every_job_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(inspect.getdoc(job) for job in discover_jobs().values())


def test_rejects_trigger_interval_for_batch_jobs():
    args = ["--run-date", "2024-11-15", "--input", "in", "--output", "out"]
    with pytest.raises(SystemExit, match="not a stream"):
        main(["job", "tvv_forecast", "--every", "1 minute", *args])
