from pathlib import Path
from urllib.parse import urlparse

import pytest

from accrue.llm.scratch import Scratch


def is_on_disk(rows):
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_cleans_up_only_its_own_temp_tables_even_on_failure(spark):
    with Scratch(spark) as outer:
        outer_df = outer.store(spark.range(1))
        with pytest.raises(ZeroDivisionError), Scratch(spark) as inner:
            temp_df = inner.store(spark.range(2))
            retained_df = inner.keep(spark.range(3))
            raise ZeroDivisionError
        assert list(map(is_on_disk, [outer_df, temp_df, retained_df])) == [
            True,
            False,
            True,
        ]
    assert not is_on_disk(outer_df) and retained_df.count() == 3
