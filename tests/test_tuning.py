import threading
import time

import pyarrow.parquet as pq
import pytest
from accrue.runtime import map_concurrently
from tests.support import table


def test_map_concurrently_respects_concurrency_limit(spark):
    semaphore = threading.Semaphore(3)

    def run_task(item):
        assert semaphore.acquire(blocking=False)
        time.sleep(0.02)
        semaphore.release()
        return -item

    assert map_concurrently(spark, run_task, dict(enumerate(range(12))), 3) == {
        n: -n for n in range(12)
    }
