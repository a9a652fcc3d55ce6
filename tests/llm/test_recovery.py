"""Test that hash-seeded resampling and vote merging are deterministic under stage retries."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymart.llm.queries import document_licenses, mixed_sources
from tests.support import rows_of, settings
from tests.test_recovery import lose_shuffle_output


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [mixed_sources, document_licenses])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    expected = rows_of(job(spark, sample_dir))
    finished = threading.Event()
    with settings(
        spark, {"spark.sql.shuffle.partitions": "64"}
    ), ThreadPoolExecutor() as pool:
        fault_injection = pool.submit(lose_shuffle_output, spark, finished)
        try:
            assert rows_of(job(spark, sample_dir)) == expected
        finally:
            finished.set()
    if not fault_injection.result():
        pytest.skip("no stage ran long enough to be interrupted")
