"""Test that operators that shuffle packed records return the same results when shuffle output is lost mid-job."""

import pytest

from macroledger.llm import jobs
from tests.support import losing_shuffle_output


@pytest.mark.parametrize(
    "job", [jobs.repeated_substrings, jobs.near_duplicates, jobs.similar_lines]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected = sorted(job(spark, small_dir).collect())
    with losing_shuffle_output(spark):
        assert sorted(job(spark, small_dir).collect()) == expected
