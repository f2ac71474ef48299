"""Test that jobs return the same results when simulated executor loss removes their shuffle output."""

import pytest

from macroledger.jobs import all_jobs
from macroledger.session import MAX_TASK_ROWS
from tests.support import (
    assert_matches_reference_sql,
    configured,
    losing_shuffle_output,
)


@pytest.fixture
def unreliable_spark(spark):
    settings = {MAX_TASK_ROWS: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    with losing_shuffle_output(spark), configured(spark, settings):
        yield spark


@pytest.mark.parametrize("name", ["load_all", "stream_incremental_refresh"])
def test_shuffle_output_loss_does_not_affect_results(
    unreliable_spark, awkward_dir, name
):
    assert_matches_reference_sql(
        all_jobs()[name](unreliable_spark, awkward_dir), name, awkward_dir
    )
