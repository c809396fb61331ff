"""Results remain readable after losing the executors that computed their upstream stages."""

from types import SimpleNamespace

import pytest

from spokeflow.catalog import get_jobs
from spokeflow.sources.scratch import scratch_folder
from tests.support import assert_same_rows, run_reference_query, simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["coded_od_cube", "demand_windows", "nearest_stations"]
)
def test_result_is_readable_after_executor_loss(spark, awkward_dir, name):
    result_df = get_jobs()[name](spark, awkward_dir)
    result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_reference_query(awkward_dir, name))


def test_cluster_does_not_fall_back_to_local_scratch_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
