"""Tests that each sequential step's intermediate scratch tables are deleted before the next step starts."""

from starweave.sources.folders import CommittableFolder
from starweave.workspace import materialize_sequentially, materialize, get_shared_dir


def test_materialize_sequentially_retains_only_step_results(spark):
    scratch_dir = CommittableFolder(spark, f"{get_shared_dir(spark)}/scratch")
    table_counts = []

    def run_step():
        table_counts.append(len(scratch_dir.children()))
        return materialize(materialize(spark.range(len(table_counts))))

    assert [
        result.count() for result in materialize_sequentially(spark, run_step, run_step)
    ] == [1, 2]
    assert [table_counts[1], len(scratch_dir.children())] == [
        table_counts[0] + 1,
        table_counts[0] + 2,
    ]
