"""An end-to-end run of the release job with a simulated write failure."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error

from legwork.jobs.release import ReleaseInputs, ReportPublisher, compute_carrier_totals
from legwork.plans.dataset import Dataset
from legwork.scaling.scratch import materialize, create_scratch_dir
from legwork.sources.schemas import DISTANCE_REVISIONS, SEGMENT_CHANGES, SEGMENT_FEED

SIMULATED_FAILURE_MESSAGE = "rehearsed failure of a writing task"


def feed_to_report_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published carrier totals after the initial report, a release that fails mid-write, and its retry."""
    data = Dataset(spark, data_dir)
    publisher = ReportPublisher(spark, create_scratch_dir(spark))
    inputs = ReleaseInputs(
        data.report_inputs(),
        *map(data.path, (SEGMENT_FEED, SEGMENT_CHANGES, DISTANCE_REVISIONS))
    )

    def snapshot_published_totals(run_no: int) -> DataFrame:
        return materialize(
            compute_carrier_totals(publisher.report()).select(
                lit(run_no).alias("run_no"), "*"
            )
        )

    def inject_task_failure(report_df: DataFrame) -> DataFrame:
        failing_df = spark.range(1, numPartitions=1).select(
            raise_error(SIMULATED_FAILURE_MESSAGE).cast("string").alias("id")
        )
        return report_df.unionByName(failing_df, allowMissingColumns=True)

    publisher.publish_as_delivered(inputs.report)
    snapshots = [snapshot_published_totals(1)]
    try:
        publisher.release(inputs, check=inject_task_failure)
    except Exception as error:
        if SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
    snapshots.append(snapshot_published_totals(2))
    publisher.release(inputs)
    return reduce(DataFrame.union, [*snapshots, snapshot_published_totals(3)])
