"""Test that query plans stay efficient on typical data and balanced when one key holds a third of the rows."""

import random
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    nullif,
)

from legwork.operators import journeys, markets, trips, true_od
from legwork.paths import ManagedDirectory
from legwork.plans import get_query_catalog
from legwork.plans.dataset import Dataset
from legwork.scaling.groups import Groups, first_value, last_value
from legwork.scaling.joins import (
    collect_if_small,
    fits_broadcast,
    with_keys,
    null_safe_anti_join,
)
from legwork.scaling.limits import BROADCAST_BYTES, BROADCAST_ROWS, GROUP_ROWS
from legwork.scaling.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    materialize,
    materialize_result,
    scratch_scope,
    get_checkpoint_dir,
)
from legwork.sources.schemas import DELIVERIES, DISTANCE_MASTER, LEGS, ROUTE
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_masters,
    rows_per_task,
    make_session,
    shuffled_rows,
    table,
)

SKEWED_ROWS = 120_000

# Disable AQE partition coalescing so that partition sizes reflect how the plan distributes rows.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def skewed_legs(spark):
    """Generate synthetic legs where every third row has the same placeholder booking and route."""
    return spark.range(SKEWED_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'placeholder', string(id div 6)) AS pnrhash",
        "int(id) AS seg_seq_nbr",
        "if(id % 3 = 0, 'HUB', string(id % 500)) AS orig_ap_cd",
        "'END' AS destn_ap_cd",
        "'EY' AS opt_aln_cd",
        "'2024-01-05' AS fl_dt",
    )


def first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def hub_masters(spark):
    return make_masters(
        spark, [(str(code), "END", 1.0) for code in ["HUB", *range(500)]]
    )


class TestGroups:
    @pytest.mark.parametrize(
        "limit", [-1, 20, 0], ids=["none-split", "largest-split", "all-split"]
    )
    def test_matches_native_window_functions(self, spark, limit):
        rng = random.Random(0)
        keys = (
            ["big"] * 150 + [None] * 40 + [f"k{rng.randrange(30)}" for _ in range(80)]
        )
        df = table(
            make_session(spark, {GROUP_ROWS.key: limit, **NO_COALESCE_SETTINGS}),
            "key string, step int, id int, value int",
            [
                (key, rng.choice([None, *range(25)]), i, rng.choice([None, 1, 2, 7]))
                for i, key in enumerate(keys)
            ],
        )
        groups = Groups.of(df, ["key"], ["step", "id"])
        assert (groups.oversized is None) == (limit < 0)
        value_str = col("value").cast("string")
        actual = (
            groups.with_running_sum("running", "value")
            .with_totals(
                first=first_value("value"),
                last=last_value("value"),
                total=F.sum("value"),
            )
            .with_previous("previous", "value")
            .with_next("next", "value")
            .with_joined_text("text", value_str, "+")
        )

        ordered_window = Window.partitionBy("key").orderBy("step", "id")
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        expected_columns = {
            "running": F.sum("value").over(Window.partitionBy("key").orderBy("step")),
            "first": first("value").over(unbounded_window),
            "last": last("value").over(unbounded_window),
            "total": F.sum("value").over(unbounded_window),
            "previous": lag("value").over(ordered_window),
            "next": lead("value").over(ordered_window),
            "text": nullif(
                array_join(collect_list(value_str).over(unbounded_window), "+"), lit("")
            ),
        }
        assert_same_rows(actual.rows, df.withColumns(expected_columns))

    def test_isolates_any_number_of_oversized_groups(self, spark):
        df = (
            make_session(spark, {GROUP_ROWS.key: 1})
            .range(3000)
            .selectExpr("id % 1600 AS key", "id")
        )
        groups = Groups.of(df, ["key"], ["id"]).with_totals(first=first_value("id"))
        assert (groups.ordinary.count(), groups.oversized.count()) == (200, 2800)
        assert_same_rows(groups.rows, df.withColumn("first", col("key")))

    def test_distributes_skewed_booking_across_tasks(self, spark):
        session = make_session(spark, NO_COALESCE_SETTINGS)
        decisions_df = true_od.explain_od_decisions(
            skewed_legs(session), hub_masters(session)
        )
        task_row_counts = rows_per_task(decisions_df)
        assert sum(task_row_counts) == SKEWED_ROWS
        assert max(task_row_counts) < SKEWED_ROWS / 8

        no_split_session = make_session(spark, {GROUP_ROWS.key: -1})
        assert_same_rows(
            decisions_df,
            true_od.explain_od_decisions(
                skewed_legs(no_split_session), hub_masters(no_split_session)
            ),
        )


class TestJoins:
    def test_broadcasts_only_tables_of_known_small_size(self, spark, small_dir):
        master_df = Dataset(spark, small_dir).read(DISTANCE_MASTER)
        assert fits_broadcast(master_df)
        assert not fits_broadcast(
            spark.createDataFrame(master_df.rdd, master_df.schema)
        )
        low_limit_session = make_session(spark, {BROADCAST_BYTES.key: 1000})
        assert not fits_broadcast(
            Dataset(low_limit_session, small_dir)
            .read(DISTANCE_MASTER)
            .where("distance_in_km = 1")
        )

    def test_collects_only_tables_within_row_limit(self, spark):
        session = make_session(spark, {BROADCAST_ROWS.key: 5})
        assert len(collect_if_small(session.range(5))) == 5
        assert collect_if_small(session.range(6)) is None

    def test_broadcast_and_shuffle_joins_match_same_keys(self, either_plan):
        df = either_plan.range(10_000).selectExpr("nullif(id, 0) AS key")
        keys_df = either_plan.range(0, 10_000, 100).selectExpr("nullif(id, 0) AS key")
        has_match = expr("coalesce(key, 0) % 100 = 0")
        for result_df, predicate in [
            (with_keys(df, keys_df), has_match),
            (null_safe_anti_join(df, keys_df, ["key"]), ~has_match),
        ]:
            assert_same_rows(result_df, df.where(predicate))
            assert (shuffled_rows(result_df) < 1000) == fits_broadcast(keys_df)

    def test_splits_skewed_route_when_master_is_too_large_to_broadcast(self, spark):
        settings = {
            BROADCAST_BYTES.key: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        }
        session = make_session(spark, settings | NO_COALESCE_SETTINGS)
        joined_df = (
            hub_masters(session)
            .distances()
            .published.with_km(skewed_legs(session), ROUTE, "km")
        )
        assert max(rows_per_task(joined_df)) < SKEWED_ROWS / 4


class TestPlans:
    @pytest.mark.parametrize(
        "build",
        [
            lambda dataset: true_od.true_od_report(
                dataset.read(LEGS), dataset.masters()
            ),
            lambda dataset: true_od.true_od_report(
                dataset.read(LEGS), dataset.masters(), true_od.JOURNEY_TOTAL_OPTIONS
            ),
            lambda dataset: true_od.build_collapsed_report(
                dataset.read(LEGS), dataset.masters()
            ),
            lambda dataset: true_od.resolve_true_od_journeys(
                trips.get_current_legs(dataset.read(DELIVERIES)), dataset.masters()
            ),
            lambda dataset: journeys.get_leg_coordinates(
                dataset.read(LEGS), dataset.airports()
            ),
            lambda dataset: trips.summarize_journeys(
                dataset.read(DELIVERIES), dataset.distances()
            ),
        ],
        ids=[
            "report",
            "journey-total",
            "collapsed",
            "current-legs",
            "coordinates",
            "summary",
        ],
    )
    def test_legs_are_scanned_shuffled_and_sorted_once_without_python_udfs(
        self, spark, small_dir, build
    ):
        plan = executed_plan(build(Dataset(spark, small_dir)))
        assert len(re.findall(r"FileScan parquet \[pnrhash", plan)) == 1
        assert len(re.findall(r"Exchange \w+\((pnrhash|id)", plan)) == 1
        assert len(re.findall(r"Sort \[pnrhash", plan)) == 1
        assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python|remarks", plan)

    @pytest.mark.parametrize(
        "query",
        ["journey_itineraries", "market_top_routings", "approx_frequent_itineraries"],
    )
    def test_avoids_collect_list_over_window(self, spark, small_dir, query):
        plans = []

        def capture_plan_and_materialize(df):
            plans.append(executed_plan(df))
            return materialize(df)

        with mock.patch.object(markets, "materialize", capture_plan_and_materialize):
            plans.append(executed_plan(get_query_catalog()[query](spark, small_dir)))
        assert "collect_list" in plans[0]
        assert not any(re.search(r"Window \[.*collect_list", plan) for plan in plans)


class TestScratch:
    @staticmethod
    def cluster_session(checkpoint_dir):
        session = mock.Mock()
        session.conf.get = {CHECKPOINT_SETTING: checkpoint_dir}.get
        session.sparkContext.master = "yarn"
        session.sparkContext.getCheckpointDir.return_value = None
        return session

    def test_reads_checkpoint_dir_from_session_config(self):
        assert (
            get_checkpoint_dir(self.cluster_session("hdfs:///shared"))
            == "hdfs:///shared"
        )

    def test_cluster_never_falls_back_to_local_dir(self):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_checkpoint_dir(self.cluster_session(None))

    def test_scope_cleans_up_only_its_own_tables(self, spark):
        outer_file = first_input_file(materialize(spark.range(3)))
        with scratch_scope(spark):
            inner_file = first_input_file(materialize(spark.range(3)))
            assert inner_file.exists()
        assert outer_file.exists() and not inner_file.exists()
        assert outer_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )

    def test_retains_only_latest_checkpoint_and_result(self, spark):
        files = []

        def run_two_iterations():
            checkpointer = IterationCheckpointer()
            df = spark.range(1)
            for _ in range(2):
                df = checkpointer.store(df.selectExpr("id + 1 AS id"))
                files.append(first_input_file(df))
            assert [file.exists() for file in files] == [False, True]
            return df

        assert materialize_result(spark, run_two_iterations).collect() == [(2,)]
        assert not files[1].exists()

    def test_managed_directory_rejects_existing_path(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            ManagedDirectory(spark, str(tmp_path))
