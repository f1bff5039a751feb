"""Scalability tests for skew handling, scan pruning and shuffle reduction."""

import re
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from leadgrid.history.timelines import (
    split_skewed_timelines,
    find_skewed_places,
    place_history,
)
from leadgrid.operators.skew import salted_join, top_per_group, with_running_total
from leadgrid.plans.locations import Locations
from leadgrid.plans.raw_store import RawStore
from leadgrid.queries import history, marts, planning, quality, streams
from leadgrid.session import BROADCAST_ROWS, run_concurrently, temporary_settings
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.streaming.leads import StatusChanges
from leadgrid.streaming.replay import watch_folder
from tests.builders import (
    RUN_AT,
    document,
    make_df,
    make_landed_file,
    make_raw_rows,
    make_sighting,
    collect_sorted,
)
from tests.comparison import assert_same_rows, run_reference_sql
from tests.executions import count_rows_read


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE (including partition coalescing) to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, small_slices, plain_shuffles, hot_key
):
    skewed_df = spark.range(6_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(0, 6_000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", spread_by=["id"])
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("value")
    )
    assert max(partition.rows for partition in partition_stats_df.collect()) < 6_000 / 5


def test_top_per_group_limits_before_shuffle_and_preserves_group_size(spark, plan_of):
    top_df = top_per_group(
        spark.range(9).selectExpr("id", "nullif(id % 2, 0) AS key"),
        ["key"],
        [F.desc("id")],
        1,
    )
    assert steps(plan_of(top_df), "WindowGroupLimit") == 2
    assert collect_sorted(top_df, "key", "id", "group_size") == [
        (None, 8, 5),
        (1, 7, 4),
    ]


def test_running_total_accumulates_across_blocks(spark):
    totals_df = with_running_total(
        spark.range(30), "total", "id", order="id", block=F.expr("id div 7")
    )
    assert collect_sorted(totals_df, "id", "total") == [
        (n, n * (n + 1) // 2) for n in range(30)
    ]


@pytest.mark.parametrize("job", [marts.call_list_export, planning.coverage_gap_regions])
def test_result_can_be_recomputed_after_executor_loss(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.toArrow(), expected)


def test_independent_steps_run_concurrently_and_inherit_scheduler_pool(spark):
    start_barrier = Barrier(2, timeout=60)
    sc = spark.sparkContext

    def get_scheduler_pool():
        start_barrier.wait()
        return sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(
            spark,
            get_scheduler_pool,
            lambda: spark.range(3).count(),
            get_scheduler_pool,
        ) == ["nightly", 3, "nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_step_failure_is_raised_after_concurrent_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_planning_prunes_archive_body_column(spark, sample_dir, plan_of):
    for job in (
        planning.unprocessed_cells,
        planning.missing_cell_types,
        planning.territory_progress,
    ):
        assert "body" not in plan_of(job(spark, sample_dir))


def test_leads_as_of_pushes_down_filter_and_limits_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(history.leads_as_of(spark, sample_dir))
    assert (
        re.search(r"PushedFilters: .*LessThan\(fetched_at", plan)
        and "google_maps_url" not in plan
    )
    assert (steps(plan, "Exchange"), steps(plan, "WindowGroupLimit")) == (1, 2)


@pytest.mark.parametrize(
    "job", [quality.staging_checks, quality.leads_checks, marts.dashboard_cube]
)
def test_documents_are_read_and_parsed_once(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert (steps(plan, "Scan parquet"), plan.count("from_json(")) == (1, 1)


@pytest.mark.parametrize(
    "job",
    [planning.api_call_health, quality.source_freshness, history.daily_coverage_trend],
)
def test_results_are_independent_of_session_time_zone(spark, awkward_dir, job):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_same_rows(
            job(spark, awkward_dir).toArrow(),
            run_reference_sql(job.__name__, awkward_dir),
        )


def test_skewed_timeline_is_split_when_timestamps_are_identical(spark, small_slices):
    sightings_df = make_df(
        spark,
        "sightings",
        [make_sighting(i, "hot", name=str(i // 70)) for i in range(200)],
    )
    assert max(
        collect_sorted(
            split_skewed_timelines(sightings_df, find_skewed_places(sightings_df))
            .groupBy("piece")
            .count(),
            "count",
        )
    ) < (40,)
    versions = collect_sorted(
        place_history(sightings_df),
        "version_no",
        "name",
        "sighting_count",
        F.isnull("valid_to"),
    )
    assert versions == [(1, "0", 70, False), (2, "1", 70, False), (3, "2", 60, True)]


def test_merge_shuffles_batch_documents_once(spark, tmp_path, plain_shuffles, plan_of):
    store = RawStore(
        spark,
        Locations.under(str(tmp_path)),
        make_df(spark, "raw_places", make_raw_rows(*[document("a")] * 2)),
    )
    store.load(
        make_df(
            spark,
            "landed_files",
            [make_landed_file("0_0", "hostel", [*map(document, ("a", "b", None))])],
        ),
        RUN_AT,
    )
    merged_df = store.read()
    assert len(re.findall(r"\) Exchange\nInput .*raw_data", plan_of(merged_df))) == 1
    expected = [
        (None, None, "inserted"),
        ("a", 1, "updated"),
        ("a", 2, "updated"),
        ("b", None, "inserted"),
    ]
    assert collect_sorted(merged_df, "place_id", "load_seq", "action") == expected


def shuffled_bytes(spark):
    jvm_context = spark._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def store_load(spark, folder, places):
    existing_df = make_df(
        spark, "raw_places", make_raw_rows(*(document(f"p{i}") for i in range(places)))
    )
    store = RawStore(spark, Locations.under(folder), existing_df)
    store.start()
    files_df = make_df(
        spark,
        "landed_files",
        [make_landed_file("0_0", "hostel", [document("p1"), document("new")])],
    )
    return lambda: (
        store.load(files_df, RUN_AT),
        store.read().write.format("noop").mode("append").save(),
    )


def late_status(spark, folder, places):
    job = StatusChanges(watch_folder(spark, folder, SCHEMAS["sightings"]), folder)

    def apply_batch(rows, batch_id):
        job.apply(
            make_df(spark, "sightings", rows)
            .select(*job.reads)
            .toDF(*job.changes.columns),
            batch_id,
        )

    apply_batch([make_sighting(i, f"p{i}", day=9) for i in range(places)], 0)
    return lambda: apply_batch(
        [make_sighting(-1, "p1", business_status="CLOSED_TEMPORARILY")], 1
    )


@pytest.mark.parametrize("prepare", [store_load, late_status])
def test_batch_shuffle_and_write_volume_does_not_scale_with_history_size(
    spark, tmp_path, prepare
):
    def get_total_bytes_written():
        return shuffled_bytes(spark) + sum(
            file.stat().st_size for file in tmp_path.rglob("*.parquet")
        )

    bytes_per_batch = []
    for num_places in (500, 8_000):
        (folder := tmp_path / str(num_places)).mkdir()
        run_batch = prepare(spark, str(folder), num_places)
        bytes_before = get_total_bytes_written()
        run_batch()
        bytes_per_batch.append(get_total_bytes_written() - bytes_before)
    assert bytes_per_batch[1] < 1.5 * bytes_per_batch[0]


def test_status_batch_is_not_reread_from_storage(spark, tmp_path):
    job = StatusChanges(
        watch_folder(spark, str(tmp_path), SCHEMAS["sightings"]), str(tmp_path)
    )

    def count_rows_read_for_batch(batch_id, status):
        rows = [
            make_sighting(
                1_000 * batch_id + n, f"p{n % 2}", batch_id, business_status=status
            )
            for n in range(1_000)
        ]
        batch_df = (
            make_df(spark, "sightings", rows)
            .select(*job.reads)
            .toDF(*job.changes.columns)
        )
        return count_rows_read(spark, lambda: job.apply(batch_df, batch_id))

    rows_read = [count_rows_read_for_batch(0, "A"), count_rows_read_for_batch(1, "B")]
    assert collect_sorted(job.result(), "sighting_id", "old_status", "new_status") == [
        (1_000, "A", "B"),
        (1_001, "A", "B"),
    ]
    assert rows_read[0] == 0 and rows_read[1] < 1_100


def test_status_changes_match_reference_without_broadcast(
    spark, awkward_dir, small_slices
):
    with temporary_settings(
        spark, {BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        status_changes = streams.stream_status_changes(spark, awkward_dir).toArrow()
    assert_same_rows(
        status_changes, run_reference_sql("stream_status_changes", awkward_dir)
    )
