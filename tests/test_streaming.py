"""Streaming tests covering batch boundaries, batch retries, out-of-order data and restarts."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.jobs import JOBS
from shelfcast.plans.run import Run
from shelfcast.sources import schemas
from shelfcast.sources.folders import Folder
from shelfcast.sources.warehouse import Warehouse
from shelfcast.statements import load_statements
from shelfcast.streaming import forecasts, staging, totals
from shelfcast.streaming.closing import WeeklyCloseProcessor
from shelfcast.streaming.landing import catch_up, stream_lines
from shelfcast.streaming.name_watch import StoreNameTracker
from shelfcast.streaming.state import Snapshot
from tests import awkward as made_up
from tests.support import (
    ReadCounter,
    assert_same_rows,
    collect_sorted,
    day,
    frame,
    run_sql,
    sales,
)
from tests.test_plans import get_query_plan


@pytest.fixture
def home(spark, tmp_path):
    return Warehouse(Folder(spark, tmp_path))


@pytest.fixture
def deliver(spark, home, monkeypatch):
    """Return a function that lands invoice lines for one series and runs a streaming query on them.

    Each batch fails once after its writes but before its commit, so the restarted query replays it.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = set()
    delivery_ids = count()

    def foreach_batch_failing_once(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise InterruptedError

        return original_foreach_batch(writer, process_then_fail)

    def deliver(build_writer, columns: str, *rows: tuple) -> None:
        columns = f"store_number category_name {columns}"
        lines_df = frame(
            spark, schemas.INVOICE_LINES, columns, *(("1", "tea", *row) for row in rows)
        )
        lines_df.write.parquet((home.root / f"landing/{next(delivery_ids)}").path)
        writer = build_writer(stream_lines(home.root / "landing"))
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            catch_up(writer, home.root / "checkpoint")
        catch_up(writer, home.root / "checkpoint")

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_failing_once)
    return deliver


def test_late_lines_are_aggregated_by_event_week(spark, awkward, home, deliver):
    table = home.dated("weeks", "week_start")
    build_writer = partial(
        totals.keep_weekly_totals, run=Run(spark, awkward), table=table
    )
    deliver(build_writer, "date sale_dollars", ("2024-07-07", 1), ("2020-01-06", None))
    deliver(build_writer, "date sale_dollars", ("2020-01-12", 10), (None, 100))
    assert collect_sorted(table.read().drop(*schemas.SERIES)) == [
        ("2020-01-06", 10.0, 2, 0, 0),
        ("2024-07-01", 1.0, 1, 1, 1),
    ]


def test_deduplicates_across_batches_but_keeps_distinct_lines_with_same_id(
    home, deliver
):
    table = home.dated("days", "date")
    dedup_state = totals.DeduplicationState(home.root / "seen")
    build_writer = partial(totals.count_lines_once, seen=dedup_state, table=table)
    columns = "line_id date sale_dollars city loaded_at"
    line = (7, "2020-01-06", 5)
    deliver(build_writer, columns, *2 * [(*line, None, "2020-01-07")])
    deliver(
        build_writer, columns, (*line, None, "2024-01-01"), (*line, "", "2024-01-01")
    )
    assert collect_sorted(table.read(), "line_count resent_rows daily_sales") == [
        (2, 2, 10.0)
    ]

    deliver(build_writer, "date", ("2020-01-07",), ("2023-05-01",))
    day_fingerprints_df = dedup_state.fingerprints([day("2020-01-06")], before=9)
    assert day_fingerprints_df.count() == 2
    assert all("month=202001" in file for file in day_fingerprints_df.inputFiles())


def test_only_duplicate_candidates_are_compared_in_full(spark):
    ids = [*range(1000), 3, 3, 500]
    lines_df = frame(spark, schemas.INVOICE_LINES, "line_id", *zip(ids)).drop(
        "loaded_at"
    )
    candidates_df, unique_df = totals._split_duplicate_candidates(
        lines_df, totals._build_bloom_filter(lines_df.select(totals._fingerprint()))
    )
    assert collect_sorted(candidates_df, "line_id") == [
        (3,),
        (3,),
        (3,),
        (500,),
        (500,),
    ]
    assert unique_df.count() == 998


def test_fingerprint_collisions_do_not_drop_distinct_lines(home, deliver, monkeypatch):
    monkeypatch.setattr(
        totals, "_fingerprint", lambda: F.xxhash64("date").alias("fingerprint")
    )
    table = home.dated("days", "date")
    dedup_state = totals.DeduplicationState(home.root / "seen")
    build_writer = partial(totals.count_lines_once, seen=dedup_state, table=table)
    deliver(
        build_writer,
        "line_id date sale_dollars",
        (1, "2020-01-06", 1),
        (2, "2020-01-06", 10),
    )
    deliver(
        build_writer,
        "line_id date sale_dollars",
        (2, "2020-01-06", 10),
        (3, "2020-01-06", 100),
    )
    assert collect_sorted(table.read(), "line_count resent_rows daily_sales") == [
        (3, 1, 111.0)
    ]


@pytest.fixture
def counting(home, monkeypatch):
    """Return a daily totals table and the batch handler that updates it."""
    monkeypatch.setattr(totals, "for_each_batch", lambda df, table, handler: handler)
    table = home.updated("days", "date")
    dedup_state = totals.DeduplicationState(home.root / "seen")
    return table, totals.count_lines_once(sales(home.root.spark), dedup_state, table)


def test_first_batch_is_not_scanned_for_lookup_dates(spark, counting):
    (table, process_batch), read_counter = counting, ReadCounter(spark)
    process_batch(
        read_counter.watch(
            sales(spark, ("2020-01-06", "1", "tea", 5)).drop("loaded_at")
        ),
        0,
    )
    assert read_counter.rows <= 4
    assert collect_sorted(table.read(), "line_count resent_rows daily_sales") == [
        (1, 0, 5.0)
    ]


def test_batch_is_merged_into_stored_totals_in_one_pass(spark, counting, monkeypatch):
    table, process_batch = counting
    batch_df = sales(spark, ("2020-01-06", "1", "tea", 5)).drop("loaded_at")
    process_batch(batch_df, 0)
    plans, original_write = [], table._write

    def capture_plan_and_write(df, folder):
        plans.append(get_query_plan(df))
        original_write(df, folder)

    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    process_batch(batch_df, 1)
    (plan,) = plans
    assert "Join" not in plan and "xxhash64" not in plan
    # One scan each for the stored totals and the compared lines; this batch is not file-backed.
    assert plan.count("FileScan") == 2
    assert collect_sorted(table.read(), "line_count resent_rows daily_sales") == [
        (1, 1, 5.0)
    ]


def test_deduplication_is_exact_with_null_or_max_amounts_and_null_keys(home, deliver):
    table = home.updated("days", "date")
    dedup_state = totals.DeduplicationState(home.root / "seen")
    build_writer = partial(totals.count_lines_once, seen=dedup_state, table=table)
    max_amount = Decimal("9999999999999999.99")
    lines = [
        ("2020-01-06", None),
        ("2020-02-06", max_amount),
        ("2020-02-07", -3),
        (None, 1),
    ]
    deliver(build_writer, "date sale_dollars", *2 * lines[3:])
    deliver(build_writer, "date sale_dollars", *3 * lines)
    deliver(build_writer, "date sale_dollars", *lines[:2])
    assert dict(table.read().dtypes) == totals.DAILY_TOTAL_SCHEMA
    assert sorted(map(tuple, table.read().drop(*schemas.SERIES).collect())) == [
        (day("2020-01-06"), 1, 3, 0),
        (day("2020-02-06"), 1, 3, max_amount),
        (day("2020-02-07"), 1, 2, -3),
    ]


def test_closed_week_is_written_once_and_immutable(home, deliver):
    processor = WeeklyCloseProcessor(home.root)
    columns = "date loaded_at sale_dollars"
    deliver(processor.writer, columns, ("2024-01-01", "2024-01-14 23:59:59", 1))
    assert collect_sorted(processor.closed.read()) == []
    lines_at_cutoff = [
        ("2024-01-07", "2024-01-15", 10),
        ("2024-01-08", "2024-01-15", 5),
    ]
    deliver(processor.writer, columns, *lines_at_cutoff)
    assert collect_sorted(processor.closed.read(), "week_start closed_sales") == [
        ("2024-01-01", 1.0)
    ]
    deliver(processor.writer, columns, ("2024-01-02", "2024-01-03", 100))
    processor.close_all()
    assert processor.closed.read().count() == 2
    assert collect_sorted(processor.report().drop(*schemas.SERIES)) == [
        ("2024-01-01", 1, 1.0, 2, 110.0),
        ("2024-01-08", 1, 5.0, 0, 0.0),
    ]
    with pytest.raises(RuntimeError, match="declared ended"):
        processor.closed.append(3, processor.open.read())


def test_store_names_with_same_timestamp_are_ordered_across_batches(
    spark, home, deliver
):
    exclusions_df = frame(
        spark, schemas.NAME_EXCLUSIONS, "store_number store_name", *2 * [("1", "B")]
    )
    tracker = StoreNameTracker(home.root, exclusions_df)
    columns = "store_name loaded_at"
    deliver(tracker.writer, columns, ("FIRST", "2024-01-01"), ("C", "2024-01-02"))
    second_batch = [("B", "2024-01-02"), ("FIRST", "2024-01-03"), ("A", "2024-01-04")]
    deliver(tracker.writer, columns, *second_batch)
    assert tracker.alerts().count() == 2
    tracker.release_all()
    assert collect_sorted(
        tracker.alerts(), "name_number store_name previous_name is_excluded"
    ) == [
        (2, "B", "FIRST", True),
        (3, "C", "B", False),
        (4, "A", "C", False),
    ]


def test_names_of_skewed_store_are_numbered_across_partitions(
    spark, home, deliver, request
):
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_key, False)
    request.addfinalizer(lambda: spark.conf.unset(coalesce_key))
    exclusions_df = frame(
        spark, schemas.NAME_EXCLUSIONS, "store_number store_name", ("2", "B")
    )
    tracker = StoreNameTracker(home.root, exclusions_df)
    names = [f"NAME {number:03}" for number in range(400)]
    first_batch = [
        (name, f"2024-01-0{1 + index // 200}") for index, name in enumerate(names[:300])
    ]
    deliver(tracker.writer, "store_name loaded_at", *reversed(first_batch))
    assert tracker.fresh.read().select("part").distinct().count() > 1
    deliver(
        tracker.writer,
        "store_name loaded_at",
        *((name, "2024-01-03") for name in names),
    )
    tracker.release_all()
    expected = list(zip(count(2), names[1:], names))
    assert (
        collect_sorted(tracker.alerts(), "name_number store_name previous_name")
        == expected
    )


def test_breach_alert_is_cleared_and_raised_as_sales_arrive(spark, home, deliver):
    forecast_row = ("1", "tea", "2024-01-01", 100, 10, "2023-12-01")
    log_df = frame(
        spark, schemas.FORECAST_LOG, " ".join(schemas.FORECAST_LOG), forecast_row
    )
    monitor = forecasts.IntervalBreachMonitor(home, log_df, level=0.9)
    assert collect_sorted(monitor.alerts.read(), "actual_sales breach") == [
        (0.0, "below")
    ]
    deliver(
        monitor.writer, "date sale_dollars", ("2024-01-07", 90), ("2024-01-08", 500)
    )
    assert collect_sorted(monitor.alerts.read()) == []
    deliver(
        forecasts.IntervalBreachMonitor(home, log_df, 0.9).writer,
        "date sale_dollars",
        ("2024-01-01", 90),
    )
    assert collect_sorted(monitor.alerts.read(), "actual_sales breach") == [
        (180.0, "above")
    ]


def test_smoothed_level_includes_late_line_dated_before_series_start(home, deliver):
    table = Snapshot(
        home.root / "levels",
        forecasts.SMOOTHED_FORECAST_SCHEMA | forecasts.SMOOTHING_STATE_SCHEMA,
    )
    build_writer = partial(forecasts.keep_smoothed, table=table)
    deliver(build_writer, "date sale_dollars", ("2024-01-15", 50), ("2024-01-28", 10))
    assert_allclose(
        collect_sorted(table.read(), "weeks_seen forecast_value"),
        [(2, 0.8 * 50 + 0.2 * 10)],
    )
    deliver(build_writer, "date sale_dollars", ("2024-01-02", 100), ("2024-01-16", 50))
    expected_level = 0.8 * (0.8 * (0.8 * 100) + 0.2 * 100) + 0.2 * 10
    assert_allclose(
        collect_sorted(table.read(), "weeks_seen forecast_value"), [(4, expected_level)]
    )
    assert collect_sorted(table.read(), "forecast_date") == [("2024-01-29",)]


def test_interrupted_replay_resumes_after_last_delivery(
    spark, awkward, tmp_path, monkeypatch
):
    def catch_up_then_fail(writer, checkpoint):
        catch_up(writer, checkpoint)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("shelfcast.streaming.landing.catch_up", catch_up_then_fail)
        staging.stream_stage_sales(spark, awkward, tmp_path)
    resumed = staging.stream_stage_sales(spark, awkward, tmp_path).toArrow()
    assert_same_rows(resumed, run_sql(awkward, load_statements()["stream_stage_sales"]))


STREAMING_JOBS = [name for name in JOBS if name.startswith(("stream_", "ingest_"))]


@pytest.fixture(scope="module")
def second_runs(spark, awkward, tmp_path_factory):
    """Run each streaming job on the earliest rows, then the full source; return futures by job."""
    base_dir = tmp_path_factory.mktemp("second_runs")
    tables = made_up.make_tables()
    lines = sorted(tables["invoice_lines"], key=lambda line: str(line["loaded_at"]))
    initial_tables = {
        "invoice_lines": lines[: len(lines) // 2],
        "export_rows": tables["export_rows"][:40],
    }
    initial_tables["forecast_log"] = tables["forecast_log"][:5]
    initial_source = made_up.write_source(base_dir / "earlier", **initial_tables)

    def run_twice(name: str):
        JOBS[name](spark, initial_source, base_dir / name)
        return JOBS[name](spark, awkward, base_dir / name).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_twice, name) for name in STREAMING_JOBS}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rerun_ingests_new_source_rows(awkward, second_runs, name):
    assert_same_rows(
        second_runs[name].result(), run_sql(awkward, load_statements()[name])
    )


def test_rerun_ingests_duplicates_and_lines_with_old_load_timestamps(spark, tmp_path):
    lines = [
        made_up.make_line(day(sale_date), "1", "tea", 5)
        for sale_date in ("2024-03-04", "2020-03-02")
    ]
    for source_lines in (lines[:1], lines + lines[:1], lines + lines[:1]):
        source = made_up.write_source(tmp_path / "source", invoice_lines=source_lines)
        assert staging.stream_stage_sales(
            spark, source, tmp_path / "target"
        ).count() == len(source_lines)


def test_query_with_different_checkpoint_is_rejected(spark, awkward, home):
    sales(spark, ("2024-01-01", "1", "tea", 5)).write.parquet(
        (home.root / "landing/0").path
    )
    lines_df = stream_lines(home.root / "landing")
    table = home.updated("weeks", "week_start")
    writer = totals.keep_weekly_totals(lines_df, Run(spark, awkward), table)
    catch_up(writer, home.root / "first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        catch_up(writer, home.root / "second")
    assert collect_sorted(table.read(), "line_count") == [(1,)]


def test_plain_export_files_are_loaded_exactly_once(home, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    load = partial(staging.load_exports, home.root / "inbox", home.root, "\r\n")
    # The last line of this synthetic export is intentionally truncated.
    (inbox / "a 1.csv").write_bytes(
        b"date,...\r\n2026-01-05,1,,,,tea,2,3.5,1\r\n2026-01-0"
    )
    assert load().count() == 2
    (inbox / "b.csv").write_bytes(b"2026-01-06,1,,,,tea,2,7,1\r\n")
    assert collect_sorted(load(), "file_name is_good sale_dollars raw_text") == [
        ("a 1.csv", False, None, "2026-01-0"),
        ("a 1.csv", True, 3.5, None),
        ("b.csv", True, 7.0, None),
    ]
