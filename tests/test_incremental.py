"""Tests for the output tables and idempotency of the incremental jobs."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import corrections
from shelfcast.operators.panels import period_totals
from shelfcast.plans import incremental
from shelfcast.plans.run import Run
from shelfcast.series import WEEKLY
from shelfcast.sources import schemas
from shelfcast.statements import load_statements
from tests import awkward as made_up
from tests.support import (
    ReadCounter,
    assert_same_rows,
    collect_sorted,
    list_data_files,
    frame,
    run_sql,
    sales,
)


def test_reapplying_corrections_with_new_batch_id_is_idempotent(
    spark, awkward, tmp_path
):
    expected = incremental.apply_line_corrections(spark, awkward, tmp_path).toArrow()
    run = Run(spark, awkward, target=tmp_path)
    table = run.warehouse.updated("sale_lines", "date")
    latest_corrections = corrections.get_latest_corrections(run.inputs.line_corrections)
    incremental.merge_corrections(table, "resent", latest_corrections)
    assert_same_rows(table.read().toArrow(), expected)


def test_restated_totals_match_totals_of_corrected_lines(spark, awkward, tmp_path):
    incremental.restate_weekly_totals(spark, awkward, tmp_path)
    run = Run(spark, awkward, target=tmp_path)
    corrected = corrections.apply_corrections(
        corrections.to_correctable_lines(run.inputs.invoice_lines),
        corrections.get_latest_corrections(run.inputs.line_corrections),
    )
    restated = run.warehouse.updated("weekly_totals", WEEKLY.time).read()
    tables = [restated, period_totals(corrected, WEEKLY)]
    assert_same_rows(
        *(table.filter(F.col(WEEKLY.value) != 0).toArrow() for table in tables)
    )


def test_late_arriving_older_run_does_not_overwrite_newer_forecasts(
    spark, awkward, tmp_path
):
    log = made_up.make_tables()["forecast_log"]
    latest_issued_at = max(row["issued_at"] for row in log)
    latest_rows = [row for row in log if row["issued_at"] == latest_issued_at]
    initial_source = made_up.write_source(tmp_path / "source", forecast_log=latest_rows)
    incremental.upsert_forecast_runs(spark, initial_source, tmp_path / "target")
    current = incremental.upsert_forecast_runs(spark, awkward, tmp_path / "target")
    assert_same_rows(
        current.toArrow(), run_sql(awkward, load_statements()["upsert_forecast_runs"])
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_applies_latest_correction_regardless_of_batch_order(
    spark, awkward, tmp_path, order
):
    columns = "line_id changed_at change_id is_deleted date sale_dollars"
    batches = [
        [
            (1, "2024-01-10", 9, False, "2023-01-05", 100),
            (2, "2024-01-01", 1, False, None, 5),
        ],
        [
            (1, "2024-01-20", 2, False, "2023-06-05", 200),
            (3, "2024-01-01", 3, True, None, None),
        ],
        [
            (1, "2024-01-20", 4, False, "2022-06-05", 300),
            (2, "2024-02-01", 5, True, None, None),
        ],
    ]
    batches[2].append((3, "2024-03-01", 6, False, "2023-01-05", 7))
    lines = [(line_id, "2023-01-05", 1) for line_id in (1, 1, 2, 3, 4, 4)]
    initial_df = frame(
        spark, schemas.INVOICE_LINES, "line_id date sale_dollars", *lines
    )
    table = Run(spark, awkward, target=tmp_path).warehouse.updated("lines", "date")
    table.replace(corrections.to_correctable_lines(initial_df))
    for batch_index in order:
        changes = frame(spark, schemas.LINE_CORRECTIONS, columns, *batches[batch_index])
        incremental.merge_corrections(table, f"batch {batch_index}", changes)
    assert collect_sorted(table.read(), "line_id sale_dollars") == [
        (1, 300),
        (3, 7),
        (4, 1),
        (4, 1),
    ]


def test_replaced_line_lookup_scans_only_partitions_without_upserts(
    spark, awkward, tmp_path, monkeypatch
):
    lines = [(line_id, "2023-01-05") for line_id in range(10, 60)]
    lines += [
        (1, "2023-02-05"),
        (1, "2023-02-05"),
        (1, None),
        (2, None),
        (3, "2023-03-05"),
    ]
    initial_df = frame(spark, schemas.INVOICE_LINES, "line_id date", *lines)
    table = Run(spark, awkward, target=tmp_path).warehouse.updated("lines", "date")
    table.replace(corrections.to_correctable_lines(initial_df))
    march_files = list_data_files(tmp_path / "lines/period=202303")
    read_counter = ReadCounter(spark)
    original_lookup = corrections.replaced_lines
    monkeypatch.setattr(
        corrections,
        "replaced_lines",
        lambda df, latest: original_lookup(read_counter.watch(df), latest),
    )

    def merge_batch(batch_id: str, *rows: tuple) -> None:
        changes = frame(
            spark, schemas.LINE_CORRECTIONS, "line_id is_deleted date", *rows
        )
        incremental.merge_corrections(table, batch_id, changes)

    merge_batch(
        "moves", (1, False, "2023-01-09"), (4, False, "2023-04-05"), (10, True, None)
    )
    assert read_counter.rows == 5
    merge_batch("nothing")
    merge_batch("only deletions", (2, True, None), (99, True, None))
    assert list_data_files(tmp_path / "lines/period=202303") == march_files

    rows_read_before = read_counter.rows
    upserts = [(1, "2023-04-01"), (3, "2023-01-01"), (4, "2023-03-01"), (5, None)]
    merge_batch(
        "every month", *((line_id, False, sale_date) for line_id, sale_date in upserts)
    )
    assert read_counter.rows == rows_read_before
    assert collect_sorted(table.read(), "line_id date") == upserts + lines[1:50]


def test_late_arriving_line_rewrites_one_partition_as_one_file(
    spark, awkward, tmp_path
):
    run = Run(spark, awkward, target=tmp_path)
    table = run.warehouse.updated("days", "date")
    incremental.merge_lines(table, "all", run.inputs.invoice_lines)
    existing_names = {file.name for file in list_data_files(tmp_path)}
    incremental.merge_lines(table, "late", sales(spark, ("2021-03-09", "1", "tea", 5)))
    new_files = [
        file for file in list_data_files(tmp_path) if file.name not in existing_names
    ]
    assert [file.parent for file in new_files] == [tmp_path / "days" / "period=202103"]
