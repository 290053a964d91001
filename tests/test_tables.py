"""Table storage tests covering overwrites, exactly-once upserts and failure recovery."""

from functools import partial
from itertools import count, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.models.forecasting import MODEL_SCHEMA, load_model, save_model
from shelfcast.operators.corrections import add_up
from shelfcast.series import DAILY, DAY, Span, year_span
from shelfcast.sources import schemas
from shelfcast.sources.folders import Folder, checkpoint_root, materialized
from shelfcast.sources.inputs import Inputs, read_sales
from shelfcast.sources.tables import replace_table
from shelfcast.sources.warehouse import DatedTable
from tests.support import (
    collect_sorted,
    list_data_files,
    day,
    frame,
    sales,
    read_store_ranges,
)

COLUMNS = "date store_number n"
ADDITIVE_MERGE = partial(add_up, keys=DAILY.grain)


@pytest.fixture
def rows(spark):
    schema = {"date": "date", **schemas.SERIES, "n": "bigint"}
    return partial(frame, spark, schema, COLUMNS)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a new instance of the test table, simulating a later run."""
    return lambda grain="year": DatedTable(Folder(spark, tmp_path), "date", grain)


def test_replace_removes_previous_rows_columns_and_partitions(spark, rows, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = DatedTable(Folder(session, tmp_path), "date", "month")
    table.replace(rows(("2020-01-31", "a", 1), (None, "a", 2)))
    table.replace(sales(session, ("2021-02-03", "b", "tea", 1)).select(DAILY.grain))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [
        ("b", "tea", "2021-02-03", 202102)
    ]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_empty_table_preserves_columns_and_accepts_upserts(rows, open_table):
    open_table().replace(rows())
    assert open_table().read().columns == rows().columns
    open_table().upsert("nothing", rows(), ADDITIVE_MERGE)
    open_table().upsert("first", rows(("2020-01-01", "a", 1)), ADDITIVE_MERGE)
    assert collect_sorted(open_table().read(), COLUMNS) == [("2020-01-01", "a", 1)]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    rows, open_table, tmp_path
):
    open_table().upsert(
        "one", rows(("2020-01-01", "a", 1), ("2021-01-01", "a", 2)), ADDITIVE_MERGE
    )
    files_before = list_data_files(tmp_path / "period=2020")
    for change_id in ["two/2", "two/2", "one"]:
        open_table().upsert(
            change_id, rows(("2021-01-01", "a", 10), (None, "b", 5)), ADDITIVE_MERGE
        )
    assert collect_sorted(open_table().read(), "date n") == [
        (None, 5),
        ("2020-01-01", 1),
        ("2021-01-01", 12),
    ]
    assert list_data_files(tmp_path / "period=2020") == files_before


def inject_failure_at(patch: pytest.MonkeyPatch, step: int) -> None:
    """Allow `step` marker writes and moves in total, then raise InterruptedError on the next."""
    call_counter = count()

    def with_failure_injection(operation):
        def wrapper(*args) -> None:
            if next(call_counter) == step:
                raise InterruptedError
            operation(*args)

        return wrapper

    patch.setattr(Folder, "mark", with_failure_injection(Folder.mark))
    patch.setattr(Folder, "move_to", with_failure_injection(Folder.move_to))


@pytest.mark.parametrize("step", range(6))
def test_interrupted_upsert_is_applied_exactly_once_after_retry(
    rows, open_table, monkeypatch, step
):
    initial_df = rows(
        ("2020-01-01", "a", 1), ("2020-01-01", "b", 7), ("2021-01-01", "c", 2)
    )
    open_table().replace(initial_df)
    updates_df = rows(("2020-01-01", "a", 10), ("2021-01-01", "c", 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at(patch, step)
        open_table().upsert("stopped", updates_df, ADDITIVE_MERGE)

    open_table().upsert("next", rows(("2020-01-01", "a", 100)), ADDITIVE_MERGE)
    open_table().upsert("stopped", updates_df, ADDITIVE_MERGE)
    assert collect_sorted(open_table().read(), "store_number n") == [
        ("a", 111),
        ("b", 7),
        ("c", 22),
    ]


@pytest.mark.parametrize("step", range(5))
def test_interrupted_replace_is_atomic(rows, open_table, monkeypatch, step):
    open_table().replace(rows(("2020-01-01", "old", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_at(patch, step)
        open_table().replace(rows(("2021-01-01", "new", 1)))
    assert open_table().exists()
    assert collect_sorted(open_table().read(), "store_number") == [
        ("old" if step < 3 else "new",)
    ]


def test_write_failure_in_final_stage_preserves_existing_table(spark, tmp_path):
    columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in (schemas.SERIES | MODEL_SCHEMA).items()
    }
    valid_df = spark.range(9).withColumns(columns | {"date": F.lit(day("2020-01-01"))})
    failing_df = valid_df.withColumn(
        "id", F.expr("if(id < 8, id, raise_error('too late'))")
    )
    parquet_path = str(tmp_path / "plain")
    model_path = str(tmp_path / "models")
    dated_table = DatedTable(Folder(spark, tmp_path / "dated"), "date")
    for write, read in [
        (
            partial(replace_table, target=parquet_path),
            partial(spark.read.parquet, parquet_path),
        ),
        (
            partial(replace_table, target="catalog:spared"),
            partial(spark.table, "spared"),
        ),
        (partial(dated_table.replace, ranged=True), dated_table.read),
        (
            partial(save_model, target=model_path),
            partial(load_model, spark, model_path),
        ),
    ]:
        write(valid_df)
        with pytest.raises(Exception, match="too late"):
            write(failing_df)
        assert read().count() == 9


def test_files_are_range_partitioned_by_store_and_skewed_store_is_split(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = session.range(20_000).selectExpr(
        "date_add(DATE '2020-01-01', int(id % 701)) AS date",
        "if(id % 2 = 0, '50', string(id % 99)) AS store_number",
        "'tea' AS category_name",
    )
    DatedTable(Folder(session, tmp_path), "date").replace(lines_df)
    ranges = read_store_ranges(tmp_path / "period=2020")
    assert len(ranges) > 3 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(ranges)
    )
    assert sum(min_store <= "50" <= max_store for min_store, max_store in ranges) > 1


@pytest.mark.parametrize("grain", ["year", "month", "day"])
def test_replace_span_overwrites_or_clears_date_range(rows, open_table, grain):
    table = open_table(grain)
    table.replace(
        rows(("2020-03-01", "a", 1), ("2021-03-01", "a", 2), ("2021-03-20", "a", 3))
    )
    table.replace_span(
        "drop 2020", rows(("2021-03-01", "outside", 9)), year_span(2020, 2020)
    )
    late_march = Span(day("2021-03-15"), day("2021-03-31"), DAY)
    table.replace_span("fix march", rows(("2021-03-16", "b", 4)), late_march)
    assert collect_sorted(open_table(grain).read(), "date n") == [
        ("2021-03-01", 2),
        ("2021-03-16", 4),
    ]


def test_upsert_rejects_mismatched_partition_grain(rows, open_table):
    open_table("year").replace(rows(("2020-01-01", "a", 1)))
    with pytest.raises(ValueError, match="laid out by month"):
        open_table("month").upsert("more", rows(("2020-01-01", "a", 1)), ADDITIVE_MERGE)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        sales(spark)
        .drop("city", "sale_dollars")
        .selectExpr("*", "1.5d AS sale_dollars")
    )
    replace_table(invalid_df, str(tmp_path))
    with pytest.raises(
        schemas.SchemaError, match="city is missing.*sale_dollars is double"
    ):
        read_sales(spark, str(tmp_path))


def test_catalog_tables_serve_as_targets_and_sources(spark):
    replace_table(spark.range(3), "catalog:default.invoice_lines")
    replace_table(
        sales(spark, ("2024-01-01", "1", "tea", 5)), "catalog:default.invoice_lines"
    )
    assert collect_sorted(
        Inputs(spark, "catalog:default").sales, "date sale_dollars"
    ) == [("2024-01-01", 5.0)]


def test_materialized_tables_are_stored_in_checkpoint_directory(spark):
    materialized_df = materialized(spark.range(3))
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    files = [Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()]
    assert files and all(file.is_relative_to(root) for file in files)
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
