"""Data skew tests: a store or duplicated line with half of all rows must be split across tasks."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.plans.features import stage_sales
from shelfcast.plans.incremental import apply_line_corrections
from shelfcast.streaming.staging import stream_stage_sales
from tests.awkward import write_source
from tests.support import list_data_files, sales

ROWS, STORES = 48_000, 200


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write a skewed synthetic source where half the invoice lines duplicate one from store 0."""
    roster = [
        {"store_number": str(store_number), "is_modelled": True}
        for store_number in range(STORES)
    ]
    lookup_source = write_source(
        tmp_path_factory.mktemp("lists"),
        store_roster=roster,
        category_scope=[{"category_name": "tea"}],
        name_exclusions=[{"store_number": "closed", "store_name": "Gone"}],
    )
    source = tmp_path_factory.mktemp("lopsided")
    for table_path in Path(lookup_source).glob("*.parquet"):
        if table_path.stem != "invoice_lines":
            (source / table_path.name).symlink_to(table_path)

    template_df = sales(spark, ("2021-03-09", "0", "tea", 5))
    fields = zip(template_df.dtypes, template_df.first())
    column_exprs = {name: F.lit(value).cast(dtype) for (name, dtype), value in fields}
    skewed_id = F.col("id") * (F.col("id") % 2)
    column_exprs |= {
        "line_id": skewed_id + 10**9,
        "store_number": (skewed_id % STORES).cast("string"),
        "loaded_at": F.lit("2021-03-10").cast("timestamp_ntz"),
    }
    lines_df = spark.range(ROWS, numPartitions=16).withColumns(column_exprs).drop("id")
    lines_df.write.parquet(str(source / "invoice_lines.parquet"))
    return str(source)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (stage_sales, "staged_sales"),
        (apply_line_corrections, "sale_lines/period=202103"),
        (stream_stage_sales, "stream_stage_sales/cleaned_sales"),
    ],
)
def test_each_task_writes_less_than_a_third_of_rows(
    scaled_down, lopsided, tmp_path, job, folder
):
    job(scaled_down, lopsided, str(tmp_path))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in list_data_files(tmp_path / folder)
    ]
    assert sum(rows_per_file) == ROWS
    assert max(rows_per_file) < ROWS / 3
