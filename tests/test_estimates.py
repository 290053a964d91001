"""Test the preview and approximate profiling jobs against exact results."""

import numpy as np
import pytest

from tests.support import run_sql, to_pandas


def assert_estimates_close(estimated, exact) -> None:
    assert list(estimated.columns) == list(exact.columns)
    approx_cols = [name for name in exact if name.startswith("approx_")]
    assert estimated.drop(columns=approx_cols).equals(exact.drop(columns=approx_cols))
    tolerance = np.maximum(0.05 * exact[approx_cols], 2)
    assert ((estimated[approx_cols] - exact[approx_cols]).abs() <= tolerance).all(
        axis=None
    )


@pytest.mark.job("preview_lines")
def test_preview_returns_five_lines_unchanged(source, result):
    ids = ", ".join(map(str, result["line_id"].to_pylist()))
    source_rows = run_sql(
        source, f"FROM invoice_lines WHERE line_id IN ({ids})"
    ).to_pylist()
    preview_rows = result.to_pylist()
    assert len(preview_rows) == 5
    assert all(
        preview_rows.count(row) <= source_rows.count(row) for row in preview_rows
    )


@pytest.mark.job("approx_dataset_profile")
def test_profile_estimates_are_within_five_percent(source, result):
    sql = """
        SELECT count(*) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
               count(DISTINCT line_id) AS approx_lines,
               count(DISTINCT store_number) AS approx_stores,
               count(DISTINCT category_name) AS approx_categories,
               count(DISTINCT store_number || '|' || category_name) AS approx_series,
               count(DISTINCT store_number || '|' || category_name || date) AS approx_series_days
        FROM invoice_lines
    """
    assert_estimates_close(to_pandas(result), to_pandas(run_sql(source, sql)))


@pytest.mark.job("approx_coverage_rollup")
def test_merged_sketches_count_each_store_once(source, result):
    sql = """
        SELECT category_name, year(date)::INT AS year, count(*) AS line_count,
               coalesce(sum(sale_dollars), 0) AS annual_sales,
               count(DISTINCT store_number) AS approx_stores,
               count(DISTINCT store_number || date) AS approx_store_days
        FROM invoice_lines
        WHERE date IS NOT NULL AND category_name IS NOT NULL
        GROUP BY year, ROLLUP (category_name)
    """
    sort_cols = ["category_name", "year"]
    assert_estimates_close(
        to_pandas(result, *sort_cols), to_pandas(run_sql(source, sql), *sort_cols)
    )


@pytest.mark.job("approx_order_quantiles")
def test_quantiles_are_observed_values_within_rank_tolerance(source, result):
    sql = "SELECT category_name, year(date) AS year, sale_dollars FROM invoice_lines"
    lines = run_sql(source, sql)
    groups = to_pandas(lines.drop_null()).groupby(["category_name", "year"])[
        "sale_dollars"
    ]
    estimates = to_pandas(result).set_index(["category_name", "year"])
    assert len(estimates) == groups.ngroups
    for key, amounts in groups:
        assert estimates.loc[key, "line_count"] == len(amounts)
        for prob, value in zip(
            [0.5, 0.9, 0.99], estimates.loc[key, ["p50", "p90", "p99"]]
        ):
            assert (amounts == value).any()
            assert (
                (amounts < value).mean() - 0.005
                <= prob
                <= (amounts <= value).mean() + 0.005
            )
