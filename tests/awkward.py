"""A small synthetic dataset covering the edge cases that the jobs must handle."""

from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from shelfcast.series import Span
from shelfcast.sources import schemas
from tests.support import make_arrow_table, day

WEEKS = Span(day("2016-11-07"), day("2025-04-07"))

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "line_corrections": schemas.LINE_CORRECTIONS,
    "export_rows": schemas.EXPORT_ROWS,
    "store_roster": schemas.STORE_ROSTER,
    "name_exclusions": schemas.NAME_EXCLUSIONS,
    "forecast_log": schemas.FORECAST_LOG,
    "regressor_plans": schemas.REGRESSOR_PLANS,
    "category_scope": schemas.CATEGORY_SCOPE,
    "holiday_dates": schemas.HOLIDAY_DATES,
    "region_holidays": schemas.REGION_HOLIDAYS,
}

EXPORT_NAMES = ["plain.csv", "", "007", "_a b/é=%20+*.csv"]
# Deliberately malformed CSV lines, mixed with unusual but valid ones.
EXPORT_LINES = [
    "\ufeffdate,after a byte order mark",
    "date,store_number,store_name,city,county,category_name,bottles_sold,sale_dollars,liters",
    "",
    None,
    " ",
    ",,,,,,,,",
    '"","","","","","","","",""',
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,3,10.5,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,3,10.5,1",
    '"2024-02-29",01,"A, ""B"" & C", town ,"""",thé 茶,"-007","-0.05",0',
    "2026-03-02,1,BACK\\SLASH,CARRIAGE\rRETURN,#,tea,-9223372036854775808,9999999999999999.99,",
    '2026-03-02,1,"' + 'long ""quoted"", ' * 5000 + '",TOWN,SHIRE,tea,1,1,1',
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,9223372036854775808,1,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,10000000000000000,1",
    "2026-02-29,1,CORNER,TOWN,SHIRE,tea,1,1,1",
    "0000-01-01,1,CORNER,TOWN,SHIRE,tea,1,1,1",
    "2026-3-2,1,CORNER,TOWN,SHIRE,tea,1,1,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,+1,1,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea, 1,1,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1.,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1.005,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1e2,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1,1\r",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1",
    "2026-03-02,1,CORNER,TOWN,SHIRE,tea,1,1,1,",
    '2026-03-02,1,"NEVER CLOSED,TOWN,SHIRE,tea,1,1,1',
    '2026-03-02,1,6" SHELF,TOWN,SHIRE,tea,1,1,1',
    '2026-03-02,1,"CLOSED"EARLY,TOWN,SHIRE,tea,1,1,1',
]


def make_line(
    sale_date: date | None,
    store: str | None,
    category: str | None,
    dollars,
    **overrides,
) -> dict:
    """Build an invoice line. By default, it is loaded the morning after the sale."""
    base_date = sale_date or day("2021-05-05")
    return {
        "date": sale_date,
        "store_number": store,
        "store_name": f"SHOP {store}",
        "city": "TOWN",
        "county": "SHIRE",
        "category_name": category,
        "bottles_sold": -1 if (dollars or 0) < 0 else 1,
        "sale_dollars": None if dollars is None else f"{dollars:.2f}",
        "volume_sold_liters": "0.75",
        "item_description": "two\nlines 茶",
        "loaded_at": datetime.combine(base_date + timedelta(1), time(6)),
    } | overrides


def _make_weekly_lines() -> list[dict]:
    noise = np.random.default_rng(7).normal(size=(4, len(WEEKS)))
    lines = []
    for t, monday in enumerate(WEEKS):
        has_payday = any(
            (monday + timedelta(offset)).day in (1, 15) for offset in range(7)
        )
        seasonal = 500 + t + 150 * np.sin(t / 8.3) + 60 * has_payday + 20 * noise[0, t]
        spiked = seasonal * (9 if t % 97 == 50 else 1)
        loaded_at = datetime.combine(monday + timedelta(8 if t % 40 else 400), time())
        lines += [
            make_line(
                monday + timedelta(t % 7), "1", "tea", spiked, loaded_at=loaded_at
            ),
            make_line(monday, "1", "cola", 19.99),
            make_line(
                monday + timedelta(2),
                "2",
                "tea",
                (100 if t < 200 else 400) + 5 * noise[1, t],
            ),
            make_line(
                monday + timedelta(6),
                "2",
                "cola",
                10 if t < 100 else 20 if t == 100 else 30,
            ),
        ]
        if noise[2, t] > 1:
            lines.append(
                make_line(
                    monday + timedelta(3), "3", "tea", 300 * np.exp(2 * noise[3, t])
                )
            )
        if 250 < t < 380:
            name = "OLD NAME" if t < 300 else "NEW NAME"
            lines.append(
                make_line(monday, "01", "tea ", 80 + 10 * noise[2, t], store_name=name)
            )
    return lines


def _make_edge_case_lines() -> list[dict]:
    tied_load_time = datetime(2022, 3, 3, 6)
    return [
        make_line(day("2017-01-01"), "4", "tea", 5),
        make_line(day("2024-12-31"), "4", "cola", 6),
        make_line(day("2024-10-07"), "4", "juice", 7),
        make_line(day("2024-10-06"), "5", "tea", 8, loaded_at=datetime(2024, 10, 8)),
        make_line(day("2024-05-01"), "5", "cola", 9, loaded_at=datetime(2019, 1, 1)),
        make_line(day("2020-02-03"), "3", "cola", 12.5),
        make_line(day("2020-02-03"), "3", "cola", -12.5),
        make_line(day("2021-07-07"), "3", "juice", None),
        make_line(day("2023-12-31"), "5", "juice", -40),
        make_line(day("2024-11-12"), "5", "juice", -3, bottles_sold=2),
        make_line(day("2022-02-28"), "6", "tea", 1, loaded_at=datetime(2022, 3, 14)),
        make_line(
            day("2022-02-28"),
            "6",
            "tea",
            2,
            loaded_at=datetime(2022, 3, 13, 23, 59, 59),
        ),
        make_line(
            day("2022-03-02"), "7", "tea", 3, store_name="Z", loaded_at=tied_load_time
        ),
        make_line(
            day("2022-03-02"),
            "7",
            "cola",
            3,
            store_name="\U0001f375",
            loaded_at=tied_load_time,
        ),
        make_line(
            day("2022-03-02"), "7", "cola", 0, store_name="Ａ", loaded_at=tied_load_time
        ),
        make_line(day("2022-10-27"), "2", "tea", 11, store_name="STRAY"),
        make_line(day("2022-10-27"), "2", "juice", 11, store_name="STRAY"),
        make_line(day("2022-10-28"), "2", "tea", 13, store_name=None),
        make_line(day("2022-10-28"), "3", "tea", 14, store_name=None, city=None),
        make_line(
            day("2022-10-29"),
            "3",
            "tea",
            15,
            store_name="STRAY",
            volume_sold_liters=None,
        ),
        make_line(None, "1", "tea", 16),
        make_line(day("2019-04-04"), None, "tea", 17),
        make_line(day("2019-04-04"), "1", None, 18),
        make_line(day("2019-04-04"), " ", "", 19),
        make_line(day("2015-06-06"), "8", "tea", 20),
    ]


def invoice_lines() -> list[dict]:
    lines = [
        row | {"line_id": line_id}
        for line_id, row in enumerate(_make_weekly_lines() + _make_edge_case_lines())
    ]
    late_arrival = {"loaded_at": datetime(2025, 12, 1)}
    redelivered = [row | late_arrival for row in lines if row["store_number"] == "3"]
    return lines + redelivered[::5] + 3 * [lines[-8]] + [lines[-8] | {"county": None}]


def _make_corrections(lines: list[dict]) -> list[dict]:
    lines_2023 = [row for row in lines if row["date"] and row["date"].year == 2023]
    only_2015_line = next(row for row in lines if row["store_number"] == "8")
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    changes = [
        (lines_2023[0] | {"sale_dollars": "1.00"}, late, False),
        (lines_2023[0] | {"sale_dollars": "2.00"}, early, False),
        (lines_2023[1] | {"sale_dollars": "3.00"}, early, False),
        (lines_2023[1] | {"sale_dollars": None}, early, False),
        ({"line_id": lines_2023[2]["line_id"]}, early, True),
        (lines_2023[2] | {"date": day("2030-01-01")}, late, False),
        ({"line_id": lines_2023[-1]["line_id"]}, early, True),
        (lines_2023[3] | {"category_name": None}, early, False),
        (lines_2023[4], early, False),
        (lines[-1] | {"date": day("2023-06-06")}, early, False),
        ({"line_id": only_2015_line["line_id"]}, late, True),
        ({"line_id": -1}, early, True),
        (make_line(day("2023-08-08"), "9", "tea", 21, line_id=-2), early, False),
    ]
    rows = [
        row
        | {"change_id": change_id, "changed_at": changed_at, "is_deleted": is_deleted}
        for change_id, (row, changed_at, is_deleted) in enumerate(changes)
    ]
    return rows[::-1] + rows[:3]


def _make_forecast_log() -> list[dict]:
    rows = []
    series = [
        ("1", "tea", 900.0),
        ("1", "cola", 19.99),
        ("5", "juice", -1.0),
        ("4", "tea", 0.0),
    ]
    for run, first_week in enumerate(
        Span(day("2024-09-09"), day("2024-12-02"), step=28)
    ):
        for store, category, level in [*series, ("8", "tea", 5.0)][: 5 - run % 2]:
            for step, error in enumerate([0.0, 30.0, None, -1.0, 0.25, 80.0, 0.0, 2.0]):
                value = level + (0.1237 * run * step if store != "4" else 0)
                forecast_ts = datetime.combine(
                    first_week + timedelta(weeks=step), time()
                )
                issued_at = datetime.combine(first_week + timedelta(run), time(9, 30))
                rows.append((store, category, forecast_ts, value, error, issued_at))
    shifted_rows = [
        (*row[:2], row[2] + timedelta(hours=23), row[3] + 1, *row[4:])
        for row in rows[4::9]
    ]
    sunday_rows = [
        (*row[:2], row[2] - timedelta(hours=1), *row[3:]) for row in rows[5::17]
    ]
    return [
        dict(zip(schemas.FORECAST_LOG, row))
        for row in rows + rows[::7] + shifted_rows + sunday_rows
    ]


def _make_regressor_plans() -> list[dict]:
    def make_plan(store: str, category: str) -> list[tuple]:
        weeks = Span(day("2025-01-06"), day("2025-03-31"))
        return [
            (store, category, week, i % 2, int(i % 3 == 0))
            for i, week in enumerate(weeks)
        ]

    rows = make_plan("1", "tea") + [
        ("1", "tea", None, 1, 1),
        ("1", "tea", day("2025-01-12"), 2, 0),
    ]
    rows += (
        make_plan("1", "cola")[:12]
        + make_plan("4", "cola")
        + make_plan("99", "tea")
        + make_plan("2", "tea")[1:]
    )
    rows += make_plan("2", "cola") + make_plan("2", "cola")[:1]
    rows += make_plan("3", "tea")[2:] + [("3", "tea", day("2025-01-06"), None, 0)]
    rows += [("3", "tea", day("2025-01-13"), 0, 2)]
    return [dict(zip(schemas.REGRESSOR_PLANS, row)) for row in rows]


def _make_region_holidays() -> list[dict]:
    annual_holidays = [
        ("US", "winter", 12, 25),
        ("US", "winter twin", 12, 25),
        ("US", "Spring", 4, 10),
    ]
    annual_holidays += [
        ("US", "Spring", 4, 11),
        ("US", "summer", 7, 4),
        ("XA", "elsewhere", 9, 9),
    ]
    rows = [
        (r, name, date(y, m, d))
        for r, name, m, d in annual_holidays
        for y in range(2016, 2027)
    ]
    rows += [("US", "once", day("2021-03-13")), ("US", "not yet", day("2026-06-06"))]
    return [dict(zip(schemas.REGION_HOLIDAYS, row)) for row in rows]


def make_tables() -> dict[str, list[dict]]:
    """Build the rows of every input table, keyed by table name."""
    lines = invoice_lines()
    roster = [
        ("1", "ONE", True),
        ("2", None, True),
        ("3", "ONE", True),
        ("4", "FOUR", True),
    ]
    roster += [("5", "FIVE", False), ("77", "NEVER SOLD", True)]
    exclusions = [
        ("2", "STRAY"),
        ("2", "STRAY"),
        ("2", "stray"),
        ("7", "Ａ"),
        ("77", "NOBODY"),
    ]
    holidays = [
        date(year, *month_day)
        for year in range(2017, 2025)
        for month_day in [(7, 4), (12, 25)]
    ]
    holidays += [
        day("2016-12-27"),
        day("2017-07-04"),
        day("2025-01-01"),
        day("2025-01-20"),
    ]
    return {
        "invoice_lines": lines,
        "line_corrections": _make_corrections(lines),
        "export_rows": [
            {"record_id": record_id, "file_name": name, "raw_text": text}
            for record_id, (name, text) in enumerate(
                product(EXPORT_NAMES, EXPORT_LINES)
            )
        ],
        "store_roster": [dict(zip(schemas.STORE_ROSTER, row)) for row in roster],
        "name_exclusions": [
            dict(zip(schemas.NAME_EXCLUSIONS, row)) for row in exclusions
        ],
        "forecast_log": _make_forecast_log(),
        "regressor_plans": _make_regressor_plans(),
        "category_scope": [
            {"category_name": n} for n in ["tea", "tea", "cola", "juice", "unsold"]
        ],
        "holiday_dates": [
            {"holiday_date": holiday} for holiday in [*holidays, day("2025-02-12")]
        ],
        "region_holidays": _make_region_holidays(),
    }


def write_source(source_dir: Path, **overrides: list[dict]) -> str:
    """Write the input tables as Parquet and return the directory path.

    Each keyword argument overrides the rows of that table; None omits the table.
    """
    source_dir.mkdir(exist_ok=True)
    for name, rows in (make_tables() | overrides).items():
        if rows is not None:
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows),
                source_dir / f"{name}.parquet",
            )
    return str(source_dir)
