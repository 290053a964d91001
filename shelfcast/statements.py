"""Reference DuckDB SQL that defines each job's expected output under the default settings.

The statements live in ``sql`` directories next to the jobs. They favor readability over speed,
and the tests compare each job against its statement. A ``-- uses: a, b`` directive includes CTEs
from ``plans/sql/shared``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load the full SQL statement of every job that has one, keyed by job name."""
    paths = (
        path
        for package in ("plans", "streaming")
        for path in _PACKAGE_DIR.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: load_statement(path) for path in sorted(paths)}


def load_statement(path: Path) -> str:
    """Load a SQL file and prepend the shared CTEs it depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> str:
        for dependencies in _USES_PATTERN.findall(sql):
            for name in dependencies.split(", "):
                ctes[name] = collect_ctes((_SHARED_SQL_DIR / f"{name}.sql").read_text())
        return sql

    body = collect_ctes(path.read_text())
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body
