"""What the jobs return, stated a second time in DuckDB's SQL. The tests compare the two.

A job's statement is the file `sql/<job>.sql` in its package. A first line `-- with: a, b as c` makes the
files `a.sql` and `b.sql` available to it as the tables `a` and `c`. Files that only serve other statements
lie in `sql/steps`.
"""

from __future__ import annotations

from pathlib import Path

from hourcast.functions.text import split_list

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_DIRECTIVE = "-- with:"


def load_job_statements() -> dict[str, str]:
    """One self-contained query over the input tables for each job that has a statement."""
    return {
        path.stem: _build_statement(path.stem)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def _build_statement(name: str) -> str:
    text = next(_PACKAGE_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    if not text.startswith(_INCLUDE_DIRECTIVE):
        return text
    names, _, query = text.removeprefix(_INCLUDE_DIRECTIVE).partition("\n")
    includes = (include.split(" as ") for include in split_list(names))
    steps = ",\n".join(
        f"{include[-1]} AS (\n{_build_statement(include[0])})" for include in includes
    )
    return f"WITH {steps}\nSELECT * FROM (\n{query})\n"
