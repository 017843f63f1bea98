"""Reference implementations of the jobs' results in plain DuckDB SQL.

The queries favour clarity over speed and share no code with the jobs, so the two can be
cross-checked. Each lives in a `sql` folder next to its job. A `-- uses: a, b as c` directive
exposes the queries in `a.sql` and `b.sql` as the CTEs `a` and `c`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Map CTE names to SQL for all transitive dependencies of `name`, in topological order."""
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes |= _resolve_dependencies(dependency) | {
                alias or dependency: _load_statements()[dependency]
            }
    return ctes


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_query(name: str) -> str:
    """Build a self-contained query over a data folder's tables, inlining dependencies as CTEs."""
    cte_sql = ",\n".join(
        f"{table} AS (\n{sql})" for table, sql in _resolve_dependencies(name).items()
    )
    statement = _load_statements()[name]
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if cte_sql else statement
