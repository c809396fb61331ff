"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are written for clarity, not speed, and share no code with the Spark jobs; the tests
compare their results. Each ``.sql`` file is named for what it computes. A first line of ``-- uses: a, b``
declares dependencies on other files, which become available as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parents[2]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_ROOT.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header_match = re.match(r"-- uses: (.*)", _load_sql_files()[name])
    direct_deps = header_match[1].split(", ") if header_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def list_statement_names() -> list[str]:
    """Return the names of all statements, covering both jobs and their shared steps."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
