"""DuckDB reference SQL that defines each query's expected result independently of Spark.

Each statement is stored in ``sql/<name>.sql`` next to its query and uses row-by-row logic that
is not optimized for performance. Dependencies are declared in a ``-- uses:`` directive.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*extra_roots: Path) -> dict[str, str]:
    """Return all SQL statements keyed by name, with their dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_DIRECTIVE_RE.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *dict.fromkeys(cte for dep in deps for cte in resolve_dependencies(dep)),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
