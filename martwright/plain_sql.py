"""Reference implementations of the queries in plain SQL (DuckDB dialect).

Each package keeps one statement per result in its `sql` directory. These concisely specify what the
Spark code computes at scale, and the tests compare the two. Statements may reference each other
by name.
"""

import re
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def plain_sql(name: str, *extra_roots: Path) -> str:
    """Return the SQL query for `name`, with its dependencies included as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    files = {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REF_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
