"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favour obvious correctness over performance: they unpivot every cell and process
polls one at a time. A first line such as ``-- uses: a, b as c`` declares dependencies on other
statements, which are read as tables. Each dependency can also reference those listed before it.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    paths = files(__name__).iterdir()
    return sorted(
        path.name.removesuffix(".sql") for path in paths if path.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies inlined as CTEs."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    if not uses_match:
        return sql
    ctes = []
    for entry in uses_match[1].split(", "):
        dependency, _, alias = entry.partition(" as ")
        ctes.append(
            f"{alias or dependency} AS MATERIALIZED (\n{statement(dependency)})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"
