"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package keeps its definitions in its `sql` folder, one file per result. They run over the landing
tables, document the business rules and provide the expected results for the Spark job tests. A file
declares its dependencies with a `-- uses: first, second` line.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build the SQL statement for `name`, with its dependencies prepended as common table expressions."""
    files = find_definition_files()
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_with_dependencies(dependency.strip())
        sql_by_name.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
