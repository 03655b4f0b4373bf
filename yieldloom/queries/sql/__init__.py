"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor readability over scalability; the tests compare the Spark query results against
them. A statement may select from others by declaring them as dependencies in a ``-- uses: a, b`` line.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined as CTEs. The SQL expects raw tables registered by name."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
