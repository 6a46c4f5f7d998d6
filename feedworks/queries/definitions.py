"""Reference definitions of the queries in DuckDB SQL, independent of their Spark implementations.

Each ``sql/<name>.sql`` file contains a single SELECT over the input tables and any other
definitions declared as dependencies in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FOLDER = resources.files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql_definition(name: str) -> str:
    """Build a single SQL statement for ``name``, including its transitive dependencies as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in cte_bodies:
            body = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependencies in _USES_PATTERN.findall(body):
                for dependency in dependencies.split(","):
                    add_cte(dependency.strip())
            cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
