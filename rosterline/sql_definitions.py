"""Load reference SQL implementations of the queries, in DuckDB's dialect.

They are written independently of the Spark code, without regard for scale, so that the results can
be compared. Each is stored in the ``sql`` directory of its query's package and references the
source tables by name. A statement can depend on others in two ways:

- A ``-- uses: a, b`` comment makes those statements available to it as CTEs.
- ``{a given b, c}`` inlines ``a`` as a subquery, taking ``b`` and ``c`` from the enclosing scope.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"-- uses:(.*)")
VARIANT_PATTERN = re.compile(r"\{(\w+) given ([\w, ]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _parse_names(text: str) -> list[str]:
    return text.replace(",", " ").split()


def prepend_dependencies(statement: str, in_scope: Collection[str] = ()) -> str:
    """Prepend a statement's dependencies as CTEs, skipping those already ``in_scope``."""
    ctes: dict[str, str] = {}

    def expand(sql: str) -> str:
        for name in _parse_names(" ".join(USES_PATTERN.findall(sql))):
            if name not in ctes and name not in in_scope:
                ctes[name] = expand(_find_sql_files()[name].read_text())
        return VARIANT_PATTERN.sub(
            lambda m: f"({load_sql(m[1], _parse_names(m[2]))})", sql
        )

    body = expand(statement)
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{body})" if ctes else body


def load_sql(name: str, in_scope: Collection[str] = ()) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies resolved."""
    return prepend_dependencies(_find_sql_files()[name].read_text(), in_scope)
