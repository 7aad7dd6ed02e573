"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements share no code with the Spark plans: they use windows over each ticker's full history,
self-joins and exact integer arithmetic. The tests compare the two. ``NAME.sql`` implements the query of
that name and may reference the CTEs in ``shared/`` by name. ``STEP_of_OTHER`` resolves to the shared CTE
``STEP`` with ``OTHER`` substituted for ``{source}``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = [entry.name for entry in _SQL_DIR.iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """Return a query's self-contained SQL statement, including its shared CTEs."""
    return prepend_shared_ctes(read_sql(name))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, directly or transitively."""
    cte_templates = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in (_SQL_DIR / "shared").iterdir()
    }
    resolved_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            step, _, source = name.partition("_of_")
            if step in cte_templates and name not in resolved_ctes:
                definition = cte_templates[step].replace("{source}", source)
                resolve_dependencies(definition)
                resolved_ctes[name] = definition

    resolve_dependencies(query)
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in resolved_ctes.items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{query}\n)" if resolved_ctes else query
    )
