"""Load the DuckDB reference SQL stored alongside the queries, which tests use to verify the Spark results."""

import re
from pathlib import Path

_NEEDS_DIRECTIVE = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def load_expected_sql(name: str) -> str:
    """Build a self-contained statement from ``<name>.sql`` that reads views named after the input tables.

    Each file declares its dependencies in a ``-- needs:`` line. These are resolved recursively and included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"*/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in " ".join(_NEEDS_DIRECTIVE.findall(sql)).split():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
