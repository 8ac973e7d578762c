"""Reference implementations of the queries in DuckDB SQL, run on the same tables to get expected test results.

The statements favour clarity and correctness over performance. They use the shared CTEs in ``sql/_views.sql``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def _prepend_shared_views(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    required_ctes = []
    for cte in reversed(
        (SQL_FOLDER / "_views.sql").read_text(encoding="utf-8").strip().split(",\n\n")
    ):
        name = re.search(r"^(\w+) AS ", cte, re.MULTILINE)[1]
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *required_ctes)):
            required_ctes.insert(0, cte)
    cte_sql = ",\n".join(required_ctes)
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if required_ctes else statement
    )


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load self-contained SQL statements, keyed by query name."""
    return {
        path.stem: _prepend_shared_views(path.read_text(encoding="utf-8"))
        for path in sorted(folder.glob("[!_]*.sql"))
    }
