"""Reference implementations of each job's output in plain DuckDB SQL, not optimized for scale.

The statements live in the ``sql`` folder next to each job and read the inputs as views of the same
names. A file's ``-- uses:`` line lists the other files that it depends on as tables.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_statement(name: str) -> str:
    """Build the statement in ``<name>.sql``, with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
