"""Reference SQL implementations of the queries, which the tests run in DuckDB.

Each statement is stored in the `sql` directory next to its query and is written for clarity rather than speed.
A `-- uses: a, b` line includes the named statements as CTEs.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, *extra_roots: Path) -> str:
    """Build the named statement with its dependencies, searching the packages in the library and `extra_roots`."""
    sql_files = {
        path.stem: path
        for root in (PACKAGE_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
