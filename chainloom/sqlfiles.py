"""Load the reference SQL used to cross-check job results on a second engine.

Each statement is stored in ``sql/<name>.sql`` next to the job's code, in DuckDB's dialect. A
``-- uses: a, b`` line declares dependencies on other statements, which it queries as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load a bundled SQL statement by name, including all of its dependencies."""
    return expand_dependencies(statement_files()[name].read_text())


def expand_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    files = statement_files()
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
            if name not in dependencies:
                body = files[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
