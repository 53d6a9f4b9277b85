"""Reference SQL definitions of the jobs, used as documentation and in tests.

Each definition is stored next to its job as ``sql/<name>.sql``, runs in DuckDB against the input tables, and
favors clarity over scalability. ``@other`` references the result of another definition,
and ``@rule(column)`` expands to one of the cell rules in ``functions/sql``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RULES_DIR = _PACKAGE_DIR / "functions" / "sql"
_RULE_REFERENCE_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")
_DEFINITION_REFERENCE_PATTERN = re.compile(r"@(\w+)")


@cache
def _find_definition_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path.parent != _RULES_DIR
    }


def list_definition_names() -> list[str]:
    return list(_find_definition_files())


def sql_definition(name: str) -> str:
    """Build a single SQL statement for ``name``, including its dependencies as common table expressions."""
    cte_bodies: dict[str, str] = {}

    def add_cte(definition_name: str) -> None:
        if definition_name not in cte_bodies:
            body = _expand_rules(_find_definition_files()[definition_name].read_text())
            for dependency in _DEFINITION_REFERENCE_PATTERN.findall(body):
                add_cte(dependency)
            cte_bodies[definition_name] = _DEFINITION_REFERENCE_PATTERN.sub(r"\1", body)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_rules(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        return _expand_rules(
            (_RULES_DIR / f"{match[1]}.sql")
            .read_text()
            .strip()
            .replace("$cell", match[2])
        )

    return _RULE_REFERENCE_PATTERN.sub(expand_match, sql)
