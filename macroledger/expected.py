"""Independent DuckDB reference queries that the tests compare each job's output against.

The SQL files live in `expected` directories next to the code and are named after what they compute. They reference
input tables by name and other statements as ``{{name}}``. ``{{>name}}`` includes a file's text verbatim.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_INCLUDE_PATTERN = re.compile(r"\{\{>(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("**/expected/*.sql")
    }
    return {
        name: _INCLUDE_PATTERN.sub(lambda match: templates[match[1]], sql)
        for name, sql in templates.items()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by the statement itself."""
    dependencies = [
        dep
        for ref in _PLACEHOLDER_PATTERN.findall(_load_statements()[name])
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_query(name: str) -> str:
    """Build a self-contained query for a statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{{{{{dep}}}}} AS (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        r"expected_\1", f"WITH {ctes}\nSELECT * FROM {{{{{name}}}}}"
    )


def expected_sql() -> dict[str, str]:
    """Return the reference query for each job that has one, keyed by job name."""
    paths = [
        path
        for package in ("plans", "streaming")
        for path in (_PACKAGE_DIR / package).glob("**/expected/*.sql")
    ]
    return {path.stem: build_query(path.stem) for path in sorted(paths)}
