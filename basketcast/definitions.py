"""Reference implementations of the jobs in DuckDB SQL.

Each job with an exact result has a ``.sql`` definition next to it. The queries favour readability
over scalability, and the tests compare the Spark jobs' output against them. They expect the raw
tables to be registered as views of the same name, and use day numbers rather than dates.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def render_definition(name: str, **substitutions: str) -> str:
    """Render the query in ``<name>.sql`` with the shared views prepended as CTEs.

    Each ``$placeholder`` resolves from ``substitutions``, falling back to the file of that name.
    """
    return with_shared_views(_render_template(name, substitutions))


def with_shared_views(statement: str) -> str:
    return (
        f"WITH\n{_render_template('shared_views', {})}\nSELECT * FROM (\n{statement})"
    )


def is_defined(name: str) -> bool:
    return _find_sql_file(name) is not None


def _find_sql_file(name: str) -> Path | None:
    return next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)


def _render_template(name: str, substitutions: dict[str, str]) -> str:
    path = _find_sql_file(name)
    if path is None:
        raise LookupError(f"no SQL file or value named {name!r}")
    template = Template(path.read_text(encoding="utf-8"))
    includes = {
        key: _render_template(key, substitutions)
        for key in template.get_identifiers()
        if key not in substitutions
    }
    return template.substitute({**substitutions, **includes})
