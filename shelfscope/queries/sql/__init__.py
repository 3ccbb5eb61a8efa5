"""Independent DuckDB reference SQL for each query, which the tests compare against the Spark results.

Each file is named after the table it computes. ``{{ other }}`` references the table defined in another file, and
``{{ macro(first ;; second) }}`` expands to an expression from ``macros.py``.
"""

import re
from importlib import resources

from shelfscope.queries.sql.macros import MACROS

_TABLE_REF_PATTERN = re.compile(r"\{\{ (\w+) \}\}")
_INNERMOST_MACRO_PATTERN = re.compile(
    r"\{\{ (\w+)\(((?:(?!\{\{).)*?)\) \}\}", re.DOTALL
)


def names() -> list[str]:
    """Return the sorted names of the tables that have a SQL template."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in resources.files(__name__).iterdir()
        if ".sql" in file.name
    )


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each direct or transitive table dependency to its SQL template, in topological order."""
    dependencies = {}
    for name in _TABLE_REF_PATTERN.findall(sql):
        dependencies |= _resolve_dependencies(_read_sql(name)) | {name: _read_sql(name)}
    return dependencies


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(" ;; ")
    return (
        "("
        + re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            MACROS[call[1]],
        )
        + ")"
    )


def render_sql(sql: str) -> str:
    """Render a template as a self-contained statement, inlining dependencies as CTEs and expanding macros."""
    ctes = ",\n".join(
        f"{name} AS (\n{source})"
        for name, source in {**_resolve_dependencies(sql), "result": sql}.items()
    )
    sql, num_replacements = (
        _TABLE_REF_PATTERN.sub(r"\1", f"WITH {ctes}\nSELECT * FROM result"),
        1,
    )
    while num_replacements:
        sql, num_replacements = _INNERMOST_MACRO_PATTERN.subn(_expand_macro, sql)
    return sql


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for the named table."""
    return render_sql(_read_sql(name))
