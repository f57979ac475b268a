"""Reference implementations of the queries in plain DuckDB SQL.

Next to each query's code is a `.sql` file of the same name that expresses the same logic as
directly as possible, without regard for scalability; the tests compare the two. A file can select
from any other file by name and use the macros in `shorthands.sql`. Timestamps are in UTC.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.glob("*/**/*.sql")}


@cache
def _load_macros() -> dict[str, str]:
    text = (_PACKAGE / "shorthands.sql").read_text(encoding="utf-8")
    return dict(part.strip().split("\n", 1) for part in text.split("\n-- $")[1:])


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"\$(\w+)\(([^()]*)\)",
        lambda match: _expand_macros(_load_macros()[match[1]].replace("@", match[2])),
        sql,
    )


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def resolve_sql_dependencies(sql: str) -> str:
    """Prepend the definitions a SELECT depends on as CTEs, so it needs only the input tables."""
    dependencies: dict[str, str] = {}

    def resolve(text: str) -> str:
        text = _expand_macros(text)
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if has_definition(name) and name not in dependencies:
                dependencies[name] = resolve(_files()[name].read_text(encoding="utf-8"))
        return text

    statement = resolve(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\n{statement}" if dependencies else statement


def get_definition_sql(name: str) -> str:
    """Return the named definition as one statement over views named after the input tables."""
    return resolve_sql_dependencies(f"SELECT * FROM {name}")
