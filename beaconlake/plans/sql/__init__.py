"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

The queries are written for clarity rather than scale. The tests compare each plan with its reference query.
"""

from importlib.resources import files

_DEFINITIONS = "definitions"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    stems = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(stem for stem in stems if stem != _DEFINITIONS)


def with_definitions(query: str) -> str:
    """Wrap ``query`` in a complete statement with the shared definitions, such as ``readings`` and ``fixes``."""
    return f"{_read_sql(_DEFINITIONS)}SELECT * FROM (\n{query}\n)"


def statement(plan_name: str) -> str:
    """Return the reference SQL statement for ``plan_name``."""
    return with_definitions(_read_sql(plan_name))
