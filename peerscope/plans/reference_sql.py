"""DuckDB statements that state independently what each job returns.

Each job with a fixed result has a ``<job>.sql`` file beside this module: a final SELECT,
optionally preceded by extra ``name AS (...)`` definitions.  ``statement`` prefixes the
shared definitions of ``scope_tables.sql`` and ``warehouse_views.sql`` (scope FL, GA) to form one runnable statement
over views named after the data tables.  Columns a job leaves free (surrogate ids, build
times) are absent from its statement.
"""

from __future__ import annotations

from importlib import resources

# Shared definitions prefixed to every statement: the scoped lines, dimensions and rules,
# then the scoring views over the audited warehouse.
SHARED = ("scope_tables", "warehouse_views")


def _text(name: str) -> str:
    return resources.files("peerscope.plans").joinpath(f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    files = resources.files("peerscope.plans").iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in names if n not in SHARED]


def statement(name: str) -> str:
    return compose(_text(name))


def compose(body_text: str) -> str:
    """One runnable statement from a job's SELECT (with optional extra definitions)."""
    body = body_text.strip()
    shared = ",\n".join(
        "\n".join(line for line in _text(part).splitlines() if not line.startswith("--")).strip()
        for part in SHARED)
    if body.upper().startswith("SELECT"):
        return f"WITH {shared}\n{body}"
    return f"WITH {shared},\n{body}"
