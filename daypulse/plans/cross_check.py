"""DuckDB statements that state what some jobs return, used to cross-check them.

Each ``<job>.sql`` file beside the job modules is one SELECT over the landed
tables (registered as views under their table names). Statements may use
the shared definitions in ``typed_inputs.sql`` (typed start-ups, events,
orders and collector requests), which ``statement`` prepends as a WITH
clause.
"""

from __future__ import annotations

from importlib import resources


SHARED = "typed_inputs.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != SHARED
    )


def with_definitions(select: str) -> str:
    """``select`` preceded by the shared definitions as a WITH clause."""
    common = "\n".join(ln for ln in _read(SHARED).splitlines() if not ln.startswith("--"))
    return "WITH " + common + "\n" + select


def statement(job: str) -> str:
    """The complete DuckDB statement for ``job``."""
    return with_definitions(_read(f"{job}.sql"))
