"""SQL statements of what the jobs return, for the jobs whose whole result SQL can state.

Each ``<query>.sql`` file beside this module computes, over tables
registered under their own names, what the query of the same name in
:mod:`sessionlens.jobs` returns with its default parameters.  The files are
written for DuckDB and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Every statement, by the name of the job it describes."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
