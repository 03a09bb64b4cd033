"""Small tables built in tests, conformed to the declared schemas."""

from __future__ import annotations

from sessionlens.sources.schemas import ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA
from sessionlens.sources.tables import ClickstreamTables


def actions(spark, rows: list[dict]):
    names = ACTION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ACTION_SCHEMA)


def users(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, USER_SCHEMA)


def tasks(spark, params: dict[int, str | None]):
    rows = [(tid, f"task {tid}", None, None, None, "session_stat", "created", p) for tid, p in params.items()]
    return spark.createDataFrame(rows, TASK_SCHEMA)


def tables(spark, action_rows, user_rows, task_params=None) -> ClickstreamTables:
    return ClickstreamTables(
        actions=actions(spark, action_rows),
        users=users(spark, user_rows),
        tasks=tasks(spark, task_params) if task_params else None,
    )
