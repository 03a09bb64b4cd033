"""Report tasks: lookup, decoding of their JSON criteria and validation.

The task table is a small control table (one row per report request).  Only
the criteria of the task being run are brought to the driver, where they are
folded into the report's plan as literals; everything else stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sessionlens.functions.criteria import PARAM_KEYS, Criteria, decoded_criteria, invalid_reason


class TaskError(ValueError):
    """A task is absent or its criteria cannot drive a report."""


def task_params(tasks: DataFrame) -> DataFrame:
    """Every task's criteria as typed columns, with ``valid``.

    ``valid`` holds when the JSON parses as an object, ``startDate`` is set
    and every set age bound is an integer.  Invalid tasks still show what
    could be decoded (a bad age bound is NULL).
    """
    param = F.col("task_param")
    decoded = decoded_criteria(param)
    return tasks.select(
        "task_id",
        invalid_reason(param).isNull().alias("valid"),
        *[decoded[name].alias(name) for name in PARAM_KEYS],
    )


def invalid_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks whose criteria cannot drive a report, with the first reason that applies.

    Reasons, in order: ``missing_param``, ``unparseable_param``,
    ``missing_start_date``, ``bad_age``.
    """
    return tasks.select("task_id", invalid_reason(F.col("task_param")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_task_criteria(tasks: DataFrame) -> DataFrame:
    """Decoded criteria of the valid tasks only."""
    return task_params(tasks).where("valid").drop("valid")


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The task row with this id, all columns unchanged.

    The equality reaches the source (Parquet statistics or the database's
    WHERE clause).  Use :func:`fetch_task` when a missing task must raise.
    """
    return tasks.where(F.col("task_id") == F.lit(task_id).cast("bigint")).limit(1)


def fetch_task(tasks: DataFrame, task_id: int) -> Row:
    """The task row with this id; raises :class:`TaskError` when there is none."""
    rows = task_lookup(tasks, task_id).collect()
    if not rows:
        raise TaskError(f"no task with id {task_id}")
    return rows[0]


def task_criteria(tasks: DataFrame, task_id: int) -> Criteria:
    """Decode one task's criteria; only this task's row reaches the driver.

    Raises :class:`TaskError` for an absent task or invalid criteria.
    """
    param = F.col("task_param")
    decoded = decoded_criteria(param)
    rows = (
        task_lookup(tasks, task_id)
        .select(invalid_reason(param).alias("reason"), *[decoded[name].alias(name) for name in PARAM_KEYS])
        .collect()
    )
    if not rows:
        raise TaskError(f"no task with id {task_id}")
    row = rows[0]
    if row["reason"] is not None:
        raise TaskError(f"task {task_id} has invalid criteria: {row['reason']}")
    return Criteria.from_row(row)
