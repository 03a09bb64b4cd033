"""Reading, conforming and registering the clickstream tables.

Tables are conformed to their declared schemas by name: a declared column
that is missing becomes NULL, and a stored value that does not fit its
declared type becomes NULL (``try_cast``) instead of failing the job.  When
the stored type already matches, the cast is a no-op and Catalyst still sees
a plain column, so filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.sources.schemas import (
    ACTION_SCHEMA,
    PACKED_RECORD_SCHEMA,
    PRODUCT_SCHEMA,
    TASK_SCHEMA,
    USER_CHANGE_SCHEMA,
    USER_SCHEMA,
)

# Table names, as registered in the catalog and as file names in a folder.
ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
TASKS = "analysis_task"
USER_CHANGES = "user_profile_changes"
PACKED_RECORDS = "packed_session_records"

DECLARED_SCHEMAS: dict[str, StructType] = {
    ACTIONS: ACTION_SCHEMA,
    USERS: USER_SCHEMA,
    PRODUCTS: PRODUCT_SCHEMA,
    TASKS: TASK_SCHEMA,
    USER_CHANGES: USER_CHANGE_SCHEMA,
    PACKED_RECORDS: PACKED_RECORD_SCHEMA,
}


def _conformed(df: DataFrame, name: str, dtype) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(dtype).alias(name)
    if df.schema[name].dataType == dtype:
        return F.col(name)
    return F.col(name).try_cast(dtype).alias(name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` in declared order."""
    return df.select(*[_conformed(df, f.name, f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder (possibly partitioned) and conform it."""
    return conform(spark.read.parquet(path), schema)


_ATTRIBUTES = {
    ACTIONS: "actions",
    USERS: "users",
    PRODUCTS: "products",
    TASKS: "tasks",
    USER_CHANGES: "user_changes",
    PACKED_RECORDS: "packed_records",
}


class ClickstreamTables:
    """The tables a job reads, conformed to their declared schemas.

    Tables can be given as DataFrames or resolved on first use from a folder
    or the catalog, so a job touches only the tables it reads.  A table that
    is neither given nor found is ``None``; :meth:`require` raises for it.
    """

    def __init__(
        self,
        actions: DataFrame | None = None,
        users: DataFrame | None = None,
        products: DataFrame | None = None,
        tasks: DataFrame | None = None,
        user_changes: DataFrame | None = None,
        packed_records: DataFrame | None = None,
        resolve=None,
    ):
        self._given = {
            ACTIONS: actions,
            USERS: users,
            PRODUCTS: products,
            TASKS: tasks,
            USER_CHANGES: user_changes,
            PACKED_RECORDS: packed_records,
        }
        self._resolve = resolve

    def _table(self, name: str) -> DataFrame | None:
        if self._given[name] is None and self._resolve is not None:
            self._given[name] = self._resolve(name)
        return self._given[name]

    actions = property(lambda self: self._table(ACTIONS))
    users = property(lambda self: self._table(USERS))
    products = property(lambda self: self._table(PRODUCTS))
    tasks = property(lambda self: self._table(TASKS))
    user_changes = property(lambda self: self._table(USER_CHANGES))
    packed_records = property(lambda self: self._table(PACKED_RECORDS))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ClickstreamTables":
        """Tables read from ``<folder>/<table>.parquet`` (a file or a folder of parts)."""

        def resolve(name: str) -> DataFrame | None:
            return _optional(spark, f"{folder.rstrip('/')}/{name}.parquet", DECLARED_SCHEMAS[name])

        return cls(resolve=resolve)

    @classmethod
    def from_catalog(cls, spark: SparkSession) -> "ClickstreamTables":
        """Tables resolved by name in the session's catalog."""

        def resolve(name: str) -> DataFrame | None:
            if not spark.catalog.tableExists(name):
                return None
            return conform(spark.table(name), DECLARED_SCHEMAS[name])

        return cls(resolve=resolve)

    def require(self, name: str) -> DataFrame:
        if name not in _ATTRIBUTES:
            raise ValueError(f"unknown table: {name}")
        df = self._table(name)
        if df is None:
            raise ValueError(f"table {name} is not available")
        return df


def _optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return read_table(spark, path, schema)
    except Exception as exc:
        # A table that is absent is None; any other failure is raised.
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def register_tables(tables: ClickstreamTables) -> DataFrame:
    """Register the action, user and product tables under their names.

    Returns the conformed action table, as registered.
    """
    tables.actions.createOrReplaceTempView(ACTIONS)
    tables.users.createOrReplaceTempView(USERS)
    if tables.products is not None:
        tables.products.createOrReplaceTempView(PRODUCTS)
    return tables.actions.sparkSession.table(ACTIONS)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Resolve ``name`` in the session catalog and return the whole table.

    An unknown name raises ``ValueError``.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"unknown table: {name}")
    return spark.table(name)


def user_scan(users: DataFrame) -> DataFrame:
    """The whole user dimension, keyed by ``user_id``; repeated rows are kept."""
    return users.select(*USER_SCHEMA.fieldNames())
