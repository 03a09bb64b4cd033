"""Writers and database access: report sinks, stored tables and JDBC.

Report rows are appended, never merged: a rerun of a task appends another
row, as the report table is an audit log of runs.  Every writer raises on a
failed write (Spark's writers do; nothing here swallows an error).

Folders for stored intermediate tables come from the session's
``spark.checkpoint.dir``: on a cluster that is a shared, fault-tolerant file
system, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Spark's setting that removes a query's shuffle files once the query has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that :func:`stored` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (a single
    machine, as in tests), a fresh temporary folder is created and set; on a
    cluster an unset setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    folder = tempfile.mkdtemp(prefix="sessionlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_folder(spark)}/sessionlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: later steps read files on shared storage, so the
    loss of an executor never repeats the work before this point.  Nothing
    needs the shuffles behind the table again, so Spark drops their files as
    soon as it is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once their successors are stored.

    Only such tables can be deleted: any other raises ``KeyError``.  What was
    derived from them and not stored can no longer be read.
    """
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_id() -> str:
    """A new version label, sortable by creation time and unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def append_version(df: DataFrame, path: str, keys: tuple[str, ...] = (), version: str | None = None) -> str:
    """Append ``df`` to ``path`` as a new version, partitioned by ``keys`` and ``run_id``.

    Nothing already stored is touched: a rerun adds a newer version, and
    :func:`latest_versions` shows readers only the newest one of each key.
    Returns the version label.
    """
    label = version or run_id()
    df.withColumn("run_id", F.lit(label)).write.mode("append").partitionBy(*keys, "run_id").parquet(path)
    return label


def latest_versions(stored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The rows of the newest stored version of each key (all keys together when none).

    The newest version per key is an aggregate over partition values only, and
    the semi join lets the scan skip every older version's files.  There is one
    such version per stored partition, so they are broadcast: joined by
    shuffling, all rows of a partition would meet in one task.
    """
    newest = stored.groupBy(*keys).agg(F.max("run_id").alias("run_id"))
    return stored.join(F.broadcast(newest), [*keys, "run_id"], "left_semi")


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when no rows were written there yet.

    A folder that only empty writes touched holds no data file, so it counts
    as not written.
    """
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def read_if_exists(spark: SparkSession, target: ParquetTarget | JdbcTarget) -> DataFrame | None:
    """The rows of a report table, or ``None`` when it is a Parquet folder without any yet."""
    return read_parquet_if_exists(spark, target.path) if isinstance(target, ParquetTarget) else target.read(spark)


def renamed(df: DataFrame, column_map: dict[str, str] | None) -> DataFrame:
    """Rename columns to the target's names; unmapped columns keep theirs."""
    if not column_map:
        return df
    return df.select(*[F.col(c).alias(column_map.get(c, c)) for c in df.columns])


@dataclass(frozen=True)
class ParquetTarget:
    """A Parquet folder that report rows are appended to."""

    path: str
    column_map: dict[str, str] | None = None

    def append(self, df: DataFrame) -> None:
        renamed(df, self.column_map).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class JdbcTarget:
    """A database table that report rows are appended to.

    ``properties`` carry the user, password and driver class.  String columns
    can be declared through ``column_types`` (``createTableColumnTypes``) so a
    new table gets ``VARCHAR`` rather than a large-object type.
    """

    url: str
    table: str = "session_aggr_stat"
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    column_map: dict[str, str] | None = None
    column_types: str | None = None
    batch_size: int = 1000

    def append(self, df: DataFrame) -> None:
        writer = renamed(df, self.column_map).write.mode("append").option("batchsize", str(self.batch_size))
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, self.table, properties=self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


def stats_sink(report: DataFrame, target: ParquetTarget | JdbcTarget) -> DataFrame:
    """Append report rows to ``target`` and return the whole target table read back."""
    target.append(report)
    return target.read(report.sparkSession)


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    condition: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, with ``condition`` evaluated by the database.

    The condition is given to the database as its WHERE clause through the
    ``dbtable`` subquery, so only matching rows cross the network.  With a
    numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` parallel range queries.
    """
    source = table if not condition else f"(SELECT * FROM {table} WHERE {condition}) filtered"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def jdbc_batch_write(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    num_connections: int | None = None,
) -> None:
    """Append every row of ``df`` to a database table in batches of ``batch_size``.

    Each partition opens one connection and commits its own batches;
    ``num_connections`` caps the parallelism the database sees.  A missing
    table is created; rows already in the table are left alone.
    """
    out = df if num_connections is None else df.repartition(num_connections)
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
