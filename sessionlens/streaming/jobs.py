"""Structured Streaming versions of ingestion, session summary and reports.

The action log arrives as files; every stream reads them with the declared
schema and records its progress in a checkpoint folder, so a restart after a
stop resumes where it left off and each input row is written exactly once.

No stream drops late rows: sessions and hours stay open for as long as rows
may arrive.  To keep that from turning into unbounded state, the session,
report and hourly streams hold no streaming state at all.  Each micro-batch
appends *partial* aggregates into a table partitioned by ``batch_id`` and
write attempt.  A batch replayed after a failure computes the same rows and
appends them as another attempt; readers keep one finished attempt per batch, so each
input row counts once and nothing stored is ever deleted.  Readers merge the
partials, which are all mergeable (min, max, sum, set union), so the merged
table equals the batch computation over every row consumed so far.
``compact_sessions`` and ``compact_hourly_counts`` fold the partials of past
batches into one table, bounding the work of readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.functions.criteria import Criteria
from sessionlens.functions.times import parse_action_time
from sessionlens.operators.actions import quarantine_actions, typed_actions
from sessionlens.operators.activity import action_kind_counts
from sessionlens.operators.categories import ORDER, PAY, product_mentions
from sessionlens.operators.filters import filter_sessions
from sessionlens.operators.report import session_ratio_report
from sessionlens.operators.sessions import merge_partials, partial_summary, session_profiles
from sessionlens.sources.schemas import ACTION_COLUMNS, ACTION_SCHEMA
from sessionlens.sources.sinks import read_parquet_if_exists, run_id


def action_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """The action log under ``source`` as a stream of appended Parquet files, at most one of the two limits set.

    Limits only decide where one micro-batch ends and the next begins; every file is read.
    """
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(source)


def _run(writer, available_now: bool, timeout: float | None):
    """Start a stream; with ``available_now`` consume what is there, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
    return query


def _finished(path: str) -> str:
    """Where the finished attempts of the partials at ``path`` are listed."""
    return f"{path.rstrip('/')}-finished"


#: Batch number of compacted partials; those of streams begin at 0.
COMPACTED = -1


def _write_partial(df: DataFrame, path: str, batch_id: int, *keys: str) -> None:
    """Append one micro-batch's rows as a new attempt of that batch, split by ``keys``, then list the attempt as finished."""
    attempt = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(run_id())}
    df.withColumns(attempt).write.mode("append").partitionBy("batch_id", "attempt", *keys).parquet(path)
    df.sparkSession.range(1).select(*[c.alias(n) for n, c in attempt.items()]).write.mode("append").parquet(_finished(path))


def read_partials(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The rows of one finished attempt per micro-batch.

    Finished attempts of a batch are equal; one that a stop cut short is not
    listed, so its rows never stand in for the whole batch.  With ``schema``
    a table without rows, or without any batch yet, reads as empty.
    """
    finished = read_parquet_if_exists(spark, _finished(path))
    if schema is not None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = StructType([f for f in declared if f.name not in ("batch_id", "attempt")]).add("batch_id", "long").add("attempt", "string")
        if finished is None:
            return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    first = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch_id", "attempt"], "left_semi")


# ---------------------------------------------------------------------------
# Ingestion


def stream_ingest_actions(
    stream: DataFrame,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Ingest a stream of raw action files into the typed and quarantine tables.

    Two file sinks: typed rows partitioned by log date, rejected rows with
    their reason.  The file sink's own log makes each commit exactly once,
    and rows are written under their stored date however late they arrive.
    Each task sorts its rows to write them, so a day's rows are dealt to
    sixteen tasks rather than left with the task that read their file.  Rows of
    one session and hour stay together, as such rows take less space.
    """
    share = F.pmod(F.xxhash64("session_id", F.date_trunc("hour", "action_time")), F.lit(16))
    typed = (
        typed_actions(stream)
        .repartition("date", share)
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("path", typed_path)
        .option("checkpointLocation", f"{checkpoint}/typed")
    )
    rejected = (
        quarantine_actions(stream)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    return [_run(typed, available_now, timeout), _run(rejected, available_now, timeout)]


# ---------------------------------------------------------------------------
# Session summary


def partial_sessions(actions: DataFrame) -> DataFrame:
    """Mergeable per-session aggregates of one micro-batch."""
    return partial_summary(actions, ("session_id",))


def merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Merge the partials of all batches into one summary row per session."""
    return merge_partials(partials, ("session_id",))


def read_stream_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The current session summary table kept by :func:`stream_session_summary`."""
    schema = partial_sessions(spark.createDataFrame([], ACTION_SCHEMA)).schema
    return merge_partial_sessions(read_partials(spark, path, schema).drop("batch_id", "attempt"))


def stream_session_summary(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, timeout: float | None = None
):
    """Keep a session summary table current as action rows stream in.

    Each micro-batch upserts the sessions it touches as partial rows; late
    and out-of-order rows update their session like any other.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_partial(partial_sessions(batch), path, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def compact_sessions(spark: SparkSession, path: str, into: str) -> DataFrame:
    """Fold all partials of ``path`` into one partial per session, written to ``into``."""
    merged = read_stream_sessions(spark, path).drop("visit_length")
    _write_partial(merged, into, COMPACTED)
    return read_stream_sessions(spark, into)


# ---------------------------------------------------------------------------
# Task report


def stream_task_report(
    stream: DataFrame,
    users: DataFrame,
    criteria: Criteria,
    task_id: int,
    sessions_path: str,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Maintain one task's report row over the streaming action log.

    Each micro-batch upserts the partial sessions of the rows in the task's
    date range, then replaces the report row with the one computed from the
    merged sessions joined to the static user table.
    """
    if not criteria.start_date:
        raise ValueError("a task needs a start date")
    in_range = F.col("date") >= F.lit(criteria.start_date)
    if criteria.end_date:
        in_range = in_range & (F.col("date") <= F.lit(criteria.end_date))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_batch = batch.where(in_range)
        _write_partial(partial_sessions(in_batch), sessions_path, batch_id)
        if read_parquet_if_exists(spark, sessions_path) is None:
            # Nothing in the task's range has arrived yet: report no sessions.
            sessions = merge_partial_sessions(partial_sessions(in_batch.limit(0)))
        else:
            sessions = read_stream_sessions(spark, sessions_path)
        selected = filter_sessions(session_profiles(sessions, users), criteria)
        _write_partial(session_ratio_report(selected, task_id), report_path, batch_id)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def read_stream_report(spark: SparkSession, path: str) -> DataFrame:
    """The current report row kept by :func:`stream_task_report`: that of the latest batch."""
    rows = read_partials(spark, path)
    latest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, "batch_id", "left_semi").drop("batch_id", "attempt")


# ---------------------------------------------------------------------------
# Hourly counts


HOURLY_COUNTS = "hour_start timestamp, actions bigint, searches bigint, clicks bigint, orders bigint, payments bigint"
HOURLY_PAIRS = "hour_start timestamp, kind string, value string"


def stream_hourly_counts(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, timeout: float | None = None
):
    """Count actions per hour of action time as the log streams in.

    Rows count in their own hour whenever they arrive.  Per batch, additive
    counts go to ``<path>/counts`` and the batch's distinct (hour, session)
    and (hour, user) pairs to ``<path>/pairs``; readers count distinct pairs.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("hour_start", F.date_trunc("hour", parse_action_time("action_time"))).where(
            F.col("hour_start").isNotNull()
        )
        _write_partial(timed.groupBy("hour_start").agg(*action_kind_counts()), f"{path}/counts", batch_id)
        pairs = timed.select(
            "hour_start",
            F.explode(
                F.array(
                    F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("value")),
                    F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("value")),
                )
            ).alias("p"),
        ).select("hour_start", "p.kind", "p.value")
        _write_partial(pairs.where(F.col("value").isNotNull()).distinct(), f"{path}/pairs", batch_id)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def read_stream_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The hourly counts kept by :func:`stream_hourly_counts`."""
    counts = read_partials(spark, f"{path}/counts", HOURLY_COUNTS).groupBy("hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("actions", "searches", "clicks", "orders", "payments")]
    )
    distinct = (
        read_partials(spark, f"{path}/pairs", HOURLY_PAIRS)
        .select("hour_start", "kind", "value")
        .distinct()
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("kind") == "session").alias("sessions"),
            F.count_if(F.col("kind") == "user").alias("users"),
        )
    )
    joined = counts.join(distinct, "hour_start", "left").na.fill(0, ["sessions", "users"])
    return joined.select("hour_start", "actions", "sessions", "users", "searches", "clicks", "orders", "payments")


def compact_hourly_counts(spark: SparkSession, path: str, into: str) -> DataFrame:
    """Fold the hourly partials of ``path`` into one batch at ``into`` and read it back."""
    counts = read_partials(spark, f"{path}/counts").groupBy("hour_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("actions", "searches", "clicks", "orders", "payments")]
    )
    pairs = read_partials(spark, f"{path}/pairs").select("hour_start", "kind", "value").distinct()
    _write_partial(counts, f"{into}/counts", COMPACTED)
    _write_partial(pairs, f"{into}/pairs", COMPACTED)
    return read_stream_hourly_counts(spark, into)


# ---------------------------------------------------------------------------
# Unpaid orders

SHOPPING_EVENTS = "user_id bigint, product_id bigint, kind string, t timestamp, day date"
LOG_TIMES = "latest timestamp"
ALERTS = "user_id bigint, product_id bigint, order_time timestamp, alert_time timestamp, is_open boolean"
_ORDER_KEY = ["user_id", "product_id", "order_time"]


def stream_unpaid_alerts(
    stream: DataFrame, path: str, checkpoint: str, wait: int = 1800, available_now: bool = True, timeout: float | None = None
):
    """Raise an alert for each order that its user has not paid for ``wait`` seconds later.

    The log's clock is its latest action time so far.  Each micro-batch stores
    its orders and payments by day under ``<path>/events`` and appends to
    ``<path>/alerts`` what changed: alerts opened because the clock reached
    them or a late order came in, and alerts closed by a late payment.  Only
    the days that the batch or the clock touches are read again.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.withColumn("t", parse_action_time("action_time")).where("t IS NOT NULL")
        bought = product_mentions(timed.where("user_id IS NOT NULL"), "user_id", "t").where(F.col("kind").isin(ORDER, PAY))
        _write_partial(bought.distinct().withColumn("day", F.to_date("t")), f"{path}/events", batch_id, "day")
        _write_partial(timed.agg(F.max("t").alias("latest")), f"{path}/clock", batch_id)

        past = F.when(F.col("batch_id") < batch_id, F.col("latest"))
        clock = read_partials(spark, f"{path}/clock", LOG_TIMES).where(F.col("batch_id") <= batch_id).agg(F.max(past).alias("before"), F.max("latest").alias("now"))
        events = read_partials(spark, f"{path}/events", SHOPPING_EVENTS).where(F.col("batch_id") <= batch_id)
        new = events.where(F.col("batch_id") == batch_id)

        later = F.make_dt_interval(secs=F.lit(wait))
        around = new.select(F.explode(F.array(F.to_date(F.col("t") - later), "day", F.to_date(F.col("t") + later))).alias("day"))
        since = F.coalesce(F.col("before") - later, F.lit("1900-01-01").cast("timestamp"))
        due = clock.where("now IS NOT NULL").select(since.cast("date").alias("first"), F.to_date("now").alias("last"))
        # Days are few, so the driver can name the partitions to read.
        stored_days = events.select("day").distinct()
        touched = stored_days.join(F.broadcast(due), F.col("day").between(F.col("first"), F.col("last"))).select("day").union(around).distinct()
        days = [r.day for r in touched.collect()]

        following = Window.partitionBy("user_id", "product_id").orderBy(F.unix_seconds("t")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
        paid = F.min(F.when(F.col("kind") == PAY, F.col("t"))).over(following)
        alert_time = F.col("t") + later
        orders = events.where(F.col("day").isin(days)).withColumn("paid", paid).where(F.col("kind") == ORDER)
        # An order can be judged if all days on which it may have been paid are read.
        judged = orders.where(alert_time.cast("date").isin(days)).crossJoin(F.broadcast(clock)).where(alert_time <= F.col("now"))
        is_open = F.coalesce(F.col("paid") > alert_time, F.lit(True))
        current = judged.select("user_id", "product_id", F.col("t").alias("order_time"), alert_time.alias("alert_time"), is_open.alias("is_open")).distinct()
        earlier = _latest_alerts(read_partials(spark, f"{path}/alerts", ALERTS).where(F.col("batch_id") < batch_id))
        was_open = earlier.select(*_ORDER_KEY, F.col("is_open").alias("was_open"))
        changed = current.join(was_open, _ORDER_KEY, "left").where(F.col("is_open") != F.coalesce("was_open", F.lit(False)))
        _write_partial(changed.drop("was_open"), f"{path}/alerts", batch_id)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def _latest_alerts(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_ORDER_KEY).agg(*[F.max_by(c, "batch_id").alias(c) for c in ("alert_time", "is_open")])


def read_unpaid_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that are open now: ``user_id, product_id, order_time, alert_time``."""
    return _latest_alerts(read_partials(spark, f"{path}/alerts", ALERTS)).where("is_open").drop("is_open")


def read_ingested(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed table written by :func:`stream_ingest_actions` (committed files only)."""
    from sessionlens.sources.schemas import INGESTED_ACTION_SCHEMA

    return spark.read.schema(INGESTED_ACTION_SCHEMA).parquet(typed_path).select(*ACTION_COLUMNS)
