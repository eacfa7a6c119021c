"""Streaming jobs over viewing sessions that land as new files.

All queries read the landed sessions as a file stream with the declared
schema, keep their progress in a checkpoint folder and write Parquet
sinks, whose commit log makes every row visible exactly once, also after a
restart from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelflow.functions import utc_hour_start
from reelflow.operators import enrich_with_runtime
from reelflow.operators.tables import empty_frame
from reelflow.plans.catalog import SESSION_TUPLE, normalize_movies
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed, schemas, stream_landed
from reelflow.workspace import new_run_dir, path_exists

STREAMS = schemas.STREAMS
FIRST_LANDINGS = schemas.VIEWING_SESSIONS
HOURLY = schemas.HOURLY_VIEWING
LATE_AFTER = dt.timedelta(hours=24)
WINDOW = dt.timedelta(hours=1)


def start_parquet_sink(frame: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start appending ``frame`` to a Parquet sink with its checkpoint: once
    over everything available (``available_now``), or every 10 seconds."""
    writer = frame.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Committed rows of a Parquet sink (empty when nothing was committed)."""
    if not path_exists(spark, sink):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(sink)


# Enrichment.


def enrich_session_stream(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Streaming sessions joined to the static normalised catalog, exactly as
    the batch enrichment: a stateless stream-static join."""
    return enrich_with_runtime(sessions, movies)


def start_enrich_sessions(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append enriched sessions to the streams sink as new files land."""
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    sessions = stream_landed(spark, source_dir, "viewing_sessions", max_files_per_trigger)
    return start_parquet_sink(enrich_session_stream(sessions, movies), sink, checkpoint, available_now)


# De-duplication.


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keyed state that grows with every distinct key ever seen belongs in
    RocksDB (on local disk, checkpointed to the shared folder), not in the
    executor heap.  Set for the session when another provider is in use;
    it applies to queries started afterwards."""
    if "RocksDB" not in (spark.conf.get(STATE_PROVIDER_KEY, "") or ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


#: Groups in which the copies of one micro-batch meet.
COPY_GROUPS = 1_024


def _first_landings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each session tuple of ``batches`` once, with its earliest landing."""
    earliest = []
    for batch in batches:
        sessions = pa.concat_tables([*earliest, pa.Table.from_batches([batch])])
        reduced = sessions.group_by(SESSION_TUPLE, use_threads=False).aggregate([("ingested_at", "min")])
        earliest = [reduced.rename_columns([*SESSION_TUPLE, "ingested_at"])]
    for table in earliest:
        yield from table.to_batches()


def dedupe_session_stream(sessions: DataFrame) -> DataFrame:
    """Emit each distinct session tuple (NULL equal to NULL) once, with the
    earliest landing of its copies; later copies are dropped.

    Copies landing in the same micro-batch are reduced to the earliest one,
    many tuples at a time, so the result does not depend on micro-batch
    boundaries.  Spark's own de-duplication then keeps every tuple ever seen
    in the RocksDB state store (see ``use_rocksdb_state_store``).
    """
    use_rocksdb_state_store(sessions.sparkSession)
    group = F.pmod(F.hash(*SESSION_TUPLE), F.lit(COPY_GROUPS))
    landed = sessions.select(*FIRST_LANDINGS.fieldNames()).groupBy(group.alias("copy_group"))
    return landed.applyInArrow(_first_landings, FIRST_LANDINGS).dropDuplicates(SESSION_TUPLE)


# Hourly totals with late-data cut-off.


def _hourly_processor():
    window, late_after = WINDOW, LATE_AFTER

    class HourlyTotals(StatefulProcessor):
        """Per hour window: running totals, the window's viewers as an
        append-only list, and an event-time timer at the window's close."""

        def init(self, handle):
            self.handle = handle
            self.totals = handle.getValueState(
                "totals", StructType([StructField("sessions", LongType(), True), StructField("watch_minutes", LongType(), True)])
            )
            self.viewers = handle.getListState("viewers", StructType([StructField("user_email", StringType(), True)]))

        def handleInputRows(self, key, rows, timerValues):
            window_start = key[0]
            current = self.totals.get()
            first = current is None
            sessions, minutes = (0, None) if first else current
            emails = set()
            for row in rows:
                sessions += 1
                if row["watch_duration_mins"] is not None:
                    minutes = (minutes or 0) + row["watch_duration_mins"]
                if row["user_email"] is not None:
                    emails.add(row["user_email"])
            self.totals.update((sessions, minutes))
            if emails:
                self.viewers.appendList([(email,) for email in emails])
            if first:
                close = window_start + window + late_after
                self.handle.registerTimer(int(close.timestamp() * 1000))
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            sessions, minutes = self.totals.get()
            viewers = len({value[0] for value in self.viewers.get()})
            self.totals.clear()
            self.viewers.clear()
            yield Row(window_start=key[0], sessions=sessions, watch_minutes=minutes, viewers=viewers)

        def close(self):
            pass

    return HourlyTotals()


def hourly_viewing_stream(enriched: DataFrame) -> DataFrame:
    """Hourly totals by session start.  A row counts only when it lands
    before its window's end plus 24 hours; a window is emitted once the
    landing-time watermark passes that point, when it can no longer change.

    The cut-off is a row-level test on landing time, and rows may land up to
    an hour out of order, so the result does not depend on how rows are cut
    into micro-batches.  Each window keeps its viewers as an append-only
    list in the RocksDB state store (each micro-batch appends the window's
    new e-mails in one call) and counts them once, when the window closes,
    so viewer counts are exact and no state value is rewritten whole.
    """
    use_rocksdb_state_store(enriched.sparkSession)
    window_start = utc_hour_start(F.col("start_at"))
    close = window_start + F.expr("INTERVAL 25 HOURS")
    counted = (
        enriched.withWatermark("ingested_at", "1 hour")
        .withColumn("window_start", window_start)
        .where(F.col("ingested_at") < close)
        .select("window_start", "user_email", "watch_duration_mins", "ingested_at")
    )
    return counted.groupBy("window_start").transformWithState(
        _hourly_processor(), outputStructType=HOURLY, outputMode="Append", timeMode="EventTime"
    )


def enriched_with_landing(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Enriched sessions (matched to the catalog, whole minutes watched)
    that keep their landing time."""
    return enrich_with_runtime(sessions, movies, session_columns=["ingested_at"])


def open_hourly_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the query's state: totals so far, not final."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return empty_frame(spark, HOURLY)
    reader = spark.read.format("statestore")
    totals = reader.option("stateVarName", "totals").load(checkpoint).select(
        F.col("key.window_start").alias("window_start"),
        F.col("value.sessions").alias("sessions"),
        F.col("value.watch_minutes").alias("watch_minutes"),
    )
    viewers = (
        reader.option("stateVarName", "viewers")
        .load(checkpoint)
        .groupBy(F.col("key.window_start").alias("window_start"))
        .agg(F.countDistinct("list_element.user_email").alias("viewers"))
    )
    return totals.join(viewers, "window_start", "left").select(
        "window_start", "sessions", "watch_minutes", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers")
    )


# Jobs: each runs its stream over everything landed under ``source_dir``,
# in a fresh folder under the session's shared checkpoint folder.


def stream_enrich_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-enrich")
    start_enrich_sessions(spark, source_dir, f"{run}/streams", f"{run}/checkpoint").awaitTermination()
    return read_sink(spark, f"{run}/streams", STREAMS)


def stream_dedupe_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedupe")
    sessions = stream_landed(spark, source_dir, "viewing_sessions")
    start_parquet_sink(dedupe_session_stream(sessions), f"{run}/sessions", f"{run}/checkpoint", True).awaitTermination()
    return read_sink(spark, f"{run}/sessions", FIRST_LANDINGS)


def stream_hourly_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed windows from the sink plus the windows still open at the end
    of the landed input, read from the query's state."""
    run = new_run_dir(spark, "stream-hourly")
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    sessions = stream_landed(spark, source_dir, "viewing_sessions")
    query = start_parquet_sink(
        hourly_viewing_stream(enriched_with_landing(sessions, movies)), f"{run}/hourly", f"{run}/checkpoint", True
    )
    query.awaitTermination()
    return read_sink(spark, f"{run}/hourly", HOURLY).unionByName(open_hourly_windows(spark, f"{run}/checkpoint"))


# SQL statements of the final results, for DuckDB over the landed tables.

FIRST_LANDINGS_SQL = utc_wall_clock(
    """
SELECT movie_title, user_email, size_mb, start_at, end_at, min(ingested_at) AS ingested_at
FROM viewing_sessions GROUP BY movie_title, user_email, size_mb, start_at, end_at
""",
    ['start_at', 'end_at', 'ingested_at'],
)

HOURLY_VIEWING_SQL = utc_wall_clock(
    """
WITH movies AS (SELECT lower(title) AS title, duration_mins FROM movie_catalog),
enriched AS (
    SELECT s.user_email, s.ingested_at,
           timezone('UTC', date_trunc('hour', s.start_at AT TIME ZONE 'UTC')) AS window_start,
           CAST(trunc((floor(epoch_us(s.end_at) / 1000000.0) - floor(epoch_us(s.start_at) / 1000000.0)) / 60.0)
                AS INTEGER) AS watch_duration_mins
    FROM viewing_sessions s JOIN movies m ON lower(s.movie_title) = m.title
)
SELECT window_start, count(*) AS sessions, sum(watch_duration_mins) AS watch_minutes,
       count(DISTINCT user_email) AS viewers
FROM enriched WHERE ingested_at < window_start + INTERVAL 25 HOURS
GROUP BY window_start
""",
    ['window_start'],
)
