"""Stored tables: conformance to a declared schema, and writes that replace.

A stored table is a folder of Parquet files that Spark writes and reads.  One
small file beside the tables names the folder that is current and the last
delivery that it holds.  A write fills a new folder first and then replaces
that file, so an interrupted write leaves the previous rows readable, and a
rerun replaces rather than appends.

A table may be partitioned by an expression over its key, say the month of a
creation time.  A merge then writes only the partitions that its rows touch.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reelflow.workspace import read_small_file, replace_small_file

PARTITION = "_part"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` planned inside the JVM (no Python
    data source), so joins against it stay cheap."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _json_value(value):
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo is not None else value.astimezone()
        return aware.isoformat()
    return value


def rows_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small DataFrame of literal rows (metadata such as log
    rows), passed as one JSON text literal that the JVM parses: no Python
    data source and one expression however many rows.  Naive datetimes are
    read as local time, as ``createDataFrame`` reads them."""
    if not rows:
        return empty_frame(spark, schema)
    text = json.dumps([{f.name: _json_value(v) for f, v in zip(schema.fields, row)} for row in rows])
    parsed = F.from_json(
        F.lit(text), ArrayType(schema), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
    )
    return spark.range(1).select(F.inline(parsed)).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder, when one
    is set, and continue from the written copy: for inputs read several
    times, and to cut long lineage so a lost executor does not recompute it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared:
            return df
        context.setCheckpointDir(shared)
    return df.checkpoint(eager=True)


class SchemaMismatch(ValueError):
    """A DataFrame lacks columns, or has extra ones, for its target table."""


def conform(df: DataFrame, schema: StructType, allow_extra: bool = True) -> DataFrame:
    """Match columns by name, put them in the declared order and cast them.

    Missing columns raise ``SchemaMismatch``; extra columns are ignored when
    ``allow_extra`` and rejected otherwise.  Casts use ``try_cast``, so a value
    that cannot be represented becomes NULL instead of failing the write.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}")
    if not allow_extra:
        wanted = {f.name.lower() for f in schema.fields}
        extra = [name for name in df.columns if name.lower() not in wanted]
        if extra:
            raise SchemaMismatch(f"unexpected columns {extra}")
    columns = []
    for field in schema.fields:
        source = df[f"`{present[field.name.lower()]}`"]
        if df.schema[present[field.name.lower()]].dataType != field.dataType:
            source = source.try_cast(field.dataType)
        columns.append(source.alias(field.name))
    return df.select(*columns)


class TableStore:
    """Parquet tables under one shared root folder, with one writer at a time.

    ``layouts`` gives the partition expression of the tables that have one.
    ``None`` instead makes every write that adds rows a partition of its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, StructType],
        layouts: dict[str, Callable[[], Column] | None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self.layouts = dict(layouts or {})
        self._state: dict | None = None

    def _current(self) -> dict:
        """What the small file says: each table's folder, last delivery and
        description, the last run of each writer, and partitions to replace."""
        if self._state is None:
            text = read_small_file(self.spark, f"{self.root}/tables.json")
            self._state = json.loads(text) if text else {"tables": {}, "runs": {}, "replace": {}}
            self._replace_partitions()
        return self._state

    def _save(self, state: dict) -> None:
        replace_small_file(self.spark, f"{self.root}/tables.json", json.dumps(state, indent=1, sort_keys=True))
        self._state = state

    def _replace_partitions(self) -> None:
        """Let Spark replace the partitions that a write has prepared.  After
        an interruption the next reader or writer does it again, to the same
        effect."""
        state = self._state
        for name, prepared in state["replace"].items():
            rows = self._partitioned(name, prepared)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(self.location(name))
        if state["replace"]:
            self._save({**state, "replace": {}})

    def _partitioned(self, name: str, folder: str) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schemas[name].fields, StructField(PARTITION, StringType())])).parquet(folder)

    def refresh(self) -> None:
        """Read the small file again (after another process has written)."""
        self._state = None

    def exists(self, name: str) -> bool:
        return name in self._current()["tables"]

    def location(self, name: str) -> str:
        """The folder that holds a table's rows."""
        if not self.exists(name):
            raise KeyError(f"table {name!r} was never written under {self.root}")
        return self._current()["tables"][name]["folder"]

    def description(self, name: str) -> str | None:
        return self._current()["tables"][name]["description"]

    def last_delivery(self, name: str) -> dt.datetime | None:
        """The last delivery that a table holds; None for a table that was
        just created."""
        micros = self._current()["tables"].get(name, {}).get("last_delivery")
        return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)

    def applied(self, writer: str, run: int) -> bool:
        """True when ``writer`` has committed its run number ``run``."""
        return self._current()["runs"].get(writer, -1) >= run

    def read(self, name: str, only: Collection[str] | None = None, without: Collection[str] = ()) -> DataFrame:
        """The rows of a table, with its declared schema; ``only`` and
        ``without`` choose partitions."""
        folder = self.location(name)
        if name not in self.layouts:
            return self.spark.read.schema(self.schemas[name]).parquet(folder)
        rows = self._partitioned(name, folder).where(~F.col(PARTITION).isin(list(without)))
        return (rows if only is None else rows.where(F.col(PARTITION).isin(list(only)))).drop(PARTITION)

    def create(self, names=None, descriptions: dict[str, str] | None = None) -> None:
        """Create (or replace) tables as empty, typed tables, together."""
        empty = {name: empty_frame(self.spark, self.schemas[name]) for name in names or list(self.schemas)}
        self.commit(empty, last_delivery=dict.fromkeys(empty), descriptions=descriptions)

    def prepare(self, name: str, df: DataFrame) -> str:
        """Write ``df``, conformed to the table, to a folder that no reader
        knows yet."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows = conform(df, self.schemas[name], allow_extra=False)
        if name not in self.layouts:
            rows.write.parquet(folder)
        elif self.layouts[name] is None:
            rows.withColumn(PARTITION, F.lit(uuid.uuid4().hex)).write.partitionBy(PARTITION).parquet(folder)
        else:
            # Rebalanced, each partition comes from a few well-sized tasks
            # instead of one small file per task.
            rows.withColumn(PARTITION, self.layouts[name]()).hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(folder)
        return folder

    def commit(
        self,
        frames: dict[str, DataFrame],
        last_delivery: dict[str, dt.datetime | None] | None = None,
        partial: Collection[str] = (),
        run: tuple[str, int] | None = None,
        descriptions: dict[str, str] | None = None,
    ) -> None:
        """Replace the rows of several tables together, or none if a write
        fails.

        Of the tables in ``partial``, only the partitions that their frame
        has rows for are replaced.  ``last_delivery`` gives the last delivery
        that tables now hold, ``run`` the writer and number of this run.
        """
        state = copy.deepcopy(self._current())
        for name, df in frames.items():
            folder = self.prepare(name, df)
            table = state["tables"].setdefault(name, {"folder": folder, "last_delivery": None, "description": None})
            if name in partial and table["folder"] != folder:
                state["replace"][name] = folder
            else:
                table["folder"] = folder
            if name in (last_delivery or {}):
                held = last_delivery[name]
                table["last_delivery"] = None if held is None else (held - EPOCH) // dt.timedelta(microseconds=1)
            table["description"] = (descriptions or {}).get(name, table["description"])
        if run is not None:
            state["runs"][run[0]] = run[1]
        self._save(state)
        self._replace_partitions()

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace all rows of one table."""
        self.commit({name: df})
