"""A file-based warehouse of zones and tables registered in Spark's catalog.

Plain Parquet tables have no transactions: overwriting a table in place leaves it empty
if the job fails, and a table cannot be overwritten from a plan that reads it. So every
write here *publishes*: the new rows go to a fresh version folder, the caller's checks
run on what was written, and only then is the table repointed at the new folder with
``ALTER TABLE ... SET LOCATION``. A failure before the repoint leaves the previous
version readable and unchanged. Old versions are kept until :meth:`Warehouse.drop_unread`
is asked to remove them. One writer per table is assumed.

Zones map to catalog databases (``landing``, ``stage``), optionally prefixed so that
several warehouses can share one session.

Spark's catalog may end with the session. :meth:`Warehouse.save` therefore records where all
tables stand, as one small file under the root, and :meth:`Warehouse.open` finds them there.
What a run changes is seen by later sessions all at once when it saves, or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.session import fresh_dir
from quayside.sources.csv import READ_OPTIONS, write_csv


class LoadRejected(Exception):
    """A load or merge was refused; the target table was left as it was."""

    def __init__(self, table: str, reasons: dict[str, int]):
        self.table = table
        self.reasons = reasons
        detail = ", ".join(f"{k}={v}" for k, v in sorted(reasons.items()))
        super().__init__(f"load into {table} rejected: {detail}")


# Where each table stood when a run was saved; ``buckets`` and ``bucketing`` are for key-bucketed tables.
RECORD_SCHEMA = ("saved bigint, table_name string, format string, location string, columns string, "
                 "bucketing struct<key string, width bigint, bucket_column string>, buckets map<bigint, string>")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def visible(schema: T.StructType) -> T.StructType:
    """The table columns of a written version: all but underscore-prefixed bookkeeping."""
    return T.StructType([f for f in schema.fields if not f.name.startswith("_")])


def _plain(path: str) -> str:
    """A path without scheme and host, so that two spellings of one place are equal."""
    return urlparse(path).path


def _within(path: str, folders: set[str]) -> bool:
    """Whether ``path`` is one of ``folders`` or lies below one."""
    parts = path.split("/")
    return any("/".join(parts[:n]) in folders for n in range(len(parts), 1, -1))


def _fields(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


class Warehouse:
    """Zones and tables under one root folder; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace_prefix = namespace_prefix
        self._zones: set[str] = set()
        self._schemas: dict[str, T.StructType] = {}
        self._records: dict[str, dict] = {}
        self._written: set[str] = set()  # version folders that this object made

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new empty warehouse in its own folder and catalog namespace."""
        return cls(spark, fresh_dir(spark, label), f"w{uuid.uuid4().hex[:10]}_")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse under ``root`` as it was last saved, by any session; a new one if it
        never was. Its tables get names of their own in this session's catalog."""
        warehouse = cls(spark, root, f"w{uuid.uuid4().hex[:10]}_")
        if warehouse.path_exists(warehouse.path("saved")):
            saved = spark.read.schema(RECORD_SCHEMA).parquet(warehouse.path("saved"))
            for record in saved.where(F.col("saved") == saved.select(F.max("saved")).scalar()).collect():
                warehouse._restore(record.asDict(recursive=True))
        return warehouse

    def _restore(self, record: dict) -> None:
        table, columns = record["table_name"], T.StructType.fromJson(json.loads(record["columns"]))
        self.create_zone(table.split(".", 1)[0])
        if record["format"] == "csv":
            self.point_csv(table, record["location"], columns.names)
        elif record["bucketing"] is None:
            self._create(table, record["location"], columns)
        else:
            self.create_bucketed(table, columns, **record["bucketing"])
            self._switch_buckets(table, record["buckets"], record["bucketing"]["bucket_column"])

    def save(self) -> None:
        """Record where every table stands now, for later sessions. All tables are in one file,
        so a reader finds the state of one save or of the next, never a mix."""
        place = self.path("saved")
        number = 1
        if self.path_exists(place):
            number += self.spark.read.schema(RECORD_SCHEMA).parquet(place).agg(F.max("saved")).first()[0]
        rows = [{"saved": number, "table_name": table, "bucketing": None, "buckets": None, **record}
                for table, record in self._records.items()]
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(place)

    def _note(self, table: str, location: str, schema: T.StructType, file_format: str = "parquet", **more) -> None:
        self._records[table] = {"format": file_format, "location": location, "columns": schema.json(), **more}

    # -- names -------------------------------------------------------------------------

    def database(self, zone: str) -> str:
        return f"{self.namespace_prefix}{zone}"

    def qualified(self, table: str) -> str:
        zone, name = table.split(".", 1)
        return f"{_quote(self.database(zone))}.{_quote(name)}"

    def path(self, *parts: str) -> str:
        """A path under the warehouse root (for extract files and other artefacts)."""
        return "/".join([self.root, *parts])

    def _new_version_path(self, table: str) -> str:
        zone, name = table.split(".", 1)
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return self.path(zone, name, f"v-{stamp}-{uuid.uuid4().hex[:8]}")

    # -- definition --------------------------------------------------------------------

    def create_zone(self, zone: str) -> None:
        """Create a zone if absent (idempotent)."""
        if zone in self._zones:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database(zone))} "
                       f"LOCATION '{self.path(zone)}'")
        self._zones.add(zone)

    def create_table(self, table: str, schema: T.StructType) -> bool:
        """Create an empty typed table if absent; an existing table keeps its rows.

        Returns True when the table was created. No files are written: the table's
        first version folder is created by its first publish."""
        self.create_zone(table.split(".", 1)[0])
        if self.exists(table):
            return False
        self._create(table, self._new_version_path(table), schema)
        return True

    # -- reads -------------------------------------------------------------------------

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def count(self, table: str) -> int:
        return self.table(table).count()

    # -- writes ------------------------------------------------------------------------

    def _write(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
               location: str | None = None) -> str:
        location = location or self._new_version_path(table)
        if partition_by:  # few files for each partition, however many tasks made the rows
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        self._written.add(_plain(location))
        self._schemas[location] = T.StructType([f for f in df.schema.fields if f.name not in (partition_by or [])])
        return location

    def _create(self, table: str, location: str, schema: T.StructType) -> None:
        qualified = self.qualified(table)
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'")
        self.spark.catalog.refreshTable(qualified)
        self._note(table, location, schema)

    def _point(self, table: str, location: str, replace: bool, schema: T.StructType | None = None) -> None:
        """Point ``table`` at ``location``: a catalog update when the schema is unchanged,
        else a drop and re-create of the (external) table definition. Columns whose
        names start with an underscore are load bookkeeping kept beside the rows, not
        table columns."""
        if schema is None:
            schema = self._schemas.get(location) or self.spark.read.parquet(location).schema
        schema = visible(schema)
        current = self._schemas.get(f"table:{table}")
        if current is None and self.exists(table):
            current = self.table(table).schema
        if not replace and current is not None and _fields(current) == _fields(schema):
            qualified = self.qualified(table)
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(qualified)
            self._note(table, location, schema)
        else:
            self._create(table, location, schema)
        self._schemas[f"table:{table}"] = schema

    def publish(self, table: str, df: DataFrame,
                check: Callable[[DataFrame], None] | None = None,
                replace_schema: bool = False) -> DataFrame:
        """Write ``df`` as the new version of ``table`` and switch readers to it.

        ``check`` runs on the written rows and may raise (for example
        :class:`LoadRejected`); the table is then left as it was. With
        ``replace_schema`` the table is dropped and recreated from the frame's schema
        (an external table: no data files are removed). Returns the table as now read.
        """
        self.create_zone(table.split(".", 1)[0])
        if not replace_schema:
            df = self.as_declared(table, df)
        location = self.stage(table, df, check)
        self._point(table, location, replace=replace_schema, schema=df.schema)
        return self.table(table)

    def as_declared(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the column types of the table, if it exists: a version of equal types
        takes the place of the last one in a single catalog update."""
        types = {f.name: f.dataType for f in self.table(table).schema} if self.exists(table) else {}
        return df.select(*[F.col(_quote(c)).cast(types.get(c, df.schema[c].dataType)).alias(c) for c in df.columns])

    def adopt(self, table: str, location: str) -> DataFrame:
        """Register existing Parquet data as the current version of ``table`` without
        copying it. Later publishes write new versions elsewhere, so the adopted data
        is never modified."""
        self.create_zone(table.split(".", 1)[0])
        self._point(table, location, replace=True)
        return self.table(table)

    def stage(self, table: str, df: DataFrame,
              check: Callable[[DataFrame], None] | None = None,
              partition_by: list[str] | None = None,
              writer: Callable[[DataFrame, str], None] | None = None,
              location: str | None = None) -> str:
        """Write and check a new version of ``table`` without switching readers to it.

        ``writer(df, folder)`` replaces the Parquet writer (for CSV extracts). Returns
        the new folder (``location`` if given, else a fresh one) for :meth:`commit`."""
        if writer is None:
            location = self._write(df, table, partition_by, location)
        else:
            location = location or self._new_version_path(table)
            new = not self.path_exists(location)
            writer(df, location)
            if new:
                self._written.add(_plain(location))
        if check is not None:
            check(self.spark.read.parquet(location))
        return location

    def exists(self, table: str) -> bool:
        zone, name = table.split(".", 1)
        return self.spark.catalog.tableExists(f"{self.database(zone)}.{name}")

    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists (a listing on the driver, no Spark job)."""
        try:
            self.spark.read.format("text").load(path)
            return True
        except AnalysisException:
            return False

    def _attempts(self, name: str, table: str):
        zone, tname = table.split(".", 1)
        base = self.path(zone, tname, f"step-{name}")
        k = 1
        while True:
            yield f"{base}/attempt-{k}"
            k += 1

    def finished_step(self, name: str, table: str) -> str | None:
        """Folder of the finished attempt of a step, or None when it has not finished."""
        for attempt in self._attempts(name, table):
            if self.path_exists(f"{attempt}/_SUCCESS"):
                return attempt
            if not self.path_exists(attempt):
                return None
        return None

    def step(self, name: str, table: str, build: Callable[[], DataFrame],
             check: Callable[[DataFrame], None] | None = None,
             partition_by: list[str] | None = None,
             writer: Callable[[DataFrame, str], None] | None = None) -> str:
        """Stage the output of one named, resumable step of a job once.

        Attempts go to ``step-<name>/attempt-<k>``; an attempt is finished when its
        write committed (the committer's success marker exists). When the step
        already finished in an earlier run of the same job against this warehouse, the
        finished folder is returned (after running ``check`` on it again, so a
        rejected load stays rejected) and nothing is recomputed; otherwise ``build()``
        is written to the next unused attempt folder, leaving any unfinished attempt
        untouched. A run stopped at any point therefore resumes at its first
        unfinished step."""
        for attempt in self._attempts(name, table):
            if self.path_exists(f"{attempt}/_SUCCESS"):
                if check is not None:
                    check(self.spark.read.parquet(attempt))
                return attempt
            if not self.path_exists(attempt):
                df = build() if writer or partition_by else self.as_declared(table, build())
                return self.stage(table, df, check, partition_by, writer, location=attempt)
        raise AssertionError("unreachable")

    def read_version(self, location: str) -> DataFrame:
        return self.spark.read.parquet(location)

    def commit(self, locations: dict[str, str]) -> None:
        """Switch readers of each table to its staged version, in the given order.

        Each switch is a catalog update; all writing and checking happened before."""
        for table, location in locations.items():
            self.create_zone(table.split(".", 1)[0])
            self._point(table, location, replace=False)

    # -- old versions ----------------------------------------------------------------------

    def unread_folders(self, table: str) -> set[str]:
        """Folders that hold files of earlier versions of ``table``, which no table reads now."""
        read = {_plain(place) for record in self._records.values()
                for place in [record["location"], *(record.get("buckets") or {}).values()]}
        try:
            files = (self.spark.read.format("text").option("recursiveFileLookup", True)
                     .load(self.path(*table.split(".", 1))).inputFiles())
        except AnalysisException:  # nothing was written yet
            return set()
        folders = {unquote(file).rsplit("/", 1)[0] for file in files}
        return {folder for folder in folders if not _within(_plain(folder), read)}

    def drop_unread(self, table: str) -> set[str]:
        """Delete the earlier versions of ``table`` that this object wrote itself. Returns the
        folders of those that other runs wrote: they stay, and are for their owner to remove."""
        unread = self.unread_folders(table)
        own = {folder for folder in unread if _within(_plain(folder), self._written)}
        for folder in own:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        return unread - own

    # -- key-bucketed tables --------------------------------------------------------------

    def create_bucketed(self, table: str, schema: T.StructType, key: str, width: int,
                        bucket_column: str = "key_bucket") -> bool:
        """Create an empty table partitioned into buckets of ``width`` consecutive values
        of the numeric ``key`` (bucket = key div width) if absent.

        Each bucket is a catalog partition with its own folder, so a merge that
        touches a few buckets rewrites and switches only those. Key, width and bucket
        column are kept as table properties (see :meth:`bucketing`)."""
        self.create_zone(table.split(".", 1)[0])
        if self.exists(table):
            return False
        zone, name = table.split(".", 1)
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({columns}, {_quote(bucket_column)} bigint) "
                       f"USING parquet PARTITIONED BY ({_quote(bucket_column)}) "
                       f"LOCATION '{self.path(zone, name, 'buckets')}' "
                       f"TBLPROPERTIES ('bucket.key'='{key}', 'bucket.width'='{int(width)}', "
                       f"'bucket.column'='{bucket_column}')")
        self._schemas[f"table:{table}"] = schema
        self._note(table, self.path(zone, name, "buckets"), schema, buckets={},
                   bucketing={"key": key, "width": width, "bucket_column": bucket_column})
        return True

    def bucketing(self, table: str) -> tuple[str, str, int] | None:
        """(bucket column, key, width) of a bucketed table, else None."""
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()}
        if "bucket.column" not in props:
            return None
        return props["bucket.column"], props["bucket.key"], int(props["bucket.width"])

    def stage_buckets(self, table: str, df: DataFrame, bucket_column: str = "key_bucket") -> str:
        """Write rows of some buckets, partitioned by bucket, to a fresh folder."""
        return self._write(df, table, partition_by=[bucket_column])

    def commit_buckets(self, table: str, location: str, bucket_column: str = "key_bucket") -> list[int]:
        """Switch each bucket written under ``location`` to its new folder (adding buckets
        not yet in the table); other buckets are untouched. Returns the buckets
        switched. The bucket list comes from the folder listing, not a Spark job."""
        marker = f"/{bucket_column}="
        buckets = sorted({int(path.split(marker, 1)[1].split("/", 1)[0])
                          for path in self.spark.read.parquet(location).inputFiles() if marker in path}) \
            if self.has_files(location) else []
        self.replace_buckets(table, location, buckets, bucket_column)
        return buckets

    def replace_buckets(self, table: str, location: str, buckets: list[int], bucket_column: str = "key_bucket") -> None:
        """Switch the given buckets to ``location``; one of which nothing was written there is
        empty from then on."""
        self._switch_buckets(table, {bucket: f"{location}/{bucket_column}={bucket}" for bucket in buckets}, bucket_column)

    def _switch_buckets(self, table: str, folders: dict[int, str], bucket_column: str) -> None:
        qualified = self.qualified(table)
        existing = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
        for bucket, folder in folders.items():
            if f"{bucket_column}={bucket}" in existing:
                self.spark.sql(f"ALTER TABLE {qualified} PARTITION ({_quote(bucket_column)}={bucket}) "
                               f"SET LOCATION '{folder}'")
            else:
                self.spark.sql(f"ALTER TABLE {qualified} ADD PARTITION ({_quote(bucket_column)}={bucket}) "
                               f"LOCATION '{folder}'")
        self.spark.catalog.refreshTable(qualified)
        if table in self._records:
            self._records[table]["buckets"].update(folders)

    def has_files(self, location: str) -> bool:
        """Whether ``location`` holds any Parquet data files."""
        try:
            self.spark.read.parquet(location).schema
            return True
        except AnalysisException:
            return False

    def truncate(self, table: str) -> None:
        """Empty a table, keeping its schema."""
        self.publish(table, self.spark.createDataFrame([], self.table(table).schema))

    def location(self, table: str) -> str:
        """Folder of the table's current version."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}") \
            .where("col_name = 'Location'").first()["data_type"]

    def publish_csv(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a headed CSV extract in the source dialect to a fresh folder and
        make it the current extract ``table`` (for example ``extract.payment``),
        replacing the previous one for every reader. Returns the new folder."""
        location = self._new_version_path(table)
        write_csv(df, location, mode="errorifexists")
        self._written.add(_plain(location))
        self.point_csv(table, location, df.columns)
        return location

    def point_csv(self, table: str, location: str, columns: list[str]) -> None:
        """Make the CSV extract at ``location`` the current extract ``table``."""
        self.create_zone(table.split(".", 1)[0])
        ddl = ", ".join(f"{_quote(c)} string" for c in columns)
        options = ", ".join(f"{name} '{value}'" for name, value in {**READ_OPTIONS, "multiLine": "true"}.items())
        qualified = self.qualified(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING csv "
                       f"OPTIONS ({options}) LOCATION '{location}'")
        self._note(table, location, T.StructType([T.StructField(c, T.StringType()) for c in columns]), "csv")

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to a table as new files of its current version.

        The file committer makes the appended files visible only when the job
        succeeds, so a failed append leaves the table as it was."""
        df.select(*self.table(table).columns).write.mode("append").parquet(self.location(table))
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.table(table)
