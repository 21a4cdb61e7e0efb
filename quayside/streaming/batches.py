"""Extract batches from a file stream, each judged once and on all of its lines.

The lines of a batch may come in several files and micro-batches. Each micro-batch is
staged by batch, and a small table notes where the lines of batches still open lie, so
that only those are read again. A batch is complete when every file announced for it has
all of its lines or, without such a list, once a later batch (by earliest
``extracted_at``) has arrived. It is then audited and, if accepted, applied. Its verdict is
stored last: a restart applies a batch again from the same staged lines, or not at all.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.operators.checks import audit_flagged, flag_lines
from quayside.plans.loading import conform
from quayside.spec import TableSpec
from quayside.warehouse import Warehouse

OPEN_FILES = "attempt string, batch_id int, file_id long, lines long, first_at timestamp_ntz, folder string"
VERDICT = "first_at timestamp_ntz, lines long, bad_lines long, accepted boolean"


class UnexpectedLines(Exception):
    """Lines arrived for a batch that was judged already, or beyond what was announced."""


class BatchIngest:
    """One continuous ingest of extract lines into ``warehouse``.

    ``apply(step, rows, first_at, batch_id)`` applies the typed rows of an accepted batch.
    ``announced`` lists the files to come (file_id, batch_id, lines), if that is known."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, name: str,
                 apply: Callable[[str, DataFrame, datetime, int], None], announced: DataFrame | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = name
        self.apply = apply
        self.announced = announced
        self.open_at = warehouse.path("steps", name, "open")
        self.verdicts_at = warehouse.path("steps", name, "verdicts")

    def judged(self, batch_id: int) -> bool:
        return self.warehouse.path_exists(f"{self.verdicts_at}/batch_id={batch_id}/_SUCCESS")

    def verdicts(self) -> DataFrame:
        """The audit of every judged batch."""
        schema = f"{VERDICT}, batch_id int"
        if not self.warehouse.path_exists(self.verdicts_at):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.verdicts_at)

    def handle(self, lines: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` handler; a micro-batch that is run again is not staged again."""
        if not self.warehouse.path_exists(f"{self.open_at}/epoch={epoch_id}/_SUCCESS"):
            self._stage(lines, epoch_id)
        self._judge_complete(self._open_files(epoch_id), input_finished=False)

    def finish(self) -> None:
        """Judge what is left, now that no more lines will come."""
        if self.warehouse.path_exists(self.open_at):
            last = self.spark.read.schema(f"{OPEN_FILES}, epoch long").parquet(self.open_at).agg(F.max("epoch")).first()[0]
            if last is not None:
                self._judge_complete(self._open_files(last), input_finished=True)

    def _open_files(self, epoch_id: int) -> list[Row]:
        """Files of the batches open after a micro-batch, as one attempt noted them."""
        files = self.spark.read.schema(OPEN_FILES).parquet(f"{self.open_at}/epoch={epoch_id}").collect()
        return [f for f in files if f.attempt == min(g.attempt for g in files)]

    def _stage(self, lines: DataFrame, epoch_id: int) -> None:
        arrived = (lines.groupBy("batch_id", "file_id")
                   .agg(F.count("*").alias("lines"), F.min("extracted_at").cast("timestamp_ntz").alias("first_at")).collect())
        late = sorted({f.batch_id for f in arrived if self.judged(f.batch_id)})
        if late:
            raise UnexpectedLines(f"{self.name}: more lines for batches already judged: {late}")
        attempt = uuid.uuid4().hex
        folder = self.warehouse.path("landing", f"{self.name}_lines", f"epoch={epoch_id}", attempt)
        if arrived:
            flag_lines(lines, self.spec, keep=["batch_id"]).write.partitionBy("batch_id").parquet(folder)
        before = self._open_files(epoch_id - 1) if epoch_id else []
        still_open = {f.batch_id for f in before if not self.judged(f.batch_id)}
        rows = [(attempt, *f[1:]) for f in before if f.batch_id in still_open]
        rows += [(attempt, *f, f"{folder}/batch_id={f.batch_id}") for f in arrived]
        (self.spark.createDataFrame(rows, OPEN_FILES).coalesce(1)
         .write.mode("append").parquet(f"{self.open_at}/epoch={epoch_id}"))

    def _judge_complete(self, files: list[Row], input_finished: bool) -> None:
        batches: dict[int, list[Row]] = {}
        for file in files:
            batches.setdefault(file.batch_id, []).append(file)
        began = {b: min(f.first_at for f in batches[b]) for b in batches}
        order = sorted(batches, key=lambda b: (began[b], b))
        if self.announced is not None:
            complete = self._with_all_lines(order, files)
        else:
            complete = order if input_finished else order[:-1]
        for batch_id in complete:
            if not self.judged(batch_id):
                self._judge(batch_id, began[batch_id], sorted({f.folder for f in batches[batch_id]}))

    def _with_all_lines(self, order: list[int], files: list[Row]) -> list[int]:
        """The batches of which every announced file has all of its lines."""
        listed = {(r.batch_id, r.file_id): r.lines
                  for r in self.announced.where(F.col("batch_id").isin(order)).collect()}
        arrived = Counter()
        for file in files:
            arrived[file.batch_id, file.file_id] += file.lines
        beyond = sorted(key for key, lines in arrived.items() if lines > listed.get(key, 0))
        if beyond:
            raise UnexpectedLines(f"{self.name}: more lines than announced for (batch, file): {beyond}")
        waiting = {batch_id for (batch_id, file_id), lines in listed.items() if arrived[batch_id, file_id] < lines}
        return [b for b in order if b not in waiting]

    def _judge(self, batch_id: int, first_at: datetime, folders: list[str]) -> None:
        lines = self.spark.read.parquet(*folders).withColumn("batch_id", F.lit(batch_id))
        audit = audit_flagged(lines, self.spec).first()
        if audit["accepted"]:
            self.apply(f"batch-{batch_id:012d}", conform(lines, self.spec), first_at, batch_id)
        (self.spark.createDataFrame([(first_at, audit["lines"], audit["bad_lines"], audit["accepted"])], VERDICT)
         .coalesce(1).write.mode("append").parquet(f"{self.verdicts_at}/batch_id={batch_id}"))


def file_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Rows as they arrive in Parquet files of ``folder`` matching the pattern (also in
    nested folders with ``recursive``)."""
    lookup = {"pathGlobFilter": file_pattern, "recursiveFileLookup": str(recursive).lower()}
    schema = spark.read.options(**lookup).parquet(folder).schema
    reader = spark.readStream.schema(schema).options(**lookup)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def run_available(ingest: BatchIngest, lines: DataFrame) -> None:
    """Process every line that has arrived, then stop; a later run goes on from there."""
    query = (lines.writeStream.foreachBatch(ingest.handle)
             .option("checkpointLocation", ingest.warehouse.path("checkpoints", ingest.name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
