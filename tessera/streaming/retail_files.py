"""Retail part files converted to JSON Lines as they land in dataset folders.

Each micro-batch holds the paths of new files, which are read in ordinary splits. Lines are numbered
inside their file, the dataset is the file's folder, and each known dataset present in the batch is converted with the registry's
declared types; unknown datasets and stray (non ``part-*``) files write nothing. The batch's
JSON Lines, rejects and per-file counts become visible in one commit. Files that have counts are
skipped, so each file is written once, however often its batch is replayed or a stream started.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import convert as conv
from tessera.operators.schemas import schema_of
from tessera.plans.warehouse import RefreshStopped
from tessera.sources.landed_csv import paths_in, stream_paths
from tessera.sources.retail import lines_of_files
from tessera.storage import TableStore

FILE_COUNTS_DDL = "dataset string, file_name string, lines bigint, rows_written bigint, rows_rejected bigint"


class RetailFileStream:
    """Stream retail files from ``<landing>/<dataset>/<file>`` into a target folder."""

    def __init__(self, store: TableStore, registry: DataFrame,
                 stop_after_batches: int | None = None):
        self.store = store
        self.columns = conv.registry_columns(registry)
        self.stop_after_batches = stop_after_batches
        self._handled = 0

    def file_counts(self) -> DataFrame:
        return self.store.read("file_counts", schema_of(FILE_COUNTS_DDL))

    def converted(self, dataset: str) -> DataFrame:
        ddl = conv.json_schema_ddl(self.columns[dataset])
        locations = self.store.locations(f"json_{dataset}")
        spark = self.store.spark
        if not locations:
            return spark.createDataFrame([], ddl)
        return spark.read.schema(ddl).options(**conv.JSON_READING).json(*locations)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        marker = f"batch={uuid.uuid4().hex}"
        lines = batch.where(
            F.col("file_name").startswith(conv.DATA_FILE_PREFIX)
            & F.col("dataset").isin(list(self.columns)))
        # Several outputs are made of the same lines, which are read and numbered once.
        lines = lines.join(self.file_counts(), ["dataset", "file_name"], "left_anti").persist()
        try:
            self._convert(lines, marker)
        finally:
            lines.unpersist()
        self._handled += 1
        if self.stop_after_batches is not None and self._handled >= self.stop_after_batches:
            raise RefreshStopped(f"stopped after {self._handled} batches")

    def _convert(self, lines: DataFrame, marker: str) -> None:
        """Write the JSON Lines, rejects and counts of ``lines`` and make them visible in one commit."""
        changes = []
        present = [r[0] for r in lines.select("dataset").distinct().collect()]
        count_frames = []
        for ds in sorted(present):
            parsed = conv.parse_dataset(lines.where(F.col("dataset") == ds), self.columns[ds])
            good_loc = self.store.new_location(f"json_{ds}", marker)
            conv.write_json_lines(conv.converted(parsed, self.columns[ds]), good_loc)
            bad_loc = self.store.new_location(f"rejects_{ds}", marker)
            conv.rejected(parsed).write.option("ignoreNullFields", "false").json(bad_loc)
            changes += [(f"json_{ds}", marker, good_loc), (f"rejects_{ds}", marker, bad_loc)]
            count_frames.append(
                parsed.groupBy("dataset", "file_name").agg(
                    F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("rows_written"),
                    F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rows_rejected")))
        if count_frames:
            counts = count_frames[0]
            for f in count_frames[1:]:
                counts = counts.unionByName(f)
            changes += self.store.write_log(counts, "file_counts", marker, schema_of(FILE_COUNTS_DDL))
        if changes:
            self.store.commit(changes)

    def run(self, landing_path: str, checkpoint: str, max_files_per_trigger: int = 1,
            available_now: bool = True) -> StreamingQuery:
        spark = self.store.spark
        paths = stream_paths(spark, landing_path, max_files_per_trigger)
        writer = paths.writeStream.foreachBatch(
            lambda batch, batch_id: self.handle(lines_of_files(spark, paths_in(batch)), batch_id))
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
