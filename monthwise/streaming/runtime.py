"""Reading landing folders as streams, and writing each batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from monthwise.operators.relational import union_all
from monthwise.sources.files import Files
from monthwise.sources.readers import Inputs, InputsOrFolder, to_ddl
from monthwise.sources.schemas import SCHEMAS, resolve_read_types
from monthwise.sources.tables import Outputs, Table

# Each micro-batch writes only changed rows. A partition is compacted once it spans more than this many writes.
COMPACTION_THRESHOLD = 16


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available data and stop, or run at interval ``every`` (e.g. "1 minute") until stopped."""

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


class IdempotentStore(Protocol):
    """A table-backed store that applies each batch exactly once, using ``delivery`` as the batch ID."""

    table: Table

    def deliver(self, df: DataFrame, delivery: str, /) -> None: ...


class StreamJob:
    """A streaming job whose table, quarantined rows and checkpoints are stored under ``<output_dir>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: InputsOrFolder,
        output_dir: str,
        name: str,
        pace: Pace,
    ) -> None:
        self.outputs = Outputs(spark, output_dir)
        self._spark = spark
        self._inputs = Inputs.of(inputs)
        self._name = name
        self._pace = pace

    def read(self, *tables: str) -> DataFrame:
        """Recursively read the landing directories of one or more schema-compatible tables as a single stream."""
        return union_all(
            [
                self._watch(table, path)
                for table in tables
                for path in self._inputs.locate(table)
            ]
        )

    def folder(self, subpath: str) -> str:
        """Return a path under the job's output directory."""
        return f"{self.outputs.folder}/{self._name}/{subpath}"

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named writers concurrently, each from its own checkpoint. Stop all queries if one fails."""
        trigger = (
            {"processingTime": self._pace.every}
            if self._pace.every
            else {"availableNow": True}
        )
        active_queries = []
        try:
            for sink_name, writer in writers.items():
                checkpoint_dir = self.folder(f"progress/{sink_name}")
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def keep_upserted(
        self,
        aggregated_df: DataFrame,
        keys: list[str],
        partition_by: str | None = None,
        **extra_writers: DataStreamWriter,
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation on each micro-batch and return the stored table."""
        table = self.outputs.table(
            f"{self._name}/table",
            keys=keys,
            partition_by=partition_by,
            merge_after=COMPACTION_THRESHOLD,
        )

        def upsert_batch(batch_df: DataFrame, delivery: str) -> None:
            if table.holds(delivery):
                # This replayed batch is already committed, but it must still execute for Spark to save its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, delivery)

        self.run(
            table=_foreach_batch(aggregated_df, upsert_batch).outputMode("update"),
            **extra_writers,
        )
        table.create_if_missing(aggregated_df.schema)
        return table.read()

    def feed(self, stream_df: DataFrame, store: IdempotentStore) -> DataFrame:
        """Write each micro-batch to ``store`` and return its table."""
        self.run(table=_foreach_batch(stream_df, store.deliver))
        if not store.table.exists():
            store.deliver(self._spark.createDataFrame([], stream_df.schema), "nothing")
        return store.table.read()

    def _watch(self, table: str, path: str) -> DataFrame:
        """Stream one path with the table's declared schema, validating the schema of any existing files first."""
        if Table(self._spark, path).exists():
            raise ValueError(
                f"{path} is a published table, whose files get replaced; a stream needs a landing folder"
            )
        column_types = SCHEMAS[table]
        try:
            column_types = resolve_read_types(
                table, self._spark.read.parquet(path, recursiveFileLookup=True).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        if Files(self._spark, path).is_single_file():
            # The streaming file source accepts only directories and globs, so use a glob matching just this file.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=self._pace.files_per_batch, recursiveFileLookup=True
        )
        return reader.schema(to_ddl(column_types)).parquet(path)


def _foreach_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``write_batch`` with an ID that is stable across replays."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch_{batch_id}")
    )
