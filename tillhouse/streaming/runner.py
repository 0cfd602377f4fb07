"""Shared streaming components: the file source, checkpointing and an exactly-once table sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.runtime import configure
from tillhouse.schemas import InputTable
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import Warehouse

# RocksDB keeps state on disk, off the heap. Changelog checkpointing saves only a batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each batch needs the previous version; retaining a few more lets slow readers finish.
RETAINED_VERSIONS = 4


def landed_files(
    spark: SparkSession,
    input_dir: str,
    table: InputTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in ``input_dir``, using the table's declared schema.

    ``dt`` may be a data column or a partition directory. By default, a micro-batch reads all new
    files, so a backlog is processed in a single table update.
    """
    reader = (
        configure(spark).readStream.format(table.landing_format).schema(table.schema)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


class StreamJob:
    """Base class for a streaming job whose checkpoints and tables share a warehouse directory.

    Output is versioned by batch ID, which makes writes idempotent: a batch replayed after a
    failure overwrites its earlier output.
    """

    name: str
    source: InputTable
    state_partitions: int | None = None

    def __init__(self, warehouse: Warehouse):
        self.folder = warehouse.stream_folder(self.name)

    def watch(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Create the job's ``landed_files`` stream in a new session with the state store settings.

        The number of ``state_partitions`` is fixed by the job's first run. It defaults to the
        job's own setting, falling back to the session's number of shuffle partitions.
        """
        shared_session = self.folder.spark
        job_session = self.folder.spark.newSession()
        for key, value in (STATE_SETTINGS | shared_session.conf.getAll).items():
            if key in STATE_SETTINGS or job_session.conf.isModifiable(key):
                job_session.conf.set(key, value)
        if num_partitions := state_partitions or self.state_partitions:
            job_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return landed_files(job_session, input_dir, self.source, files_per_batch)

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, resuming from their checkpoints.

        They trigger every ``interval`` if given, or else process all available input and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = {
            f"{name}_progress": writer
            for name, writer in self.side_writers(stream).items()
        }
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=(self.folder / name).path
            )
            for name, writer in {"progress": self.writer(stream), **writers}.items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait until it ends or any of its queries fails, and return the result."""
        queries = self.start(stream, interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        """Read the job's main table as of the last completed batch."""
        return self.table("result").read()

    def table(self, name: str) -> VersionedTable:
        """Return a job table that stores a full snapshot in each version."""
        return VersionedTable(
            self.folder / name, parse_version=int, keep=RETAINED_VERSIONS
        )

    def log(self, name: str) -> VersionedTable:
        """Return a job table to which each batch appends a partition."""
        return VersionedTable(self.folder / name, parse_version=int)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the main stream writer, which calls ``apply_batch`` by default."""
        return stream.writeStream.foreachBatch(self.apply_batch)

    def side_writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream's side output writers by name. Each has its own checkpoint."""
        return {}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""
        raise NotImplementedError


class KeyedStreamJob(StreamJob):
    """A job that keeps one row per key in the state store and logs each batch's updated keys.

    ``reduce`` must give the same result when applied to its own output together with new rows,
    because it is also used to merge the changelog on read.
    """

    def rows(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream to the result schema."""
        raise NotImplementedError

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        raise NotImplementedError

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(self.reduce(self.rows(stream))).outputMode("update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log("changes").write(batch_df, batch_id)

    def result(self) -> DataFrame:
        snapshots = self.table("snapshot").paths()
        snapshot_id = max(snapshots, default=-1)
        paths = [
            path
            for batch_id, path in self.log("changes").paths().items()
            if batch_id > snapshot_id
        ]
        paths += [snapshots[snapshot_id]] if snapshots else []
        if not paths:
            raise FileNotFoundError(f"{self.folder.path} holds no completed batch")
        return self.reduce(self.folder.spark.read.parquet(*paths))

    def compact(self) -> None:
        """Write a full snapshot so that readers can skip the changelog up to this point."""
        last_batch_id = max(self.log("changes").versions(), default=-1)
        if last_batch_id > max(self.table("snapshot").versions(), default=-1):
            self.table("snapshot").write(self.result(), last_batch_id)
