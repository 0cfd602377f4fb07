"""Directory layout of the warehouse."""

from copy import copy

from pyspark.sql import SparkSession

from tillhouse.filesystem import Folder
from tillhouse.runtime import configure, scratch_folder
from tillhouse.schemas import InputTable
from tillhouse.sources.tables import CurrentTable, DatedTable, VersionedTable


class Warehouse:
    """Catalog of the tables under one root, which defaults to a new scratch directory.

    ``keep_versions`` limits the versions retained per model for future writes. By default, all
    versions are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = configure(spark)
        self.keep_versions = keep_versions
        self.root = (
            scratch_folder(spark, "warehouse") if root is None else Folder(spark, root)
        )
        self._text_codec = "none"

    def compressing_text(self) -> "Warehouse":
        """Return a copy that gzips JSON Lines landing files. Each can read the other's files."""
        gzip_warehouse = copy(self)
        gzip_warehouse._text_codec = "gzip"
        return gzip_warehouse

    @property
    def raw_dir(self) -> str:
        """The raw layer's path, usable as ``data_dir`` for any query over the raw tables."""
        return (self.root / "raw").path

    def landing(self, table: InputTable) -> DatedTable:
        """Return the landing table that stores a source's unmodified extracts."""
        folder = self.root / "landing" / table.name
        return DatedTable(folder, table.schema, table.landing_format, self._text_codec)

    def raw(self, table: InputTable) -> DatedTable:
        """Return the raw table that stores a source's loads as Parquet."""
        return DatedTable(self.root / "raw" / table.file_name, table.schema)

    def model(self, name: str) -> VersionedTable:
        """Return a staging, history, dimension, fact or mart table, versioned by run date."""
        return VersionedTable(self.root / "models" / name, keep=self.keep_versions)

    def current(self, name: str) -> CurrentTable:
        """Return the published table for a dimension, fact or mart."""
        return CurrentTable(self.root / "current", name)

    def quarantine(self, name: str) -> DatedTable:
        """Return the quarantine table that stores a job's rejected rows."""
        return DatedTable(self.root / "quarantine" / name)

    def audit(
        self, audit_type: str, table_name: str, schema: str | None = None
    ) -> DatedTable:
        """Return an audit log for one table, such as its load metrics or check results."""
        return DatedTable(self.root / "audit" / audit_type / table_name, schema)

    def stream_folder(self, job_name: str) -> Folder:
        """Return the directory of a job's checkpoints and tables, which are only valid together."""
        return self.root / "streams" / job_name
