"""File-based table layouts: date-partitioned, versioned, and current snapshot."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.filesystem import Folder
from tillhouse.runtime import create_small_dataframe

Version = date | int

_SUCCESS_MARKER = "_SUCCESS"
_SLOT_PREFIX = "slot-"
_VERSION_MARKER_PREFIX = "_VERSION-"
_COPY_OF = "_COPY_OF-"
_PARQUET_CODEC = "zstd"


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``dt=YYYY-MM-DD``, where writes overwrite whole partitions."""

    folder: Folder
    schema: str | None = None
    file_format: str = "parquet"
    text_codec: str = "none"

    def dates(self) -> list[date]:
        """Return the sorted dates of non-empty partitions, parsed from the directory names."""
        names = (name for name in self.folder.names() if name.startswith("dt="))
        return sorted(
            self._sample_files(date.fromisoformat(name[3:]) for name in names)
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``dates`` without listing the others."""
        spark = self.folder.spark
        stored_dates = self.dates() if dates is None else self._sample_files(dates)
        if not stored_dates:
            if self.schema is None:
                raise FileNotFoundError(f"nothing is stored in {self.folder.path}")
            return create_small_dataframe(spark, [], self.schema)
        # Without FAILFAST, a malformed JSON line would load as a row of nulls.
        reader = spark.read.options(basePath=self.folder.path, mode="FAILFAST")
        return reader.load(
            [self._day(day).path for day in stored_dates], self.file_format, self.schema
        )

    def replace(
        self, rows: DataFrame, dates: Iterable[date], rows_per_file: int = 0
    ) -> None:
        """Overwrite only the partitions for ``dates`` with the matching ``rows``.

        Old files stay readable until the new ones are complete. ``rows_per_file`` caps the
        number of records per file; 0 means no limit.
        """
        dates = list(dates)
        old_files = self._sample_files(dates)
        rows = rows.filter(F.col("dt").isin(dates))
        if len(dates) == 1:
            # Use a literal so Spark skips sorting each task's rows by the partition column.
            rows = rows.withColumn("dt", F.lit(dates[0]))
        options = {"maxRecordsPerFile": rows_per_file, "ignoreNullFields": False}
        if self.file_format == "parquet":
            # Loads preserve source order, so IDs and timestamps compress best with delta encoding.
            options["parquet.writer.version"] = "v2"
        else:
            options["compression"] = self.text_codec
        _partition_writer(rows, "dt", "dynamic").save(
            self.folder.path, self.file_format, **options
        )
        # Dynamic overwrite only replaces partitions that received rows. If an old file remains,
        # that date's load was empty, so clear its data files with an empty partitioned write.
        for day, file_name in old_files.items():
            if self._day(day).holds(file_name):
                _partition_writer(rows.limit(0), "dt", "static").parquet(
                    self._day(day).path
                )

    def replace_compactly(self, rows: DataFrame, dates: Iterable[date]) -> None:
        """Rebalance, then ``replace``, to avoid one small file per task after a selective scan."""
        self.replace(rows.hint("rebalance", "dt"), dates)

    def _day(self, day: date) -> Folder:
        return self.folder / f"dt={day}"

    def _sample_files(self, dates: Iterable[date]) -> dict[date, str]:
        """Map each date to one of its data files, skipping empty partitions."""
        return {
            day: name for day in dates if (name := self._day(day).first_data_file())
        }


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table written in full to one directory per run date or micro-batch.

    Parquet cannot be updated in place or overwritten while it is being read. Each step therefore
    reads the previous version and writes a new one, which also makes it idempotent. A version is
    visible only once it is marked complete, so readers never see a partial write.

    If ``keep`` is set, versions rotate through that many numbered slots instead of each getting
    its own directory. This bounds storage: a new version overwrites the oldest.
    """

    folder: Folder
    parse_version: Callable[[str], Version] = date.fromisoformat
    keep: int | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(self._labels())

    def write(self, rows: DataFrame, version: Version) -> DataFrame:
        """Write ``rows`` as ``version`` and read them back.

        If the version exists, its old files stay readable until the new ones are complete.
        """
        return self.write_all(rows.withColumn("version", F.lit(version)), [version])[
            version
        ]

    def write_all(
        self, rows: DataFrame, versions: Sequence[Version], keep_previous: bool = False
    ) -> dict[Version, DataFrame]:
        """Write several versions in one job, split by the ``version`` column, and read them back.

        Set ``keep_previous`` if they depend on the preceding version, which must be retained.
        """
        self._require_room(len(versions) + keep_previous)
        labels = self._assign_labels(versions)
        cases = (
            F.when(F.col("version") == version, label)
            for version, label in labels.items()
        )
        _overwrite_partitions(
            rows, self.folder, "version", F.coalesce(*cases), list(labels.values())
        )
        for version, label in labels.items():
            is_slot = label.startswith(_SLOT_PREFIX)
            self._place(label).mark(
                f"{_VERSION_MARKER_PREFIX}{version}" if is_slot else _SUCCESS_MARKER
            )
        reader = self.folder.spark.read.schema(rows.drop("version").schema)
        return {
            version: reader.parquet(self._place(labels[version]).path)
            for version in versions
        }

    def advance(
        self,
        versions: Sequence[Version],
        step: Callable[[DataFrame | None, Version], DataFrame],
    ) -> dict[Version, DataFrame]:
        """Write consecutive ``versions`` in order, each as ``step(previous_state, version)``."""
        self._require_room(len(versions) + 1)
        written, state = {}, None
        for version in sorted(versions):
            state = step(state if written else self.before(version), version)
            state = written[version] = self.write(state, version)
        return written

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Read the latest version, or the latest at or before ``as_of``."""
        version_dir = self._newest(lambda version: as_of is None or version <= as_of)
        if version_dir is None:
            raise FileNotFoundError(f"{self.folder.path} holds no complete version")
        return self.folder.spark.read.parquet(version_dir.path)

    def read_all(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        """Read versions that share a schema in one scan, adding a ``version`` column."""
        labels = self._labels()
        paths = [self._place(labels[version]).path for version in versions]
        reader = self.folder.spark.read.schema(
            StructType(list(schema)).add("version", "string")
        )
        rows = reader.option("basePath", self.folder.path).parquet(*paths)
        cases = (
            F.when(F.col("version") == labels[version], version) for version in versions
        )
        return rows.withColumn("version", F.coalesce(*cases))

    def before(self, version: Version) -> DataFrame | None:
        """Read the latest version before ``version``, or return None if there is none."""
        version_dir = self._newest(lambda candidate: candidate < version)
        return version_dir and self.folder.spark.read.parquet(version_dir.path)

    def paths(self) -> dict[Version, str]:
        """Return the path of each committed version."""
        return {
            version: self._place(label).path
            for version, label in self._labels().items()
        }

    def stamp(self) -> str:
        """Return an ID that changes on each write of the latest version, even for the same date."""
        return self._newest(lambda _: True).first_data_file().partition(".")[0]

    def _newest(self, predicate: Callable[[Version], bool]) -> Folder | None:
        labels = self._labels()
        latest = max(filter(predicate, labels), default=None)
        return None if latest is None else self._place(labels[latest])

    def _labels(self) -> dict[Version, str]:
        """Map each committed version to its label, the partition value after ``version=``."""
        names = (name for name in self.folder.names() if name.startswith("version="))
        labels = (
            name.removeprefix("version=") for name in names if _SLOT_PREFIX not in name
        )
        committed = (
            label for label in labels if self._place(label).holds(_SUCCESS_MARKER)
        )
        return {
            self.parse_version(label): label for label in committed
        } | self._slot_labels()

    def _slot_labels(self) -> dict[Version, str]:
        markers = self.folder.matches(
            f"version={_SLOT_PREFIX}*/{_VERSION_MARKER_PREFIX}*"
        )
        slot_versions = (
            path.rpartition("/version=")[2].split(f"/{_VERSION_MARKER_PREFIX}")
            for path in markers
        )
        return {self.parse_version(version): slot for slot, version in slot_versions}

    def _assign_labels(self, versions: Sequence[Version]) -> dict[Version, str]:
        """Reuse existing labels. New versions fill free slots before evicting the oldest."""
        if self.keep is None:
            existing = self._slot_labels()
            return {
                version: existing.get(version, str(version)) for version in versions
            }
        existing = self._labels()
        slots = [f"{_SLOT_PREFIX}{index}" for index in range(self.keep)]
        available = [slot for slot in slots if slot not in existing.values()]
        available += [
            existing[v]
            for v in sorted(existing)
            if existing[v] in slots and v not in versions
        ]
        return {
            version: existing.get(version) or available.pop(0) for version in versions
        }

    def _require_room(self, num_versions: int) -> None:
        if self.keep is not None and num_versions > self.keep:
            raise ValueError(
                f"{self.folder.path} keeps {self.keep} versions but needs {num_versions}"
            )

    def _place(self, label: str) -> Folder:
        return self.folder / f"version={label}"


@dataclass(frozen=True)
class CurrentTable:
    """A table at a fixed path that exposes only the latest build to any Parquet reader."""

    parent: Folder
    name: str

    @property
    def folder(self) -> Folder:
        """The directory that downstream consumers read from."""
        return self.parent / f"table={self.name}"

    def read(self) -> DataFrame:
        """Read the published table as plain Parquet."""
        return self.folder.spark.read.parquet(self.folder.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` and read them back. Old data stays readable until the write commits."""
        _overwrite_partitions(rows, self.parent, "table", F.lit(self.name), [self.name])
        return self.folder.spark.read.schema(rows.schema).parquet(self.folder.path)

    def mirror(self, write_id: str, rows: Callable[[], DataFrame]) -> None:
        """Publish ``rows()`` unless the table already mirrors the source's ``write_id``."""
        if not self.folder.holds(_COPY_OF + write_id):
            self.replace(rows())
            self.folder.mark(_COPY_OF + write_id)


def _overwrite_partitions(
    rows: DataFrame, parent: Folder, column: str, label_expr: Column, labels: list[str]
) -> None:
    """Overwrite each ``column=label`` partition, writing a schema-only file if it has no rows.

    Spark stages partitions and moves them into place on commit, so a failed job changes nothing.
    """
    partitions = [parent / f"{column}={label}" for label in labels]
    old_files = [partition.first_data_file() for partition in partitions]
    if old_files == [None]:
        _writer(rows.drop(column)).parquet(partitions[0].path)
        return
    _partition_writer(rows.withColumn(column, label_expr), column, "dynamic").parquet(
        parent.path
    )
    for partition, old_file in zip(partitions, old_files):
        if partition.holds(old_file) if old_file else not partition.first_data_file():
            _writer(rows.drop(column).limit(0)).parquet(partition.path)


def _partition_writer(
    rows: DataFrame, column: str, overwrite_mode: str
) -> DataFrameWriter:
    return (
        _writer(rows)
        .partitionBy(column)
        .option("partitionOverwriteMode", overwrite_mode)
    )


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("compression", _PARQUET_CODEC)
