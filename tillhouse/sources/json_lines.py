"""Read date-partitioned JSON Lines files with schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.filesystem import Folder
from tillhouse.sources.tables import DatedTable


def read_inferred(
    spark: SparkSession, path: str, fallback_schema: str = "dt date"
) -> DataFrame:
    """Read the ``dt=YYYY-MM-DD`` partitions under ``path``, inferring the schema from the data.

    Inference scans every line, since sampling could miss a rare column. Strings stay strings even
    if they look like timestamps or numbers. An all-null column cannot be inferred, so it takes its
    type from ``fallback_schema``, whose columns also come first, in their declared order.
    """
    folder = Folder(spark, path)
    fields = {field.name: field for field in StructType.fromDDL(fallback_schema)}
    if DatedTable(folder).dates():
        inferred = spark.read.option("dropFieldIfAllNull", True).json(
            folder.path, mode="FAILFAST"
        )
        fields.update({field.name: field for field in inferred.schema})
    return DatedTable(folder, StructType(list(fields.values())).toDDL(), "json").read()
