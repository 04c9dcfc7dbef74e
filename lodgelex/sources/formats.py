"""Readers and writers for the file formats used by the data layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from lodgelex.functions.fields import typed
from lodgelex.functions.sql import to_select_exprs, quoted
from lodgelex.sources import files

# RFC 4180: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the records per file, because CSV files with quoted line breaks are not splittable.
CSV_FILE_RECORDS = 200_000

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

SMALLEST_SPLIT_BYTES = 4 << 20
ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Parquet:
    """Zstandard-compressed Parquet. All values round-trip losslessly."""

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a directory that must not already exist."""
        df.write.parquet(path, compression="zstd")

    def read(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read ``folders`` into one DataFrame. Columns missing from a file are null."""
        return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class Csv:
    """CSV with a header. Preserves quotes, commas, backslashes, newlines and surrounding spaces.

    CSV cannot distinguish null from an empty string. Both are read as null, as are NaN and the
    missing-value markers. With ``verbatim_text``, strings are never read as null, which suits
    columns written without nulls. Each file is read by a single task anyway, so ``gzipped`` does
    not reduce parallelism.
    """

    verbatim_text: bool = False
    gzipped: bool = False

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a directory that must not already exist."""
        writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_FILE_RECORDS)
        writer = writer.options(**_FAST_GZIP) if self.gzipped else writer
        writer.csv(path, header=True, lineSep="\n", emptyValue="")

    def read(
        self, spark: SparkSession, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read ``folders`` into one DataFrame. Fails if a header does not match ``schema``."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        raw_df = spark.read.options(**CSV_DIALECT).csv(
            folders,
            string_schema,
            header=True,
            lineSep="\n",
            multiLine=True,
            enforceSchema=False,
        )
        return raw_df.selectExpr(
            *to_select_exprs({field.name: self._value(field) for field in schema})
        )

    def as_read_back(self, df: DataFrame, *columns: str) -> DataFrame:
        """Normalize the given string columns as a CSV round trip would."""
        return df.withColumns(
            {name: expr(self._value(df.schema[name])) for name in columns}
        )

    def _value(self, field: StructField) -> str:
        if self.verbatim_text and isinstance(field.dataType, StringType):
            return f"coalesce({quoted(field.name)}, '')"
        return typed(quoted(field.name), field.dataType.simpleString())


def read_parquet_parallel(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with enough partitions to spread expensive per-row work across all cores.

    Each row group is read by a single task. The input is repartitioned only if it has fewer row
    groups than there are cores, in which case it is small enough to shuffle cheaply.
    """
    df = spark.read.parquet(files.escape_glob(path))
    n_cores = spark.sparkContext.defaultParallelism
    bytes_per_core = files.total_bytes(spark, path) / n_cores
    has_enough_partitions = bytes_per_core >= ROW_GROUP_BYTES or (
        bytes_per_core >= SMALLEST_SPLIT_BYTES
        and df.selectExpr("spark_partition_id()").distinct().count() >= n_cores
    )
    return df if has_enough_partitions else df.repartition(n_cores)
