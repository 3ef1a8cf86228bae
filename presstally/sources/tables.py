"""Read stored tables, each a Parquet file or directory `<name>.parquet` under a common root."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from presstally.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS
from presstally.storage import escape_glob, exists

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BYTES_PER_BATCH = 64 * 2**30


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Raises `MissingColumnsError` if a required column is missing.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    _raise_if_missing([f"{name}.{column}" for column in _find_missing_columns(df)])
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, returned in the order of `names`."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream that picks up each new Parquet file.

    If the table already exists, its columns are validated as in `read_table`.
    """
    if exists(spark, table_path(folder, name)):
        read_table(spark, folder, name)
    # A file stream requires a directory unless its path is a glob; this also matches a single file.
    pattern = f"{escape_glob(folder)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` under `folder`."""
    return f"{folder}/{name}.parquet"


def require_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]
) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `tables`."""
    missing = [
        f"{name}.{column}"
        for name, columns in required.items()
        for column in columns
        if column not in tables[name].columns
    ]
    _raise_if_missing(missing)


def _find_missing_columns(df: DataFrame) -> list[str]:
    """Return required columns that are missing from storage, which Spark would read as null.

    Inspects a single Parquet footer, without running a Spark job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return []
    jvm, first_file = spark._jvm, files[0]
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(),
        getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(first_file)
        ),
    )
    file_schema = footer.getFileMetaData().getSchema()
    required = [name for name in df.columns if name not in OPTIONAL_COLUMNS]
    return [
        name
        for name in required
        if f"/{name}=" not in first_file and not file_schema.containsField(name)
    ]


def _raise_if_missing(missing: list[str]) -> None:
    if missing:
        raise MissingColumnsError("Missing input columns: " + ", ".join(missing))
