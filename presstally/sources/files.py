"""Read delivered files as rows of `file_path`, `account_id`, `received_at` and `content`.

Every file reader accepts this schema, so files can come from either a directory or an archive
table. A delivery directory has the following layout, where the account level is optional:

    acct-000017/print/2020UK.xls
    acct-000017/store/any/subfolders/any-name.xlsx
    acct-000017/office/{titles.xlsx, titles.csv, ledger.xlsx, roster.xlsx, rates.csv}

Each kind of file can also be read from a separate location, under any name.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.operators.reshape import literal_rows, union_reports
from presstally.sources.schemas import SCHEMAS
from presstally.sources.tables import BYTES_PER_BATCH, read_tables
from presstally.storage import escape_glob, file_size, list_leaf_paths, qualify_path

# Maps each kind of office file to a regex of keywords to look for in the file name. The first
# match takes precedence.
OFFICE_KIND_PATTERNS = {
    "rates": "rates?|exchange|fx",
    "authors": "roster|authors?",
    "direct": "ledger|direct",
    "catalog": "titles?|catalog(ue)?|books",
}
# Account ID for files outside any account directory.
DEFAULT_ACCOUNT = 0

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Deliveries:
    """The three categories of delivered files. Office files also have a `kind`, null if unknown."""

    print_reports: DataFrame
    workbooks: DataFrame
    office_files: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Read all files under `folder`. Those outside `print` and `store` are office files."""
        listing = _FileListing(spark, folder)
        return cls(
            listing.section("print"),
            listing.section("store"),
            with_office_kind(listing.section("")),
        )

    @classmethod
    def from_locations(
        cls,
        spark: SparkSession,
        print_reports_path: str | None,
        workbooks_path: str | None,
        office_paths: Mapping[str, str | None],
    ) -> "Deliveries":
        """Read each input from its own file or directory.

        `office_paths` is keyed by kind. A path of None yields no files.
        """
        empty_df = literal_rows(spark, [], SCHEMAS["office_files"])

        def read_or_empty(path: str | None) -> DataFrame:
            return read_folder(spark, path) if path else empty_df.drop("kind")

        office_dfs = [
            read_or_empty(path).withColumn("kind", F.lit(kind))
            for kind, path in office_paths.items()
        ]
        return cls(
            read_or_empty(print_reports_path),
            read_or_empty(workbooks_path),
            union_reports(empty_df, *office_dfs),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Deliveries":
        table_names = ("print_report_files", "royalty_workbooks", "office_files")
        return cls(*read_tables(spark, folder, *table_names))


def read_folder(
    spark: SparkSession, folder: str, subfolder: str | None = None
) -> DataFrame:
    """Read one file or all files under `folder`, optionally only in `subfolder` `print` or `store`.

    Paths are relative to `folder`. The account ID is parsed from an `acct-` directory in the path,
    falling back to `DEFAULT_ACCOUNT`, and `received_at` is the file's modification time.

    Spark skips empty files and hidden files (whose name or directory starts with `_` or `.`).
    They are still included, with a null `received_at`, so that a load can reject them. Hidden files
    have null `content`.
    """
    return _FileListing(spark, folder).section(subfolder)


def stream_folder(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream files like `read_folder`, emitting each path once and skipping empty or hidden files."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": bytes_per_batch,
        # By default Spark skips files more than a week older than the newest it has seen.
        "maxFileAge": "36500d",
    }
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, **options)
    )
    return _with_delivery_metadata(files_df, qualify_path(spark, folder))


def with_office_kind(files_df: DataFrame) -> DataFrame:
    """Add a `kind` column inferred from the file name, or null if no pattern matches."""
    file_name = F.substring_index("file_path", "/", -1)
    normalized_name = F.lower(F.regexp_replace(file_name, "(?<=[a-z])(?=[A-Z])", " "))
    kind_exprs = [
        F.when(normalized_name.rlike(f"(?<![a-z])({pattern})(?![a-z])"), kind)
        for kind, pattern in OFFICE_KIND_PATTERNS.items()
    ]
    return files_df.withColumn("kind", F.coalesce(*kind_exprs))


def spread(files_df: DataFrame, *chunk_cols: str) -> DataFrame:
    """Repartition evenly by file path and any `chunk_cols`. Shuffling costs less than parsing.

    A scan cannot split a row group, which may contain many thousands of files.
    """
    if files_df.isStreaming:
        return files_df
    # Keep the scan's size-based partition count, but use at least one partition per core.
    num_partitions = max(
        files_df.rdd.getNumPartitions(),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return files_df.repartition(num_partitions, "file_path", *chunk_cols)


class _FileListing:
    """A one-time listing of all files under a directory, including those that Spark skips."""

    def __init__(self, spark: SparkSession, folder: str):
        self._root = qualify_path(spark, folder)
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        self._read = reader.load(escape_glob(folder))
        leaf_paths_df = literal_rows(
            spark, zip(list_leaf_paths(spark, folder) or [self._root]), "path string"
        )
        # Collect the paths missing from Spark's own listing, which is also held on the driver.
        skipped_paths = leaf_paths_df.join(
            self._read.select("path"), "path", "left_anti"
        ).collect()
        sizes = {path: file_size(spark, path) for (path,) in skipped_paths}
        self._passed_over = literal_rows(
            spark,
            [
                (path, None, n, None if n else b"")
                for path, n in sizes.items()
                if n is not None
            ],
            _BINARY_FILE_SCHEMA,
        )

    def section(self, name: str | None) -> DataFrame:
        """Return files under `print` or `store`. Pass "" for the remaining files, None for all."""
        depth = len([segment for segment in self._root.split("/") if segment])
        pattern = f"^(?:[^/]+/+){{{depth}}}(?:[^/]+/)*?(print|store)/"

        def is_in_section(path_col: str) -> Column:
            return (
                F.lit(True)
                if name is None
                else F.regexp_extract(path_col, pattern, 1) == name
            )

        # Metadata filters are pushed down to the file listing, so other files are never opened.
        files_df = self._read.filter(is_in_section("_metadata.file_path"))
        return _with_delivery_metadata(
            files_df.union(self._passed_over.filter(is_in_section("path"))), self._root
        )


def _with_delivery_metadata(files_df: DataFrame, root: str) -> DataFrame:
    relative_path = F.nullif(
        F.substr("path", F.lit(len(root.rstrip("/")) + 2)), F.lit("")
    )
    account_id = F.regexp_extract("path", "/acct-([0-9]+)/", 1).try_cast("bigint")
    return files_df.select(
        F.coalesce(relative_path, F.substring_index("path", "/", -1)).alias(
            "file_path"
        ),
        F.coalesce(account_id, F.lit(DEFAULT_ACCOUNT)).alias("account_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )
