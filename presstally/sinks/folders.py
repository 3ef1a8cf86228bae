"""Write tables and exports partitioned by a high-cardinality integer key, such as an account ID.

The `<key>=N` layout matches `partitionBy`, but tasks write the files directly. Spark's built-in
writer spends far longer initializing a small file than writing it, and commits partition
directories sequentially on a single machine.

Splitting a hot key across tasks requires sampling, which reads the input a second time, so
materialize expensive inputs first. Passing `top_share`, the fraction of rows belonging to the most
frequent key, avoids that extra scan when the data is not skewed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import quoted
from presstally.operators.joins import SALTS_PER_PARTITION
from presstally.operators.reshape import literal_rows
from presstally.sinks.outputs import CSV_OPTIONS, Outputs
from presstally.storage import qualify_path, touch
from presstally.tasks import folder_files
from presstally.tasks.text_files import to_arrow_uri

SortOrder = Sequence[Column | str]


def save_table_by_key(
    outputs: Outputs,
    name: str,
    rows: DataFrame,
    key: str,
    order: SortOrder,
    top_share: float = 1,
) -> None:
    """Overwrite a table partitioned by `key`, splitting large partitions into ranges of `order`."""
    sorted_df = _repartition_and_sort(rows, key, order, top_share)
    _replace(
        outputs.table_path(name),
        sorted_df,
        key,
        ".parquet",
        folder_files.encode_parquet,
    )
    outputs.register_table(name, rows.schema, [key])


def export_by_key(
    outputs: Outputs,
    name: str,
    rows: DataFrame,
    key: str,
    order: SortOrder,
    hidden: Sequence[str] = (),
    top_share: float = 1,
) -> None:
    """Overwrite a CSV export with `rows`, partitioned by `key` and excluding `hidden` columns.

    Each file has a header. Reading a partition's files in name order yields rows sorted by `order`.
    """
    export_cols = rows.drop(key, *hidden).columns
    dummy_df = literal_rows(outputs.spark, [(0,)], "unused int")
    (header,) = dummy_df.select(_to_csv_line(*map(F.lit, export_cols))).first()
    lines_df = _repartition_and_sort(rows, key, order, top_share).select(
        key, _to_csv_line(*map(quoted, export_cols))
    )
    encode = partial(folder_files.encode_lines, header=header)
    _replace(outputs.export_path(name), lines_df, key, ".csv", encode)


def _to_csv_line(*cols: Column | str) -> Column:
    return F.to_csv(F.struct(*cols), CSV_OPTIONS).alias("line")


def _repartition_and_sort(
    rows: DataFrame, key: str, order: SortOrder, top_share: float
) -> DataFrame:
    """Repartition and sort so small keys produce one file each and hot keys span multiple tasks."""
    # Even a small dataset can produce many files, so always use every core.
    num_partitions = max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    has_hot_key = top_share > 1 / (SALTS_PER_PARTITION * num_partitions)
    if has_hot_key:
        partitioned_df = rows.repartitionByRange(num_partitions, key, *order)
    else:
        partitioned_df = rows.repartition(num_partitions, key)
    return partitioned_df.sortWithinPartitions(key, *order)


def _replace(
    path: str, rows: DataFrame, key: str, ending: str, encode: folder_files.Encoder
) -> None:
    """Clear the output with an empty overwrite, write `rows`, then create the `_SUCCESS` marker."""
    spark = rows.sparkSession
    empty_writer = literal_rows(spark, [], rows.schema).write.partitionBy(key)
    empty_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    empty_writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite"
    )

    uri = to_arrow_uri(qualify_path(spark, path))
    write_partition = partial(
        folder_files.write_folders, uri=uri, key=key, ending=ending, encode=encode
    )
    rows.mapInArrow(write_partition, "files bigint").collect()
    touch(spark, f"{path}/_SUCCESS")
    spark.catalog.refreshByPath(path)
