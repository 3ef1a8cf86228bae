"""Write royalty statements to `statements/<year>/texts/<statement key>/part-000001.txt`, etc.

Tasks write these files directly. Spark's built-in writer would need one partition per author, and
it collects and commits partitions sequentially on a single machine.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.plans.statements import statement_key
from presstally.session import get_shuffle_partitions
from presstally.sinks.outputs import CSV_OPTIONS, Outputs
from presstally.storage import make_folder, qualify_path, touch
from presstally.tasks import text_files

# Leaves room for an ID suffix within the 255-byte file name limit.
_MAX_KEY_LENGTH = 200


def statement_folder(partition_by: Sequence[str] = ()) -> Column:
    """Build a safe, unambiguous directory path for a statement, relative to its year's directory.

    The statement key is URL-encoded. `~` and the author ID are appended if the key is truncated, or
    if the last name starts with a digit and could be mistaken for part of another ID. Each column
    in `partition_by` adds a directory level.
    """
    encoded_key = F.replace(F.url_encode(statement_key()), F.lit("*"), F.lit("%2A"))
    is_ambiguous = (F.length(encoded_key) > _MAX_KEY_LENGTH) | F.col("last_name").rlike(
        "^[0-9]"
    )
    suffixed_key = F.concat_ws(
        "~", F.substring(encoded_key, 1, _MAX_KEY_LENGTH), "author_id"
    )
    subdirs = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in partition_by
    ]
    return F.concat_ws(
        "/",
        F.lit("texts"),
        *subdirs,
        F.when(is_ambiguous, suffixed_key).otherwise(encoded_key),
    )


def write_statements(
    index_df: DataFrame,
    rendered_df: DataFrame,
    outputs: Outputs,
    year: int,
    partition_by: Sequence[str] = (),
) -> int:
    """Overwrite the directory for `year` with a CSV index and the parts from `render_statements`.

    Creates `texts/_SUCCESS` once all files are written. Returns the number of text files.
    """
    spark = outputs.spark
    folder = qualify_path(outputs.spark, outputs.statements_path(year))
    index_df.write.mode("overwrite").csv(folder, **CSV_OPTIONS)
    make_folder(spark, f"{folder}/{text_files.STAGING_FOLDER}")

    file_path = F.format_string(
        "%s/part-%06d.txt", statement_folder(partition_by), F.col("part") + 1
    )
    # Task cost depends on file count rather than data size, so set the partition count explicitly.
    num_partitions = get_shuffle_partitions(spark)
    file_counts_df = (
        rendered_df.select(file_path.alias("file"), "section", "text")
        .repartition(num_partitions, "file")
        .sortWithinPartitions("file", "section", "text")
        .select("file", "text")
        .mapInArrow(partial(text_files.write_files, folder=folder), "files bigint")
    )
    (num_files,) = file_counts_df.agg(F.sum("files")).first()
    touch(spark, f"{folder}/texts/_SUCCESS")
    return num_files or 0
