"""Write a sorted Spark partition to Hive-style directories, one CSV or Parquet file per key."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

# Serializes the record batches of one file to its output stream.
Encoder = Callable[[pa.NativeFile, Iterable[pa.RecordBatch]], None]

BATCHES_PER_ROW_GROUP = 16
# The partition directory value that Spark reads as null.
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_folders(
    batches: Iterator[pa.RecordBatch], uri: str, key: str, ending: str, encode: Encoder
) -> Iterator[pa.RecordBatch]:
    """Write rows presorted by `key` to `<key>=N/part-<partition>` and yield the `files` count.

    Each file is written to a hidden temporary path and renamed once complete. Writes are
    idempotent: a retried task overwrites its own files.
    """
    file_system, root = FileSystem.from_uri(uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}{ending}"
    temp_name = f".{uuid.uuid4().hex}"
    file_count = 0
    for key_value, chunks in groupby(
        _split_batches_by_key(batches, key), key=itemgetter(0)
    ):
        partition_dir = f"{root}/{key}={_NULL_KEY if key_value is None else key_value}"
        file_system.create_dir(partition_dir)
        with file_system.open_output_stream(
            f"{partition_dir}/{temp_name}", None, 1 << 16
        ) as stream:
            encode(stream, map(itemgetter(1), chunks))
        file_system.move(f"{partition_dir}/{temp_name}", f"{partition_dir}/{file_name}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def encode_lines(
    stream: pa.NativeFile, pieces: Iterable[pa.RecordBatch], header: str
) -> None:
    """Write `header` followed by the `line` column of each row."""
    stream.write(f"{header}\n".encode())
    for batch in pieces:
        stream.write(
            "".join(f"{line}\n" for line in batch["line"].to_pylist()).encode()
        )


def encode_parquet(stream: pa.NativeFile, pieces: Iterable[pa.RecordBatch]) -> None:
    """Write the record batches as Parquet, one row group at a time."""
    row_groups = map(pa.Table.from_batches, batched(pieces, BATCHES_PER_ROW_GROUP))
    row_group = next(row_groups)
    with pq.ParquetWriter(stream, row_group.schema, store_schema=False) as writer:
        writer.write_table(row_group)
        for row_group in row_groups:
            writer.write_table(row_group)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Yield (key value, rows) for each run of equal keys in each batch, dropping the key column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        data = batch.drop_columns(key)
        run_ends = runs.run_ends.to_pylist()
        for key_value, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield key_value, data.slice(start, end - start)
