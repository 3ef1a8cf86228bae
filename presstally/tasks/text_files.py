"""Write many small text files from one sorted partition."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

STAGING_FOLDER = "_unfinished"
# Object stores have no directories, and an object becomes visible only once fully written.
_OBJECT_STORE_TYPES = ("s3", "gcs")


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write (`file`, `text`) rows presorted by file to `folder` and yield the `files` count.

    Each file appears at its final path only once complete, so a failed or retried task never
    leaves a partial file there.
    """
    file_system, root = FileSystem.from_uri(to_arrow_uri(folder))
    is_object_store = file_system.type_name in _OBJECT_STORE_TYPES
    staging_path = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    file_count = 0
    for file_name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        final_path = f"{root}/{file_name}"
        content = "".join(f"{text}\n" for _, text in chunks).encode()
        write_path = final_path if is_object_store else staging_path
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if not is_object_store:
            file_system.create_dir(posixpath.dirname(final_path))
            file_system.move(staging_path, final_path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow filesystem URI."""
    return quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield (file name, newline-joined text) for each file in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        texts = pc.binary_join(lines, pa.scalar("\n", batch["text"].type))
        yield from zip(runs.values.to_pylist(), texts.to_pylist())
