"""Binary storage for token ids, bit-packed to the minimum width that fits the vocabulary.

Directory layout:

    ids/part-*.bin   byte-aligned blocks of packed token ids
    index.parquet    one row per block: `file`, `byte_offset`, `bits`, `n_tokens`, its global token
                     offset `start`, and its documents' `doc_ids` and `lengths`

Token `i` of a block starts `i * bits` bits after the block's offset, so any token range can be
fetched with one ranged read per block. The index is written last and is the source of truth for the
store's contents: each task attempt writes its own file, and files from failed attempts are never
read.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.llm.array_tokenizer import ArrayTokenizer
from presstally.llm.bit_packing import bits_needed, pack_bits, unpack_bits
from presstally.llm.pretokens import TOKENIZER_BATCH_BYTES
from presstally.llm.ragged import Ragged, spans
from presstally.llm.texts import sanitize_text
from presstally.operators.ranking import running_total
from presstally.session import get_shuffle_partitions
from presstally.storage import exists, make_folder, materialize, qualify_path
from presstally.tasks.text_files import to_arrow_uri

TOKENS_PER_BLOCK = 2**17

_BLOCK_DDL = (
    "part int, file string, byte_offset bigint, bits int, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>"
)
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "bits": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each full text, append `end_id`, and write a new store in ascending `doc_id` order.

    `tokenizer_path` is a byte-level BPE file from the `tokenizers` library. Token ids match the
    library's output when it adds no special tokens.

    Null or empty text is stored as just `end_id`. Every row is stored: null `doc_id`s sort first,
    and ties are broken by a checksum of the text. Empty input produces an empty store. Other
    columns are dropped. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/index.parquet"):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer = ArrayTokenizer.from_file(tokenizer_path)
    make_folder(spark, f"{folder}/ids")
    write_fn = partial(
        _write_part,
        uri=to_arrow_uri(qualify_path(spark, folder)),
        tokenizer=tokenizer,
        end_id=end_id,
        bits=bits_needed(max(end_id + 1, tokenizer.vocabulary_size)),
        tokens_per_block=tokens_per_block,
    )
    blocks_df = materialize(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumn("tie", F.crc32("text"))
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .mapInArrow(write_fn, _BLOCK_DDL)
    )
    running_total(blocks_df, ["part", "byte_offset"], "n_tokens").selectExpr(
        "running_total - n_tokens AS start",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
        *blocks_df.drop("part").columns,
    ).write.parquet(f"{folder}/index.parquet")


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids`, including the end token.

    `ids` is an array, or little-endian uint32 bytes if `as_bytes` is true.
    """
    read_fn = partial(
        _read_blocks, uri=to_arrow_uri(qualify_path(spark, folder)), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return (
        spark.read.parquet(f"{folder}/index.parquet")
        .repartition(get_shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            read_fn, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        )
    )


class TokenReader:
    """Random-access token store reader for training data loaders. Does not require Spark."""

    def __init__(self, folder: str):
        location = to_arrow_uri(folder) if ":" in folder else os.path.abspath(folder)
        self._files, self._root = FileSystem.from_uri(location)
        self._index = ds.dataset(f"{self._root}/index.parquet", filesystem=self._files)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Read up to `count` token ids from the global token offset `start`."""
        end = start + count
        overlaps = (ds.field("start") < end) & (
            ds.field("start") + ds.field("n_tokens") > start
        )
        chunks = [np.empty(0, "<u4")]
        for block in self._blocks(overlaps):
            local_start = max(0, start - block["start"])
            local_end = min(block["n_tokens"], end - block["start"])
            chunks.append(self._read(block, local_start, local_end - local_start))
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with `doc_id`. Raises `KeyError` if missing."""
        in_range = (ds.field("first_doc_id") <= doc_id) & (
            ds.field("last_doc_id") >= doc_id
        )
        for block in self._blocks(in_range):
            if doc_id in block["doc_ids"]:
                doc_idx = block["doc_ids"].index(doc_id)
                return self._read(
                    block, sum(block["lengths"][:doc_idx]), block["lengths"][doc_idx]
                )
        raise KeyError(doc_id)

    def _blocks(self, predicate: ds.Expression) -> list[dict]:
        return self._index.to_table(filter=predicate).sort_by("start").to_pylist()

    def _read(self, block: dict, token_offset: int, count: int) -> np.ndarray:
        with self._files.open_input_file(f"{self._root}/{block['file']}") as file:
            return _read_ids(file, block, token_offset, count)


def _blocks(
    batch: pa.RecordBatch, tokenizer: ArrayTokenizer, end_id: int, size: int
) -> Iterator[tuple[list, Ragged]]:
    """Tokenize `batch` and yield the document ids and tokens for each block."""
    for start, end in spans(
        Ragged.from_bytes(batch["text"]).offsets, TOKENIZER_BATCH_BYTES
    ):
        doc_ids = batch["doc_id"][start:end].to_pylist()
        encoded = tokenizer.encode(batch["text"][start:end])
        terminated_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        tokens = Ragged.from_lengths(terminated_ids, encoded.lengths + 1)
        for block_start, block_end in spans(tokens.offsets, size):
            yield doc_ids[block_start:block_end], tokens.between(block_start, block_end)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: ArrayTokenizer,
    end_id: int,
    bits: int,
    tokens_per_block: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    part = TaskContext.get().partitionId()
    file_meta = {
        "part": part,
        "file": f"ids/part-{part:06d}-{uuid.uuid4().hex}.bin",
        "bits": bits,
    }
    with fs.open_output_stream(f"{root}/{file_meta['file']}", compression=None) as file:
        for batch in chain([first_batch], batches):
            index = []
            for doc_ids, tokens in _blocks(batch, tokenizer, end_id, tokens_per_block):
                extent = {"byte_offset": file.tell(), "n_tokens": len(tokens.values)}
                index.append(
                    file_meta | extent | {"doc_ids": doc_ids, "lengths": tokens.lengths}
                )
                file.write(pack_bits(tokens.values, bits))
            yield pa.RecordBatch.from_pylist(index, _BLOCK_SCHEMA)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], uri: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    index = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, blocks in groupby(index, key=itemgetter("file")):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for block in blocks:
                ids = _read_ids(file, block, 0, block["n_tokens"])
                documents = Ragged.from_lengths(ids.view("<i4"), block["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["start"] + documents.offsets[:-1],
                        "n_tokens": documents.lengths,
                        "ids": (
                            documents.to_bytes().cast(pa.binary())
                            if as_bytes
                            else documents.to_lists()
                        ),
                    }
                )


def _read_ids(
    file: pa.NativeFile, block: dict, token_offset: int, count: int
) -> np.ndarray:
    first_byte, first_bit = divmod(token_offset * block["bits"], 8)
    size = (first_bit + count * block["bits"] + 7) // 8
    packed = file.read_at(size, block["byte_offset"] + first_byte)
    if len(packed) < size:
        raise OSError(f"{block['file']} is shorter than the index says")
    return unpack_bits(packed, block["bits"], count, first_bit)
