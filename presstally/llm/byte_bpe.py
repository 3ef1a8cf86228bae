"""Byte-level BPE using a global shuffle of distinct words.

1. Each task splits its texts into pre-tokens, one block of documents at a time. Each block is
   dictionary-encoded before the shuffle into its distinct words and a *layout*, which maps every
   position to one of those words.
2. The words are hash-partitioned, so copies of a word from all blocks land in the same bucket. Each
   distinct word in the corpus is encoded once, and its token ids are joined back to every copy.
3. The token ids are shuffled by block, joined to the block's layout and reassembled by position.

Each word is shuffled once per block regardless of its frequency, which avoids hot keys. A block's
words for one bucket are packed into a single compressed row.

Decoding joins the ids to the token-byte table, which is small enough to send to every task.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from presstally.llm.merging import MergeTable
from presstally.llm.pretokens import PreTokenizer
from presstally.llm.ragged import Ragged, run_starts, spans
from presstally.llm.texts import Words, sanitize_text
from presstally.session import get_shuffle_partitions

# GPT-2's pre-tokenization pattern.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 8 * 2**20
# Sets the minimum bucket count from the corpus size, which bounds the words per bucket.
TEXT_BYTES_PER_BUCKET = 64 * 2**20
TOKENS_PER_DECODING_STEP = 2**19

# `route` is the shuffle key: the block id for layouts, or a negative bucket id for words.
_SHUFFLE_RECORD_DDL = (
    "route bigint, block bigint, doc_ids array<bigint>, arrays array<binary>"
)
_SHUFFLE_RECORD_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "arrays": pa.list_(pa.binary()),
    }
)
_TOKENS_DDL = "doc_id bigint, ids array<int>"
_TOKENS_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern.

    The pattern must be supported by `PreTokenizer`.
    """

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pre_tokenizer(self) -> PreTokenizer:
        # Unlike Python's regex engines, this one has the same letter and digit classes as tiktoken.
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        return PreTokenizer.around(
            lambda text: [m for m, _ in splitter.pre_tokenize_str(text)]
        )

    def token_bytes(self) -> pa.RecordBatch:
        """Return the lookup table from token `id` to `bytes`."""
        ids = pa.array(self.ranks.values(), pa.int32())
        return pa.record_batch({"id": ids, "bytes": list(self.ranks)})

    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    def merges(self) -> MergeTable:
        """Build a merge rule for each pair that concatenates to a token, at that token's rank."""
        ranks = self.ranks
        return MergeTable.of(
            (ranks[token[:i]], ranks[token[i:]], rank, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id` and `ids` that match tiktoken's output.

    No special tokens are used. Null or empty text yields empty `ids`. Rows are tracked by position,
    so null or duplicate `doc_id` values are safe. Other columns are dropped.

    If `decoded` is true, also add the column that `decode` would, without a second Python worker.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession), corpus_bytes // TEXT_BYTES_PER_BUCKET
    )
    pretokenize = partial(
        _pretokenize_batches,
        split=vocabulary.pre_tokenizer(),
        size=block_bytes,
        buckets=buckets,
    )
    byte_ids = vocabulary.byte_ids()
    merges = vocabulary.merges()

    # Sort so that a retried task produces the same blocks. Both branches below reuse this shuffle
    # in full; filtering either one would make Spark pre-tokenize the texts twice.
    shuffle_records = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(pretokenize, _SHUFFLE_RECORD_DDL)
        .repartition(buckets, "route")
    )
    encoded = shuffle_records.groupBy("route").applyInArrow(
        lambda bucket: _encode_bucket(bucket, byte_ids, merges), _SHUFFLE_RECORD_DDL
    )
    blocks = shuffle_records.groupBy("route").cogroup(encoded.groupBy("block"))
    if not decoded:
        return blocks.applyInArrow(_reassemble_documents, _TOKENS_DDL)
    token_bytes = vocabulary.token_bytes()

    def reassemble_and_decode(layouts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _reassemble_documents(layouts, answers)
        texts = _decode_token_ids(tokens["ids"].combine_chunks(), token_bytes)
        return tokens.append_column("decoded", texts)

    return blocks.applyInArrow(reassemble_and_decode, f"{_TOKENS_DDL}, decoded binary")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a binary `decoded` column, without a shuffle.

    Null or empty `ids` decode to empty bytes. `decoded` is null if any id is null or out of
    vocabulary.
    """
    token_bytes = vocabulary.token_bytes()

    def decode_batch(documents: pa.Array) -> pa.Array:
        return _decode_token_ids(documents, token_bytes)

    return tokens.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("ids"))


def _decode_token_ids(documents: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    """Hash-join token ids to `token_bytes` and concatenate each document's bytes in order."""
    offsets = np.cumsum([0, *pc.list_value_length(documents).fill_null(0).to_numpy()])
    decoded = [pa.array([], pa.binary())]
    for start, end in spans(offsets, TOKENS_PER_DECODING_STEP):
        indices = pc.index_in(documents[start:end].flatten(), token_bytes["id"])
        batch_offsets = pa.array(offsets[start : end + 1] - offsets[start], pa.int32())
        pieces = pa.ListArray.from_arrays(
            batch_offsets, token_bytes["bytes"].take(indices)
        )
        decoded.append(pc.binary_join(pieces, b""))
    return pa.concat_arrays(decoded)


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], split: PreTokenizer, size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    # Block ids hash all text the task has read so far, so token ids never join to the wrong layout.
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for batch in batches:
        text = Ragged.from_bytes(batch["text"])
        for start, end in spans(text.offsets, size):
            block = text.between(start, end)
            hasher.update(block.offsets)
            hasher.update(block.values)
            words = split(batch["text"][start:end])
            records = _build_shuffle_records(
                hasher.intdigest() >> 1, batch["doc_id"][start:end], words, buckets
            )
            yield pa.RecordBatch.from_pylist(list(records), _SHUFFLE_RECORD_SCHEMA)


def _build_shuffle_records(
    block: int, doc_ids: pa.Array, words: Words, buckets: int
) -> Iterator[dict]:
    """Yield a block's layout record, then one record of distinct words per non-empty bucket."""
    routes = (-1 - (words.distinct_hashes() % buckets).astype(np.int64)).astype(
        np.int32
    )
    arrays = [*_serialize_ragged(words.codes), _compress(routes)]
    yield {
        "route": block,
        "block": block,
        "doc_ids": doc_ids.to_pylist(),
        "arrays": arrays,
    }

    order = routes.argsort(kind="stable")
    routes = routes[order]
    word_bytes = Ragged.from_bytes(words.distinct.take(order))
    for start, end in pairwise([*np.flatnonzero(run_starts(routes)), len(routes)]):
        arrays = _serialize_ragged(word_bytes.between(start, end))
        yield {"route": int(routes[start]), "block": block, "arrays": arrays}


def _encode_bucket(
    records: pa.Table, byte_ids: np.ndarray, merges: MergeTable
) -> pa.Table:
    """Replace each word in a bucket's records with its token ids. Skip layout records."""
    if records["route"][0].as_py() >= 0:
        return _SHUFFLE_RECORD_SCHEMA.empty_table()
    block_words = [
        _deserialize_ragged(arrays, np.uint8)
        for arrays in records["arrays"].to_pylist()
    ]
    words = Words.encode(
        Ragged.stack(block_words).to_bytes(), np.cumsum([0, *map(len, block_words)])
    )
    word_bytes = Ragged.from_bytes(words.distinct)
    ids = merges.merge(Ragged(byte_ids[word_bytes.values], word_bytes.offsets))
    serialized_ids = [_serialize_ragged(ids.take(codes)) for codes in words.codes]
    return pa.table(
        [*records.drop_columns("arrays").columns, serialized_ids],
        schema=_SHUFFLE_RECORD_SCHEMA,
    )


def _reassemble_documents(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild a block's documents from its layout and encoded words. Skip word buckets."""
    if layouts and layouts["route"][0].as_py() < 0:
        return _TOKENS_SCHEMA.empty_table()
    parts = [
        _deserialize_ragged(arrays, np.int32)
        for arrays in answers.sort_by("route")["arrays"].to_pylist()
    ]
    ids = Ragged.stack([Ragged.from_rows([], np.int32), *parts])
    for layout in layouts.to_pylist():
        routes = _decompress(layout["arrays"].pop(), np.int32)
        if len(layouts) == 1 and len(routes) == len(ids):
            ids_by_code = ids.take(routes.argsort(kind="stable").argsort())
            documents = _deserialize_ragged(layout["arrays"], np.int32).substitute(
                ids_by_code
            )
            return pa.table(
                [layout["doc_ids"], documents.to_lists()], schema=_TOKENS_SCHEMA
            )
    raise RuntimeError("The documents changed while they were being encoded")


def _serialize_ragged(rows: Ragged) -> list[bytes]:
    return [_compress(rows.values), _compress(rows.lengths.astype(np.int32))]


def _deserialize_ragged(arrays: list[bytes], dtype: type) -> Ragged:
    values, lengths = arrays
    return Ragged.from_lengths(
        _decompress(values, dtype), _decompress(lengths, np.int32)
    )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress an array. Byte shuffling helps small values compress."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
