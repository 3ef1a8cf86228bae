"""Entry points that run each operator on a directory of tables: `query(spark, data_dir)`.

The tables are `documents`, `labels` and `embeddings`. For operators with large outputs, the query
returns checksums instead. Vocabulary files are loaded from the directory given by the
`TOKENIZER_DIR` environment variable.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.llm import byte_bpe, quality
from presstally.llm.chat import ChatEncoder, format_conversations, recover_conversations
from presstally.llm.minhash import SimilarityConfig
from presstally.llm.mixing import (
    MixConfig,
    plan_mix,
    prose_ratio,
    cyclic_weights,
    word_count,
)
from presstally.llm.near_duplicates import find_near_duplicates
from presstally.llm.neighbours import nearest_neighbours
from presstally.llm.pretokens import resolve_tokenizer_path
from presstally.llm.sharding import assign_shards
from presstally.llm.token_counts import count_tokens
from presstally.llm.token_store import read_token_store, write_token_store
from presstally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from presstally.sources.tables import table_path
from presstally.storage import new_temp_path, materialize

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

DEFAULT_MIX_CONFIG = MixConfig(cyclic_weights(3, 1, 2), scale=1.5, max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with an id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 2,048-token context."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return token_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 2048 AS over_limit"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and bytes."""
    return encode_and_verify(read_corpus_table(spark, data_dir)).drop("ids")


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(resolve_tokenizer_path(BYTE_RANKS))
    tokens = byte_bpe.encode(docs, vocabulary, decoded=True)
    # JSON is by far the cheapest way to serialize the ids as a comma-separated string.
    return tokens.withColumn("json", F.to_json("ids").cast("binary")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(substr(json, 2, length(json) - 2), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count; return positions, sizes and checksums."""
    return assign_shards(read_corpus_table(spark, data_dir), shards=24).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    store_path = new_temp_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_store(
        docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    stored_tokens = read_token_store(spark, store_path, as_bytes=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus size."""
    metric_cols = word_count().alias("words"), prose_ratio().alias("quality")
    docs = materialize(
        read_corpus_table(spark, data_dir).select("doc_id", "source", *metric_cols)
    )
    return plan_mix(
        docs, DEFAULT_MIX_CONFIG, F.col("words"), F.col("quality")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 85%."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir), labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and result under the standard policy."""
    return quality.apply_policy(_build_quality_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words regained by disabling each rule in each policy."""
    return quality.ablate_rules(_build_quality_metrics(spark, data_dir))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and hash the text decoded from each one's token ids and loss mask."""
    encoder = ChatEncoder.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    parts = recover_conversations(
        format_conversations(turns, encoder), encoder
    ).selectExpr(
        "CAST(conv_id AS bigint)",
        "part",
        "parts = 1 AS is_whole",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS transcript",
        "array_join(loss_texts, '') AS loss",
        "length(formatted) AS formatted_chars",
    )
    # Hash single-part conversations map-side, so only multi-part ones shuffle their full text.
    payload_cols = {
        name: F.expr(f"if(is_whole, unhex(sha2({name}, 256)), binary({name}))")
        for name in ("transcript", "loss")
    }
    return (
        parts.withColumns({"loss_chars": F.length("loss"), **payload_cols})
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            _digest_conversations,
            "conv_id bigint, n_turns bigint, turns_sha256 string, "
            "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
        )
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _build_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.write_quality_metrics(
        read_corpus_table(spark, data_dir), new_temp_path(spark, "ledger")
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    """Hash a conversation's parts in order, since SHA-256 is sequential, and sum their counts."""
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"])
        loss_hash.update(part["loss"])
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": (
            part["transcript"] if part["is_whole"] else transcript_hash.digest()
        ).hex(),
        "loss_chars": loss_chars,
        "loss_sha256": (part["loss"] if part["is_whole"] else loss_hash.digest()).hex(),
        "formatted_chars": formatted_chars,
    }
