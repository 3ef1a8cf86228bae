"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Iterator

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstally.operators.reshape import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "It's  THEIR'S, isn't it?  'll 're\n\n\n  two\x0bthree\x0cfour \r\n",
    "12345 3.14 x²  ½ ٣٤",
    "wide  space　\n here  \u0085 and\x1c \x1fthere",
    "café ́ İstanbul ΟΔΟΣ ǅ ß ẞ ﬁ",
    "日本語のテキスト。한국어 👩‍👩‍👧 \U0010ffff ﻿ \x00 ࢏'s",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|> \n<|endoftext|>",
    "a" * 30_001 + " " * 3_000 + "ab" * 5_000 + "!" * 2_047,
    "same same same",
    "same same same",
]

# Force even small inputs to be shuffled across multiple tasks and Arrow batches.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def random_words(seed: int, count: int) -> list[str]:
    """Generate `count` random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_rows(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "_salt", "a.b")})


def collect_after_shuffle_loss(df: DataFrame) -> Iterator[list]:
    """Yield the sorted rows, then again after dropping each shuffle's output to simulate executor loss."""
    spark_context = df.sparkSession._jsc.sc()
    tracker = spark_context.env().mapOutputTracker()
    first_shuffle_id = spark_context.newShuffleId()
    yield sorted(df.collect())
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, spark_context.newShuffleId())
    ):
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        yield sorted(df.collect())


def query_documents(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql)).to_pylist()
