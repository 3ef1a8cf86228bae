"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the directory of the input
tables. Every stage except the last preserves the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from presstally.llm.mixing import mix_sources
from presstally.llm.near_duplicates import drop_near_duplicates
from presstally.llm.quality import drop_low_quality
from presstally.llm.queries import (
    DEFAULT_MIX_CONFIG,
    encode_and_verify,
    read_corpus_table,
    toxicity_model,
)
from presstally.llm.toxicity import drop_toxic
from presstally.storage import frees_scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampling produces duplicate rows."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded bytes."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to `documents`, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
