"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling (2006).

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder,
each document gets an exponential random key divided by its quality. Sorting by this key gives a
weighted sample without replacement, which is cut off when its total size reaches the remainder.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import unique_column_name
from presstally.llm.texts import WORD_PATTERN, sanitize_text
from presstally.operators.joins import find_hot_keys, lookup_join
from presstally.operators.ranking import running_total
from presstally.storage import frees_scratch, materialize

# Maps a source's name and zero-based position (in code point order, nulls last) to its weight.
SourceWeights = Callable[[Column, Column], Column]

MIN_QUALITY = 1e-9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name, using `default` for unlisted sources."""

    def get_weight(name: Column, position: Column) -> Column:
        cases = [
            F.when(name.eqNullSafe(key), float(value)) for key, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def cyclic_weights(*weights: float) -> SourceWeights:
    """Assign `weights` to sources in round-robin order."""
    return lambda name, position: F.lit([float(w) for w in weights])[
        position % len(weights)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the size and composition of a data mix.

    Attributes:
        weights: Relative source weights. Sources with a non-positive weight are excluded.
        scale: Size of the mix, as a multiple of the corpus size.
        max_epochs: Cap on each source's target, as a multiple of its size. Any excess is
            redistributed to the other sources by weight. If all are capped, the mix is smaller.
    """

    weights: SourceWeights
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))


def prose_ratio() -> Column:
    """Return the fraction of `text` bytes that are lowercase or caseless letters, or whitespace."""
    non_prose = F.regexp_replace(sanitize_text(), r"[a-z\s\p{Ll}\p{Lo}]+", "")
    return 1 - F.try_divide(F.octet_length(non_prose), F.octet_length(sanitize_text()))


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Add each row's `size` and number of `copies`, and its source's `source_size` and `target`.

    `size` defaults to `word_count` and `quality` to `prose_ratio`. Documents are never split, so a
    source misses its target by at most half a document. Sampling depends only on the seed and the
    rows, not on their partitioning.

    A null source is treated as a separate source. Null or negative sizes count as 0, and sources of
    size 0 are not sampled. Documents with null, NaN or non-positive quality are sampled last. Rows
    with the same source, id and quality get the same key and count as one document.
    """
    sampling_col = unique_column_name(docs, "choice")
    fields = ("size", "source_size", "target", "copies")
    planned = _assign_sample_counts(docs, sampling_col, recipe, size, quality)
    return planned.withColumns(
        {name: F.col(sampling_col)[name] for name in fields}
    ).drop(sampling_col)


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by the `copies` count from `plan_mix`."""
    sampling_col = unique_column_name(docs, "choice")
    repeats = F.explode(F.array_repeat(F.lit(True), F.col(sampling_col)["copies"]))
    return (
        _assign_sample_counts(docs, sampling_col, recipe, size, quality)
        .withColumn(sampling_col, repeats)
        .drop(sampling_col)
    )


def _assign_sample_counts(
    docs: DataFrame,
    sampling_col: str,
    recipe: MixConfig,
    size: Column | None,
    quality: Column | None,
) -> DataFrame:
    """Add a `sampling_col` struct with each row's size, sample count and source cutoff.

    Only sizes and keys are sorted. The full documents are just joined to their source's cutoff.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    key = _exponential_key(prose_ratio() if quality is None else quality, recipe.seed)
    # Non-null join key that preserves source order, with nulls last.
    source = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )

    doc_stats = materialize(
        docs.select(source.alias("source"), key.alias("key"), size.alias("size"))
    )
    cutoffs = _compute_source_cutoffs(doc_stats, recipe)
    join_key = unique_column_name(docs, "source")
    cutoffs = cutoffs.select(
        F.col("source").alias(join_key), F.struct("*").alias(sampling_col)
    )
    hot_keys = find_hot_keys(doc_stats, ["source"])
    joined = lookup_join(
        docs.withColumn(join_key, source),
        cutoffs,
        [join_key],
        "left",
        hot_keys,
        ["doc_id"],
    )

    cutoff = F.col(sampling_col)
    copies = cutoff["epochs"] + F.when(key <= cutoff["last_key"], 1).otherwise(0)
    sampling_struct = cutoff.withField("size", size).withField("copies", copies)
    return joined.withColumn(sampling_col, sampling_struct).drop(join_key)


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.ln(uniform) / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))


@frees_scratch
def _compute_source_cutoffs(ledger: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and partial-epoch `last_key`."""
    sizes = ledger.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = recipe.weights(
        F.expr("if(source = '1', NULL, substr(source, 2))"), F.col("rank") - 1
    )
    sources = materialize(
        running_total(sizes, ["source"], "source_size").select(
            "source",
            "source_size",
            F.greatest(weight, F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(recipe.max_epochs)).alias("most"),
            F.expr("running_total - source_size AS size_before"),
        )
    )
    unit_size = _size_per_weight(sources, recipe.scale)
    budgets = (
        sources.withColumn("target", F.least("most", F.col("weight") * unit_size))
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("missing", F.expr("target - epochs * source_size"))
    )

    # One global prefix sum keeps range partitions balanced even when source sizes are skewed.
    key_sizes = (
        ledger.filter("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_sizes = running_total(key_sizes, ["source", "key"], "size")
    hot_keys = find_hot_keys(sources, ["source"], weight="source_size")
    last_keys = (
        lookup_join(cumulative_sizes, budgets, ["source"], "inner", hot_keys, ["key"])
        .filter("running_total - size_before - size / 2 < missing")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return budgets.join(last_keys, "source", "left").select(
        "source", "source_size", "target", "epochs", "last_key"
    )


def _size_per_weight(sources: DataFrame, scale: float) -> float:
    """Compute the size per unit of weight after redistributing the excess from capped sources."""
    unit_size = 0.0
    while True:
        is_capped = F.col("weight") * unit_size >= F.col("most")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_unit_size = (
            (scale * total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else unit_size
        )
        if next_unit_size <= unit_size * (1 + 1e-12):
            return unit_size
        unit_size = next_unit_size
