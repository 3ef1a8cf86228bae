"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one intact at nearly the same
position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings that share such a segment form a
block, and comparisons happen only within blocks. Titles in a series share most of their segments,
so oversized blocks are split again on the text that remains after removing the shared segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.operators.reshape import union_reports, drop_null_rows
from presstally.storage import materialize

# A block is oversized when both sides have more than this many strings in it. Any other block
# needs at most this many comparisons per string.
BLOCK_SPLIT_THRESHOLD = 32


def find_fuzzy_matches(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    within: Sequence[str] = (),
    split_threshold: int = BLOCK_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return all distinct (`probe`, `target`, `distance`) matches within `max_distance` edits.

    Both inputs need a `text` column. Rows match only if their `within` columns are equal, and
    those columns are included in the output. In each input, `text` should be unique per `within`
    group.
    """
    target_specs = [(segment, 0, 0) for segment in range(max_distance + 1)]
    # For some intact segment i, exactly i edits precede it and the remaining edits follow it.
    probe_specs = [
        (segment, shift, shift + suffix_length_diff)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        for suffix_length_diff in range(
            segment - max_distance, max_distance - segment + 1
        )
    ]
    probes, targets = _assign_initial_blocks(
        probes, "probe", within
    ), _assign_initial_blocks(targets, "target", within)
    candidates = []
    while True:
        probes = _split_blocks(probes, probe_specs, max_distance + 1)
        targets = _split_blocks(targets, target_specs, max_distance + 1)
        oversized_blocks = materialize(
            _find_oversized_blocks(probes, targets, split_threshold, max_distance)
        )
        is_last_split = oversized_blocks.isEmpty()
        joinable_probes = (
            probes
            if is_last_split
            else probes.join(oversized_blocks, "block", "left_anti")
        )
        candidates.append(
            joinable_probes.drop("rest").join(targets.drop("rest"), [*within, "block"])
        )
        if is_last_split:
            break
        probes, targets = (
            materialize(df.join(oversized_blocks, "block", "left_semi").distinct())
            for df in (probes, targets)
        )

    distance = F.levenshtein("probe", "target", max_distance)
    return (
        union_reports(*candidates)
        .select(*within, "probe", "target", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _assign_initial_blocks(
    df: DataFrame, output_col: str, within: Sequence[str]
) -> DataFrame:
    return drop_null_rows(df, *within, "text").select(
        *within,
        F.col("text").alias(output_col),
        F.col("text").alias("rest"),
        F.xxhash64(F.lit(0), *within).alias("block"),
    )


def _split_blocks(
    df: DataFrame, segment_specs: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Assign each string to one sub-block per segment spec, removing that segment from `rest`.

    Each spec holds the target's segment index, the segment's shift in this string, and this
    string's length minus the target's.
    """
    specs_sql = ", ".join(f"struct{spec}" for spec in segment_specs)
    return (
        df.selectExpr("*", f"inline(array({specs_sql})) AS (segment, shift, growth)")
        .selectExpr(
            "*",
            "length(rest) - growth AS size",
            f"size * segment DIV {num_segments} + shift AS start",
            f"size * (segment + 1) DIV {num_segments} + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *[name for name in df.columns if name not in ("block", "rest")],
            "xxhash64(block, size, segment, substr(rest, start + 1, stop - start)) AS block",
            "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
        )
    )


def _find_oversized_blocks(
    probes: DataFrame, targets: DataFrame, split_threshold: int, max_distance: int
) -> DataFrame:
    # Further splits cannot separate targets with at most `max_distance` characters left in `rest`.
    splittable_targets = targets.filter(F.length("rest") > max_distance)
    return (
        probes.selectExpr("block", "true AS is_probe")
        .union(splittable_targets.selectExpr("block", "false"))
        .groupBy("block")
        .agg(
            F.expr("least(count_if(is_probe), count_if(NOT is_probe)) AS smaller_side")
        )
        .filter(F.col("smaller_side") > split_threshold)
        .select("block")
    )
