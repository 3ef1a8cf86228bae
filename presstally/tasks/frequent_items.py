"""A weighted Misra-Gries summary of one partition."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCHES_PER_MERGE = 50


def summarise(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Reduce (`group`, `item`, `weight`) rows to at most `counters` items per group.

    Weight subtracted by pruning is assigned to a null item, so each group's total stays exact.
    """
    summaries = []
    while new_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        combined = pa.concat_tables(
            [*summaries, pa.Table.from_batches(new_batches)], promote_options="default"
        )
        totals = combined.group_by(["group", "item"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        totals = totals.rename_columns({"weight_sum": "weight"})
        summaries = [
            _prune_counters(totals.filter(pc.equal(totals["group"], group)), counters)
            for group in totals["group"].unique()
        ]
    for summary in summaries:
        yield from summary.to_batches()


def _prune_counters(group: pa.Table, counters: int) -> pa.Table:
    """Subtract the (`counters` + 1)-th largest weight from each item and keep those above zero."""
    items = group.drop_null()
    if items.num_rows <= counters:
        return group
    weights = items["weight"].to_numpy()
    decremented = weights - np.partition(weights, -counters - 1)[-counters - 1]
    retained_items = items.set_column(2, "weight", pa.array(decremented)).filter(
        decremented > 0
    )
    residual_weight = pc.sum(group["weight"]).as_py() - int(
        decremented[decremented > 0].sum()
    )
    residual_row = {
        "group": group["group"][0].as_py(),
        "item": None,
        "weight": residual_weight,
    }
    return pa.concat_tables(
        [retained_items, pa.Table.from_pylist([residual_row])],
        promote_options="default",
    )
