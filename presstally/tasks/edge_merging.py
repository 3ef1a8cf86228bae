"""Map-side combiner for connected components: contract the edges local to a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch of edges (`a`, `b`, `a_order`, `b_order`) to (`node`, `label`) rows.

    The label is the lowest-order node in the connected component, using only that batch's edges.
    """
    for edges in batches:
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([edges["a"], edges["b"]]),
            return_index=True,
            return_inverse=True,
        )
        sort_indices = np.concatenate([edges["a_order"], edges["b_order"]])[
            first_indices
        ].argsort(kind="stable")
        nodes = nodes[sort_indices]
        src, dst = np.split(sort_indices.argsort()[endpoint_indices], 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "label": nodes[parent]})
