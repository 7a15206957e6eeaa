"""The partition-local step of connected components, which each task runs on its own edges."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module's code with the tasks so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def label_edge_batches(
    odd_multiplier: int, edges_per_pass: int
) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that labels each node with the lowest-priority node in its local component.

    A node's priority is its id times ``odd_multiplier`` modulo 2**64, which permutes ids without collisions.
    """

    def label_partition(batches: Batches) -> Batches:
        for edges in _chunk_edge_batches(batches, edges_per_pass):
            endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
            permuted_ids = (endpoints.view(np.uint64) * np.uint64(odd_multiplier)).view(
                np.int64
            )
            priorities, first_indices, inverse_indices = np.unique(
                permuted_ids, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = _find_component_roots(len(nodes), *inverse_indices.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
            )

    return label_partition


def _chunk_edge_batches(batches: Batches, edges_per_pass: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= edges_per_pass:
            yield buffer.slice(0, edges_per_pass)
            buffer = buffer.slice(edges_per_pass)
    if buffer:
        yield buffer


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: link higher roots to lower ones, compress paths, and repeat."""
    roots = np.arange(node_count)
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
