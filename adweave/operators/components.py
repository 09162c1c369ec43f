"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from adweave.operators.joins import broadcast_if_small
from adweave.runtime import checkpoint, scratch_table

LINKS_PER_TASK = 2_000_000


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_crossing = roots[left] != roots[right]
        left = roots[left[is_crossing]]
        right = roots[right[is_crossing]]
    return roots


def _merge(
    batches: Iterator[pa.RecordBatch], step: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's links into local components, about ``limit`` links at a time.

    Each component's root is chosen by a hash salted with ``step``, so no ordering of ids, such as
    a long ascending chain, can slow down the contraction.
    """

    def merge_batches(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in (0, 1) for batch in buffered]
        )
        encoded = endpoints.dictionary_encode()
        hashes = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False))
        priority = pd.util.hash_array(hashes + np.uint64(step)).view(np.int64)
        order = np.argsort(priority)
        left, right = np.argsort(order)[encoded.indices.to_numpy()].reshape(2, -1)
        roots = order[find_local_roots(left, right, len(order))]
        nodes = encoded.dictionary
        return pa.record_batch(
            {
                "node": nodes.take(order),
                "root": nodes.take(roots),
                "priority": priority[roots],
            }
        )

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield merge_batches(buffered)
            buffered = []
    if buffered:
        yield merge_batches(buffered)


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node``'s ``component`` and component ``size``, given a two-column edge list.

    A component is identified by its smallest node. Each task merges its links into local
    components. A node that appears in several of them links them together, which gives a smaller
    graph for the next iteration, until no links remain. Those links are partitioned by source
    rather than destination, so a component that receives most of them does not cause skew.
    """
    node_type = links.dtypes[0][1]
    schema = f"node {node_type}, root {node_type}, priority bigint"
    labels_by_step: list[DataFrame] = []
    is_last_step = False
    while True:
        merge_partition = partial(
            _merge, step=len(labels_by_step), limit=links_per_task
        )
        local_components = checkpoint(links.mapInArrow(merge_partition, schema))
        if is_last_step:
            labels_by_step.append(
                local_components.select("node", col("root").alias("label"))
            )
            break
        label = min_by("root", "priority").alias("label")
        labels_by_step.append(checkpoint(local_components.groupBy("node").agg(label)))
        cross_links = local_components.join(labels_by_step[-1], "node").where(
            col("root") != col("label")
        )
        links = scratch_table(cross_links.select("root", "label").distinct())
        num_partitions = math.ceil(links.count() / links_per_task)
        if num_partitions == 0:
            break
        links = links.repartition(num_partitions, "root")
        is_last_step = num_partitions == 1

    labels = labels_by_step.pop()
    for step_labels in reversed(labels_by_step):
        resolved = step_labels.join(labels.toDF("label", "final"), "label", "left")
        labels = checkpoint(
            resolved.select("node", coalesce("final", "label").alias("label"))
        )
    summary = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    summary = broadcast_if_small(checkpoint(summary))
    return labels.join(summary, "label").select("node", "component", "size")
