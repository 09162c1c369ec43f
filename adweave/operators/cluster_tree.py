"""Distributed construction of a cluster hierarchy and selection of its most stable clusters.

This is the HDBSCAN* condensed tree with excess-of-mass selection (Campello, Moulavi and Sander,
2013). A link exists up to its ``level``. As the level rises, links are removed (ties at the same
time) and connected components smaller than ``min_size`` fall out of their cluster. If one component
remains, it continues the cluster. If several remain, they become its children.

No task has to hold all points. Links are range-partitioned by level into *bands* of bounded size,
and each band's endpoints are replaced by the components formed by all stronger bands. This takes
about log2(bands) connected-components runs. Each band is then merged in its own task, which emits
*stretches*: the segments of cluster lifetimes that fall within that band. Only the stretches are
gathered into a single task.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    getbit,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave.functions.numbers import integer_divide
from adweave.operators.components import connected_components, find_local_roots
from adweave.runtime import apply_by_key, checkpoint, scratch_table, small_frame

BAND_LINKS = 1_000_000

_ROOT = 2**62
# Rows with non-null ``points`` are stretches. The other rows assign component ``number`` either to
# a stretch and level, or to another component (``same_as``) whose assignment it shares.
_MERGES = """
    stretch bigint, level double, points bigint, mass double, parent bigint, entered_as bigint,
    left_as bigint, number bigint, same_as bigint
"""
_TREE = """
    stretch bigint, cluster bigint, parent bigint, depth int, birth double, stability double,
    chosen bigint
"""


class ClusterTree(NamedTuple):
    clusters: DataFrame
    """``cluster``, its ``parent``, ``depth``, ``birth`` level, ``stability`` and ``selected``."""
    points: DataFrame
    """``number``, its deepest ``cluster``, the ``level`` at which it falls out of that cluster, and
    the selected cluster that contains it (``chosen``), if any."""


def strongest_forest(links: pa.Table, strength: str) -> pa.Table:
    """Return the maximum spanning forest by Boruvka's algorithm, sorted by descending ``strength``.

    The forest has the same connected components as the full set of links at every level.
    """
    links = links.sort_by([(strength, "descending")])
    endpoints = np.column_stack([links["number"], links["other"]])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    remaining = np.arange(len(links))
    in_forest = np.zeros(len(links), bool)
    while (is_crossing := endpoints[:, 0] != endpoints[:, 1]).any():
        remaining = remaining[is_crossing]
        endpoints = endpoints[is_crossing]
        strongest = np.unique(endpoints, return_index=True)[1] // 2
        in_forest[remaining[strongest]] = True
        endpoints = find_local_roots(*endpoints[strongest].T, len(nodes))[endpoints]
    return links.filter(in_forest)


def _contract_links(links: DataFrame, num_bands: int) -> DataFrame:
    """Replace each endpoint with the component it belongs to at the start of its band.

    A component is identified by its smallest point. Each pass splits every group of consecutive
    bands in two and contracts the stronger half's components in the weaker half's links.
    """
    band = col("band")
    for bit in reversed(range((num_bands - 1).bit_length())):
        band_group, is_weaker = shiftright(band, bit + 1), getbit(band, lit(bit)) == 1
        node_keys = {
            endpoint: col(endpoint) * num_bands + band_group
            for endpoint in ("number", "other")
        }
        stronger, weaker = links.where(~is_weaker), links.where(is_weaker)
        components = connected_components(
            stronger.select(*node_keys.values()).toDF(*node_keys)
        ).drop("size")
        endpoint_sizes = (
            stronger.select(node_keys[endpoint].alias("node"), f"{endpoint}_size")
            for endpoint in node_keys
        )
        components = checkpoint(
            components.join(DataFrame.union(*endpoint_sizes).distinct(), "node")
        )
        sizes = components.groupBy("component").agg(F.sum("number_size").alias("size"))
        min_point = integer_divide(col("component"), lit(num_bands)).alias("least")
        component_lookup = components.join(sizes, "component").select(
            "node", min_point, "size"
        )
        for endpoint, size_col in (("number", "number_size"), ("other", "other_size")):
            replacements = {
                endpoint: coalesce("least", endpoint),
                size_col: coalesce("size", size_col),
            }
            joined = weaker.withColumn("node", node_keys[endpoint]).join(
                component_lookup, "node", "left"
            )
            weaker = joined.withColumns(replacements).select(links.columns)
        links = scratch_table(
            stronger.union(weaker.where(col("number") != col("other")))
        )
    return links


def _merge_band(links: pa.Table, min_size: int, schema: pa.Schema) -> pa.Table:
    """Merge a band's components with union-find, strongest link first, to build it bottom-up."""
    base_id = links["band"][0].as_py() << 32
    links = strongest_forest(links, "level")
    ids, endpoints = np.unique(
        np.c_[links["number"], links["other"]], return_inverse=True
    )
    sizes = np.zeros(len(ids), np.int64)
    sizes[endpoints] = np.c_[links["number_size"], links["other_size"]]
    ids, sizes, parents = ids.tolist(), sizes.tolist(), list(range(len(ids)))
    stretches, assignments = [], []

    def find(component: int) -> int:
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component

    def add_stretch(**fields) -> dict:
        stretches.append(
            {"stretch": base_id + len(stretches), "points": 0, "mass": 0.0, **fields}
        )
        return stretches[-1]

    open_stretches = {
        i: add_stretch(entered_as=ids[i])
        for i in range(len(ids))
        if sizes[i] >= min_size
    }
    undersized = {i: [ids[i]] for i in range(len(ids)) if sizes[i] < min_size}
    for pair, level in zip(endpoints.tolist(), links["level"].to_pylist()):
        a, b = sorted(map(find, pair))
        if sizes[a] + sizes[b] < min_size:
            undersized[a] += undersized.pop(b)
        else:
            children = [
                open_stretches.pop(component)
                for component in (a, b)
                if component in open_stretches
            ]
            open_stretches[a] = current = (
                children.pop() if len(children) == 1 else add_stretch(level=level)
            )
            for child in children:
                child["parent"] = current["stretch"]
            for component in undersized.keys() & {a, b}:
                current["points"] += sizes[component]
                current["mass"] += sizes[component] * level
                assignment = {"stretch": current["stretch"], "level": level}
                assignments += [
                    {"number": member, **assignment}
                    for member in undersized.pop(component)
                ]
        parents[b], sizes[a] = a, sizes[a] + sizes[b]
    for component, stretch in open_stretches.items():
        stretch["left_as"] = ids[component]
    assignments += [
        {"number": member, "same_as": members[0]}
        for members in undersized.values()
        for member in members[1:]
    ]
    return pa.Table.from_pylist(stretches + assignments, schema)


@dataclass(eq=False)
class _Stretch:
    """A segment of a cluster's lifetime that ends at ``level``.

    ``points`` counts the points that fall out during the segment, and ``staying`` those that remain
    at its end. ``above`` is the parent segment.
    """

    stretch: int
    level: float | None
    points: int
    mass: float
    above: "_Stretch | None" = None
    staying: int = 0

    @property
    def start(self) -> float:
        return self.above.level if self.above else 0.0

    @property
    def stability(self) -> float:
        return (
            self.mass
            - self.points * self.start
            + self.staying * (self.level - self.start)
        )


def _link_stretches(rows: list[dict]) -> list[_Stretch]:
    """Link the stretches of all bands into a tree.

    ``rows`` must list children before parents. The root comes last, with the total point count.
    """
    stretches_by_id = {
        row["stretch"]: _Stretch(
            row["stretch"], row["level"], row["points"], row["mass"]
        )
        for row in rows
    }
    root, open_stretches = stretches_by_id[_ROOT], {}
    for row, stretch in zip(rows[:-1], stretches_by_id.values()):
        stretch.above = stretches_by_id.get(row["parent"], root)
        if row["entered_as"] is not None:
            previous = open_stretches.pop(row["entered_as"])
            previous.above, stretch.level = stretch, previous.level
        open_stretches[row["left_as"]] = stretch
    for stretch in list(stretches_by_id.values())[:-1]:
        stretch.above.staying += stretch.staying + stretch.points
    root.points -= root.staying
    root.mass = root.points * root.level
    return list(stretches_by_id.values())


def _condense_tree(rows: pa.Table, lone_root: bool, schema: pa.Schema) -> pa.Table:
    """Assign each stretch to a cluster and select clusters by excess of mass."""
    *stretches, root = _link_stretches(rows.sort_by("stretch").to_pylist())
    # Tied links were merged one at a time, so collapse the resulting zero-length stretches.
    canonical = {root: root}
    for node in reversed(stretches):
        canonical[node] = node if node.level > node.start else canonical[node.above]
    child_counts = Counter(
        canonical[node.above] for node in stretches if canonical[node] is node
    )
    cluster = {root: root}
    parent = {}
    depth = {root: 0}
    for node in reversed(stretches):
        is_new_cluster = (
            canonical[node] is node and child_counts[canonical[node.above]] > 1
        )
        cluster[node] = node if is_new_cluster else cluster[node.above]
        if is_new_cluster:
            parent[node], depth[node] = (
                cluster[node.above],
                depth[cluster[node.above]] + 1,
            )

    stability = Counter()
    descendant_stability = Counter()
    for node in cluster:
        stability[cluster[node]] += node.stability
    for node in reversed(parent):
        descendant_stability[parent[node]] += max(
            stability[node], descendant_stability[node]
        )
    chosen = {root: _ROOT if lone_root and not parent else None}
    for node, parent_node in parent.items():
        is_selected = (
            chosen[parent_node] is None
            and stability[node] >= descendant_stability[node]
        )
        chosen[node] = node.stretch if is_selected else chosen[parent_node]

    def to_row(node: _Stretch, head: _Stretch) -> dict:
        parent_id = parent[head].stretch if head in parent else None
        cluster_fields = depth[head], head.start, stability[head], chosen[head]
        return dict(
            zip(schema.names, (node.stretch, head.stretch, parent_id, *cluster_fields))
        )

    return pa.Table.from_pylist(
        [to_row(node, head) for node, head in cluster.items()], schema
    )


def build_cluster_tree(
    points: DataFrame,
    links: DataFrame,
    min_size: int,
    base_level: float,
    lone_root: bool = False,
) -> ClusterTree:
    """Build the condensed tree of ``points`` from ``(number, other, level)`` links.

    ``points`` must be materialized and keyed by ``number``. All points are treated as connected up
    to ``base_level``, which must be positive and no higher than any link's level. The root has
    birth level 0 and is selected only if ``lone_root`` is set and it has no children.
    """
    if min_size < 2:
        raise ValueError("A cluster needs at least two points.")
    links = checkpoint(links.toDF("number", "other", "level"))
    num_bands = max(math.ceil(links.count() / BAND_LINKS), 1)
    initial_size = lit(1).cast("bigint")
    links = links.repartitionByRange(
        num_bands, desc("level"), "number", "other"
    ).withColumns(
        {
            "band": spark_partition_id(),
            "number_size": initial_size,
            "other_size": initial_size,
        }
    )
    links = _contract_links(checkpoint(links), num_bands) if num_bands > 1 else links
    merges_schema, tree_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_MERGES, _TREE)
    )
    merges = checkpoint(
        apply_by_key(links, ["band"], _merge_band, _MERGES, min_size, merges_schema)
    )

    # A component may grow in every band before it joins a stretch. Resolve the resulting
    # ``same_as`` chains by pointer jumping: each self-join halves their length.
    assignments = merges.where(isnull("points")).select(
        "number", "same_as", "stretch", "level"
    )
    for _ in range((num_bands - 1).bit_length()):
        next_hop = assignments.toDF("same_as", "further", "stretch", "level")
        advanced = (
            assignments.select("number", "same_as")
            .join(next_hop, "same_as")
            .drop("same_as")
        )
        assignments = checkpoint(assignments.where(isnull("same_as")).union(advanced))

    root = small_frame(
        links.sparkSession, [(_ROOT, base_level, points.count())], _MERGES
    )
    stretches = merges.where(~isnull("points")).union(root).withColumn("all", lit(0))
    tree = checkpoint(
        apply_by_key(stretches, ["all"], _condense_tree, _TREE, lone_root, tree_schema)
    )
    clusters = tree.where(col("stretch") == col("cluster")).drop("stretch")

    # A point that falls out exactly at a cluster's birth level belongs to the parent instead.
    deepest = when(col("level") > col("birth"), col("cluster")).otherwise(col("parent"))
    is_selected = col("chosen").eqNullSafe(col("cluster"))
    return ClusterTree(
        clusters.withColumn("selected", is_selected).drop("chosen"),
        points.select("number")
        .join(assignments, "number", "left")
        .fillna({"stretch": _ROOT, "level": base_level})
        .join(tree, "stretch")
        .select("number", deepest.alias("cluster"), "level")
        .join(clusters.select("cluster", "chosen"), "cluster"),
    )
