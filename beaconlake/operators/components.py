"""Connected components by iterative graph contraction.

Edges are first range-partitioned into blocks, and each task contracts its block locally. This does most of the work
when adjacent nodes have similar ids, as with grid cells and sequential ids. Randomised contraction handles the rest
(Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with the smallest hash among itself and its
neighbours. Each iteration removes at least a quarter of the nodes in expectation, so even a long chain converges in
O(log n) iterations. The minimum is an aggregate, so a high-degree node's edges are combined before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake import settings
from beaconlake.operators import groups
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize_with_metrics

COMPONENT = "component"
_NODE, _LABEL = "_node", "_label"
_EDGE_COLUMNS = ("source", "target")


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the representative node of each row's connected component.

    ``edges`` must have two non-null columns of the node's type. Direction, duplicates and self-loops are ignored.
    """
    merges = []
    edges, blocks = _deduplicate_edges(edges.toDF(*_EDGE_COLUMNS))
    while blocks > 1:
        merge = (
            _merge_neighbours(edges, seed=len(merges))
            if merges
            else _merge_within_blocks(edges, blocks)
        )
        merges.append(merge)
        edges, blocks = _deduplicate_edges(
            _relabel(_relabel(edges, "source", merge), "target", merge)
        )

    labels = _merge_within_blocks(edges, blocks=1)
    for merge in reversed(merges):
        labels = Lookup.of(
            _relabel(merge.rows.toDF(*_EDGE_COLUMNS), "target", labels).toDF(
                _NODE, _LABEL
            ),
            "labels",
        )
    return _relabel(df.withColumn(COMPONENT, F.col(node_col)), COMPONENT, labels)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges without self-loops, materialized to truncate lineage, and the number of blocks."""
    non_loops = edges.where(F.col("source") != F.col("target"))
    distinct_edges = (
        non_loops.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(
        distinct_edges, "edges", edges=F.count("*")
    )
    return materialized, math.ceil(
        (metrics["edges"] or 0) / settings.GRAPH_BLOCK_EDGES.of(edges)
    )


def _merge_within_blocks(edges: DataFrame, blocks: int) -> Lookup:
    node_type = edges.schema["source"].dataType.simpleString()
    partitioned = edges.repartitionByRange(blocks, *_EDGE_COLUMNS)
    labels = groups.map_partitions(
        partitioned, _label_block, f"{_NODE} {node_type}, {_LABEL} {node_type}"
    )
    return Lookup.of(labels.groupBy(_NODE).agg(F.min(_LABEL).alias(_LABEL)), "merges")


def _merge_neighbours(edges: DataFrame, seed: int) -> Lookup:
    min_hash_node = F.least(
        *(
            F.struct(F.xxhash64(col, F.lit(seed)), F.col(col).alias("node"))
            for col in _EDGE_COLUMNS
        )
    )
    candidates = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias(_NODE), min_hash_node.alias("offer")
    )
    return Lookup.of(
        candidates.groupBy(_NODE).agg(F.min("offer")["node"].alias(_LABEL)), "merges"
    )


def _relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    labelled = labels.attach_to(df.withColumn(_NODE, F.col(column)), [_NODE], "left")
    return labelled.withColumn(column, F.coalesce(_LABEL, column)).select(*df.columns)


def _label_block(edges: pa.Table) -> pa.Table:
    """Label a block's components with union-find, linking each tree to its smallest neighbour and compressing paths."""
    nodes = pc.unique(pa.chunked_array(edges["source"].chunks + edges["target"].chunks))
    source, target = (
        pc.index_in(edges[col], nodes).to_numpy() for col in _EDGE_COLUMNS
    )
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table({_NODE: nodes, _LABEL: nodes.take(root)})
