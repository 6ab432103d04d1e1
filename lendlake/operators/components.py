"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import IterationCheckpoint, materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task holds in memory.
BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of two-column `edges` with its `component` and component `size`.

    A component is identified by its smallest node.
    """
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label", spread_by="node").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with a `label`, the representative node of its component.

    Each iteration contracts every node into the node with the lowest hash rank that it can reach
    within a single chunk of edges. Under any partitioning the candidates include its neighbours, so
    any graph shrinks by a constant factor and even a long path needs only a logarithmic number of
    iterations. The final iteration runs once the remaining edges fit in one chunk.
    """
    checkpoint = IterationCheckpoint(edges=F.count("*"))
    graph = checkpoint.save(_deduplicate_edges(edges))
    rows_per_batch = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    contractions = []
    while checkpoint.measured["edges"] > BATCHES_PER_CHUNK * max(rows_per_batch, 1):
        local_labels = _find_local_representatives(
            graph, len(contractions), BATCHES_PER_CHUNK
        )
        contraction = materialize(
            local_labels.groupBy("node").agg(F.min_by("label", "rank").alias("label"))
        )
        contractions.append(contraction)
        relabelled_edges = lookup_join(
            graph, contraction.toDF("a", "new_a"), "a", spread_by="b"
        )
        relabelled_edges = lookup_join(
            relabelled_edges,
            contraction.toDF("b", "new_b"),
            "b",
            spread_by="a",
            keys_from=graph,
        )
        graph = checkpoint.save(
            _deduplicate_edges(relabelled_edges.select("new_a", "new_b"))
        )

    labels = materialize(
        _find_local_representatives(graph.coalesce(1), len(contractions), None).drop(
            "rank"
        )
    )
    for contraction in reversed(contractions):
        joined_df = lookup_join(
            contraction, labels.toDF("label", "final"), "label", spread_by="node"
        )
        labels = materialize(
            joined_df.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, ordered so a < b, without self-loops."""
    endpoint_cols = edges.columns
    ordered_edges = edges.select(
        F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
    )
    return ordered_edges.filter(F.col("a") != F.col("b")).distinct()


def _find_local_representatives(
    graph: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    """Return the `rank` and `label` of the lowest-ranked node connected to each `node`, per edge chunk."""

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        parents = np.arange(num_nodes)
        while not np.array_equal(roots_a := parents[a], roots_b := parents[b]):
            np.minimum.at(
                parents, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b)
            )
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
        return parents

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            edges = pa.Table.from_batches(chunk)
            endpoints = [
                pa.table({"node": edges[end], "rank": edges[f"rank_{end}"]})
                for end in "ab"
            ]
            grouped = pa.concat_tables(endpoints).group_by(
                ["node", "rank"], use_threads=False
            )
            nodes = grouped.aggregate([]).sort_by("rank")
            a, b = (pc.index_in(edges[end], nodes["node"]).to_numpy() for end in "ab")
            roots = nodes.take(find_roots(a, b, len(nodes)))
            labels = {
                "node": nodes["node"],
                "rank": roots["rank"],
                "label": roots["node"],
            }
            yield from pa.table(labels).to_batches()

    node_type = graph.schema["a"].dataType.simpleString()
    ranked_edges = graph.withColumns(
        {f"rank_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    return ranked_edges.mapInArrow(
        label_chunks, f"node {node_type}, rank long, label {node_type}"
    )
