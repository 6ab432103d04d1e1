"""Block-partitioned weighted PageRank: edges stay in their block and only deltas are exchanged."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.operators.lookup import lookup_join
from lendlake.operators.sizes import get_shuffle_partitions
from lendlake.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

EDGES_PER_PART = 50_000
# Approximate maximum number of nodes plus edges that a task holds in memory.
BLOCK_SIZE = 1_000_000
# Steps that run as one Spark query before the scores are checkpointed and tested for convergence.
STEPS_PER_PASS = 10
# Floating-point sums depend on summation order, so their last digits never converge.
MIN_TOLERANCE = 1e-12
# Node ids are in [0, NODE_LIMIT). Part p of a node has the id node + p * NODE_LIMIT.
NODE_LIMIT = 2**40

# Each binary value is a serialized numpy array: one row per element would be many times larger.
_BLOCK_SCHEMA = """block int, node binary, scored binary, rate binary,
    fanout binary, place binary, weight binary, wants array<struct<sender int, nodes binary>>"""
_MESSAGE_SCHEMA = "block int, sender int, numbers binary"
_STATE_SCHEMA = (
    "block int, state binary, total double, unsent double, senders long, unsettled long"
)
# Sender id of the message that carries a block's own progress to the next step.
_SELF_SENDER = -1
# Deltas are quantized by dropping this many low bits, leaving the top 16 bits of the double.
_CUT_BITS = 48


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute the `score` of each `node`, a serial id, from `edges` with src, dst and weight.

    Solves x = b + damping * P'x, where b is the same for all nodes. For any b, the solution is
    proportional to the PageRank, so dangling nodes need no global sum in each step.

    In each step, a node sends the delta of its x, quantized to two bytes, or nothing if the delta
    is negligible. It tracks what it has sent, so the residual is sent later and nothing is lost.
    Converged nodes therefore cost almost nothing while others need more steps. Iteration stops
    when no node's residual exceeds `tolerance` times its x; each score's relative error is then
    about `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    if tolerance < MIN_TOLERANCE:
        raise ValueError(f"The tolerance must be at least {MIN_TOLERANCE}.")
    edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
    parallelism = min(
        nodes.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(nodes),
    )
    num_blocks = max(
        parallelism, math.ceil((nodes.count() + metrics["edges"]) / BLOCK_SIZE)
    )
    packed = materialize(
        _build_blocks(*_split_hubs(nodes, edges, damping, edges_per_part), num_blocks)
    )
    blocks = _with_routing_table(packed, num_blocks).persist()
    try:
        states, total = _iterate_until_converged(blocks, num_blocks, damping, tolerance)
    finally:
        blocks.unpersist()
    return _scores(packed.join(states.hint("merge"), "block"), total)


def _split_hubs(
    nodes: DataFrame, edges: DataFrame, damping: float, edges_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Split high in-degree nodes into parts, and return all parts and the rewired edges.

    A part's `rate` is the fraction of its x that it sends per unit of edge weight. Part 0 is the
    node itself, and the only one that is `scored`. A hub's incoming edges are hash-distributed
    across extra parts, which are placed in other blocks and forward all they receive to the hub.
    """
    endpoints = (
        nodes.select("node", F.lit(0.0).alias("out"), F.lit(1).alias("load"))
        .union(edges.select("src", F.col("weight").cast("double"), F.lit(0)))
        .union(edges.select("dst", F.lit(0.0), F.lit(1)))
    )
    node_stats = materialize(
        endpoints.groupBy("node").agg(
            F.zeroifnull(F.try_divide(F.lit(damping), F.sum("out"))).alias("rate"),
            F.ceil(F.sum("load") / edges_per_part).alias("parts"),
        )
    )
    dst, num_parts = F.col("dst"), F.col("parts")
    hubs = materialize(
        node_stats.where(num_parts > 1).select(F.col("node").alias("dst"), "parts")
    )
    part_index = F.pmod(F.xxhash64("src"), F.coalesce(num_parts, F.lit(1)))
    rewired_edges = lookup_join(edges, hubs, "dst", spread_by="src").select(
        "src",
        (dst + part_index * NODE_LIMIT).alias("dst"),
        F.zeroifnull("weight").alias("weight"),
    )
    part_ids = F.sequence(
        dst + NODE_LIMIT, dst + (num_parts - 1) * NODE_LIMIT, F.lit(NODE_LIMIT)
    )
    extra_parts = hubs.withColumn("node", F.explode(part_ids))
    primary_parts = node_stats.select("node", (num_parts > 0).alias("scored"), "rate")
    return (
        primary_parts.union(extra_parts.select("node", F.lit(False), F.lit(1.0))),
        rewired_edges.union(extra_parts.select("node", "dst", F.lit(1.0))),
    )


def _build_blocks(nodes: DataFrame, edges: DataFrame, num_blocks: int) -> DataFrame:
    """Pack the graph into one row per block, holding its nodes and their incoming edges.

    `wants` lists the source nodes whose deltas the block needs. In that order, each source has
    `fanout` edges, and each edge a `weight` and a `place`: its destination's index in the block.
    """
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(num_blocks)).cast("int")

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def pack_block(block_nodes: pa.Table, in_edges: pa.Table) -> pa.Table:
        sort_keys = [("sender", "ascending"), ("src", "ascending")]
        block_nodes, in_edges = block_nodes.sort_by("node"), in_edges.sort_by(sort_keys)
        by_source = in_edges.group_by(["sender", "src"], use_threads=False)
        sources = by_source.aggregate([("dst", "count")]).sort_by(sort_keys)
        senders, offsets = np.unique(sources["sender"].to_numpy(), return_index=True)
        sources_by_sender = np.split(sources["src"].to_numpy(), offsets[1:])
        arrays = {
            **{name: block_nodes[name] for name in ("node", "scored", "rate")},
            "fanout": sources["dst_count"].cast(pa.int32()),
            "place": pc.index_in(in_edges["dst"], block_nodes["node"]),
            "weight": in_edges["weight"],
        }
        row = {name: values.to_numpy().tobytes() for name, values in arrays.items()}
        subscriptions = [
            (sender, node_ids.tobytes())
            for sender, node_ids in zip(senders, sources_by_sender)
        ]
        return pa.Table.from_pylist(
            [{"block": block_nodes["block"][0], **row, "wants": subscriptions}], schema
        )

    nodes = nodes.withColumn("block", get_block_id("node"))
    edges = edges.withColumns(
        {"block": get_block_id("dst"), "sender": get_block_id("src")}
    )
    grouped_nodes, grouped_edges = (
        _partition_by_block(df, num_blocks).groupBy("block") for df in (nodes, edges)
    )
    return grouped_nodes.cogroup(grouped_edges).applyInArrow(pack_block, _BLOCK_SCHEMA)


def _partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Put each block in its own partition. Co-partitioned DataFrames join without a shuffle."""
    return df.repartitionById(num_blocks, "block")


def _with_routing_table(packed: DataFrame, num_blocks: int) -> DataFrame:
    """Partition the blocks and add `readers`: each subscribing block and the nodes it needs."""
    subscriptions = packed.select("block", F.inline("wants")).toDF(
        "reader", "block", "nodes"
    )
    readers = F.collect_list(F.struct("reader", "nodes")).alias("readers")
    routing_table = (
        _partition_by_block(subscriptions, num_blocks).groupBy("block").agg(readers)
    )
    return _partition_by_block(packed.drop("wants"), num_blocks).join(
        routing_table.hint("merge"), "block", "left"
    )


def _iterate_until_converged(
    blocks: DataFrame, num_blocks: int, damping: float, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Return the converged `state` of each block, and the sum of x over the scored nodes."""
    checkpoint = IterationCheckpoint(
        **{name: F.sum(name) for name in ("total", "unsent", "senders", "unsettled")}
    )
    # A withheld delta would have propagated for 1 / (1 - damping) steps on average.
    thresholds = {"tolerance": tolerance, "least_change": tolerance * (1 - damping)}
    states = checkpoint.save(
        _run_pass(blocks, num_blocks, steps=1, added=1, **thresholds)
    )
    while checkpoint.measured["unsettled"]:
        # Shifting b so that the residuals sum to zero removes the error component that
        # would otherwise decay most slowly.
        added = -checkpoint.measured["unsent"] / checkpoint.measured["senders"]
        prev_states = _partition_by_block(
            states.select("block", "state"), num_blocks
        ).sortWithinPartitions("block")
        try:
            # Without the count, every step would launch its own job to populate the cache.
            prev_states.persist().count()
            blocks_with_state = blocks.join(prev_states.hint("merge"), "block")
            states = checkpoint.save(
                _run_pass(
                    blocks_with_state, num_blocks, STEPS_PER_PASS, added, **thresholds
                )
            )
        finally:
            prev_states.unpersist()
    return states, checkpoint.measured["total"]


def _run_pass(
    blocks: DataFrame,
    num_blocks: int,
    steps: int,
    added: float,
    tolerance: float,
    least_change: float,
) -> DataFrame:
    """Run `steps` steps and return each block's `state`: its nodes' x and the amount already sent.

    First, b is increased by `added`. Between steps, only the progress within this pass is shuffled.
    That is zero for converged nodes, as are their deltas, and runs of zeros compress very well.
    """
    message_schema = to_arrow_schema(StructType.fromDDL(_MESSAGE_SCHEMA))

    def dequantize(deltas: np.ndarray) -> np.ndarray:
        return (deltas.astype(np.uint64) << _CUT_BITS).view(np.float64)

    def apply_messages(
        block: dict, messages: pa.Table | None
    ) -> tuple[np.ndarray, np.ndarray]:
        scored = np.frombuffer(block["scored"], bool)
        progress = np.zeros((2, len(scored)))
        if messages is not None:
            prev_progress, *payloads = messages.sort_by("sender")["numbers"].to_pylist()
            deltas = dequantize(np.frombuffer(b"".join(payloads), np.uint16))
            fanout, dst_indices = (
                np.frombuffer(block[name], np.int32) for name in ("fanout", "place")
            )
            contributions = deltas.repeat(fanout) * np.frombuffer(block["weight"])
            progress += np.frombuffer(prev_progress).reshape(2, -1)
            progress[0] += np.bincount(dst_indices, contributions, len(scored))
        state = progress + (
            np.frombuffer(block["state"]).reshape(2, -1) if "state" in block else 0
        )
        state[0] += added * scored
        return state, progress

    def run_step(block_table: pa.Table, messages: pa.Table | None) -> pa.Table:
        (block,) = block_table.to_pylist()
        (x, sent), progress = apply_messages(block, messages)
        nodes = np.frombuffer(block["node"], np.int64)
        rate = np.frombuffer(block["rate"])
        active = (rate > 0) & (abs(x - sent) > least_change * x)
        deltas = np.zeros(len(nodes), np.uint16)
        deltas[active] = ((x - sent) * rate)[active].view(np.uint64) >> _CUT_BITS
        progress[1, active] += dequantize(deltas[active]) / rate[active]
        outgoing = [(block["block"], _SELF_SENDER, progress.tobytes())]
        for subscription in block["readers"] or ():
            indices = nodes.searchsorted(np.frombuffer(subscription["nodes"], np.int64))
            outgoing.append(
                (subscription["reader"], block["block"], deltas[indices].tobytes())
            )
        return pa.table(list(zip(*outgoing)), schema=message_schema)

    def summarize_block(block_table: pa.Table, messages: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        state, _ = apply_messages(block, messages)
        x, sent = state
        scored = np.frombuffer(block["scored"], bool)
        is_sender = np.frombuffer(block["rate"]) > 0
        residual = (x - sent) * is_sender
        row = {
            "state": state.tobytes(),
            "total": x[scored].sum(),
            "unsent": residual.sum(),
            "senders": np.count_nonzero(scored & is_sender),
            "unsettled": np.count_nonzero(abs(residual) > tolerance * x),
        }
        return pa.Table.from_pylist([row]).append_column("block", block_table["block"])

    by_block = blocks.groupBy("block")
    messages = by_block.applyInArrow(
        lambda block_table: run_step(block_table, None), _MESSAGE_SCHEMA
    )
    for _ in range(steps - 1):
        messages = by_block.cogroup(
            _partition_by_block(messages, num_blocks).groupBy("block")
        ).applyInArrow(run_step, _MESSAGE_SCHEMA)
    return by_block.cogroup(
        _partition_by_block(messages, num_blocks).groupBy("block")
    ).applyInArrow(summarize_block, _STATE_SCHEMA)


def _scores(blocks: DataFrame, total: float | None) -> DataFrame:
    def unpack_scores(block_table: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        x, _ = np.frombuffer(block["state"]).reshape(2, -1)
        scores = pa.table(
            {"node": np.frombuffer(block["node"], np.int64), "score": x / total}
        )
        return scores.filter(np.frombuffer(block["scored"], bool))

    by_block = blocks.select("block", "node", "scored", "state").groupBy("block")
    return by_block.applyInArrow(unpack_scores, "node long, score double")
