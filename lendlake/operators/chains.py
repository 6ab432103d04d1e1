"""Resolve chains of any length by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import IterationCheckpoint


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow `next` pointers from each `node` to a terminal node, one with a non-null `ending`.

    Returns `node`, the `ending` reached, the terminal node (`last`) and the hop count (`moves`).
    The last three are null if the chain enters a cycle. Each iteration doubles the hops covered.
    """
    is_resolved = F.col("ending").isNotNull()
    checkpoint = IterationCheckpoint(unfinished=F.count_if(~is_resolved))
    paths_df = checkpoint.save(
        links.select(
            "node",
            "ending",
            F.when(is_resolved, F.col("node")).otherwise(F.col("next")).alias("last"),
            F.when(is_resolved, 0).otherwise(1).cast("long").alias("moves"),
        )
    )
    # While a terminating chain has unresolved nodes, the one nearest its end resolves in the next
    # iteration. So once an iteration makes no progress, only cycles remain.
    prev_unfinished = None
    while checkpoint.measured["unfinished"] not in (0, prev_unfinished):
        prev_unfinished = checkpoint.measured["unfinished"]
        successors_df = paths_df.toDF(
            "last", "onward_ending", "onward_last", "onward_moves"
        )
        paths_df = checkpoint.save(
            lookup_join(paths_df, successors_df, "last", spread_by="node").select(
                "node",
                F.col("onward_ending").alias("ending"),
                F.col("onward_last").alias("last"),
                (F.col("moves") + F.col("onward_moves")).alias("moves"),
            )
        )
    return paths_df.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in ("last", "moves")}
    )
