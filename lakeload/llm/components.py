"""Links within groups that share a key, and the components links form.

Nothing is gathered on the driver, and lineage is cut by tables in the shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import table
from lakeload.session import cut

_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def spanning_links(nodes: np.ndarray, near: Callable) -> tuple[list[int], list[int]]:
    """Links that connect what ``near`` connects, at most one per node: each
    node reached is compared only with those not reached yet."""
    left, a, b = nodes, [], []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        root = frontier[0]
        while frontier and len(left):
            hit = near(frontier.pop(), left)
            if hit.any():
                reached = left[hit]
                left = left[~hit]
                frontier += reached.tolist()
                a += [int(root)] * len(reached)
                b += reached.tolist()
    return a, b


def _searcher(near_in: Callable):
    def search(batches):
        held_key, held, about = None, [], {}

        def near(one, others):
            return near_in(one, others, about)

        def close(nodes):
            a, b = spanning_links(np.unique(np.concatenate(nodes)), near)
            return [table(_LINK, a, b)] if a else []

        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            if "about" in batch.schema.names:
                # Only the key that is still open needs what came before.
                about = {n: about[n] for part in held for n in part.tolist()} if held else {}
                about.update(zip(node.tolist(), batch.column("about").to_pylist()))
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(starts[1:], len(key))
            if held and key[0] != held_key:
                yield from close(held)
                held = []
            # Most keys have one node: only the others need a search.
            inner = (ends - starts > 1) & (starts > 0) & (ends < len(key))
            found_a, found_b = [], []
            for s, e in zip(starts[inner].tolist(), ends[inner].tolist()):
                a, b = spanning_links(np.unique(node[s:e]), near)
                found_a += a
                found_b += b
            if found_a:
                yield table(_LINK, found_a, found_b)
            if len(starts) == 1:
                held.append(node)
            else:
                yield from close([*held, node[: ends[0]]])
                held = [node[starts[-1] :]]
            held_key = key[-1]
        if held:
            yield from close(held)

    return search


def key_links(keyed: DataFrame, near: Callable) -> DataFrame:
    """Links (a, b) between 64-bit nodes that share a key and are ``near``:
    ``near(node, nodes, about)`` compares one with many, and ``about`` has what
    an ``about`` column says of each.  The links of a key connect its nodes as
    all near pairs would."""
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_searcher(near), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; root is the component's least node.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones and itself.
    Paths halve each time, so a handful of turns is enough.  Hot nodes are
    pre-aggregated, and their links joined to one row per node."""
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = cut(ordered(links))
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        now = cut(ordered(small))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
