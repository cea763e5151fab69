"""Connected groups of linked nodes by union-find in bounded tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_analytics.llm.common import saved

# Links that one task joins at once.
TASK_LINKS = 500_000


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a - b``, and the smallest node that each is connected with."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(index[:len(a)].tolist(), index[len(a):].tolist()):
        x, y = find(x), find(y)
        parent[max(x, y)] = min(x, y)
    return nodes, nodes[[find(x) for x in range(len(nodes))]]


def _join_links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = [b for b in batches if len(b)]
    if links:
        links = pd.concat(links)
        nodes, root = roots(links["a"].to_numpy(), links["b"].to_numpy())
        yield pd.DataFrame({"node": nodes, "root": root})


def connected_groups(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``, long): the smallest node it can reach.

    Links are dealt to tasks of about ``task_links`` links. Where a node got
    different roots from different tasks, those roots are linked in the next
    step, which has at most half as many nodes; the last step fits one task.
    """
    steps = []
    links = saved(links.select("a", "b"))
    while True:
        tasks = max(1, -(-links.count() // task_links))
        found = saved(links.repartition(tasks, "a", "b").mapInPandas(_join_links, "node long, root long"))
        lowest = found.groupBy("node").agg(F.min("root").alias("low"))
        if tasks > 1:
            links = saved(found.join(lowest, "node").where("root > low").select(F.col("low").alias("a"), F.col("root").alias("b")).distinct())
            lowest = saved(lowest)
        steps.append(lowest)
        if tasks == 1 or links.isEmpty():
            break
    groups = steps.pop().withColumnRenamed("low", "root")
    while steps:
        later = groups.withColumnRenamed("node", "low")
        groups = steps.pop().join(later, "low", "left").select("node", F.coalesce("root", "low").alias("root"))
    return groups
