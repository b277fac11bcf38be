"""Distributed connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Both steps rewire edges towards smaller nodes while preserving connectivity, until each component is a star centred on
its smallest node. The number of steps is logarithmic in the longest path. The edge count never grows, high-degree
nodes are salted, and each step's edges are materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from claimsift.operators.joins import attach_results
from claimsift.runtime.workspace import interim_tables, stored

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by its root (the smallest connected node).

    ``edges`` has two numeric, string or binary columns. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Before each iteration, tasks locally contract batches of ``edges_per_task`` edges into stars.
    """
    src, dst = col("first"), col("second")
    with interim_tables(edges.sparkSession) as materialize:
        graph = materialize(
            edges.toDF("first", "second")
            .where(src != dst)
            .select(*_orient_edge(src, dst))
        )
        while True:
            n_tasks = 1 + graph.count() // edges_per_task
            contracted = graph.coalesce(n_tasks).mapInArrow(
                lambda batches: _contract_edges(batches, edges_per_task), graph.schema
            )
            graph = materialize(contracted)
            if _is_forest_of_stars(graph):
                return stored(graph.toDF("node", "component"))
            graph = materialize(_small_star(materialize(_large_star(graph))))


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("high"), least(src, dst).alias("low")]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if the neighbour is smaller."""
    joined = attach_results(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = attach_results(edges, _min_neighbours(edges), "high")
    child = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("smallest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if the higher endpoint of every edge has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.where("is_unsettled").count() == 0


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= max_edges:
            yield _compute_star_edges(pending[:max_edges])
            pending = pending[max_edges:]
    if pending:
        yield _compute_star_edges(pending)


def _compute_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component, using tree hooking and path compression."""
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    high, low = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in edges.columns)
    root = np.arange(len(nodes))
    while len(high):
        np.minimum.at(root, high, low)
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = np.sort([root[low], root[high]], axis=0)
        low, high = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], edges.schema
    )
