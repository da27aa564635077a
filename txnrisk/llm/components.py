"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
per-node minimum with map-side aggregation, followed by a join that Spark can split on skew, so no
task collects all neighbours of a high-degree node. Edges are first contracted locally in fixed-size
blocks. A component's edges are usually co-located, so this saves most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import batch_by_size
from txnrisk.sources.scratch import Materializer, stored


def connected_components(
    links: DataFrame, store: Materializer = stored, block_size: int = 2**19
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` has two long columns holding each edge's endpoints in either order. It is read twice.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_size(
            ((batch, len(batch)) for batch in batches), block_size
        ):
            yield _build_star_edges(
                *(column.to_numpy() for column in pa.Table.from_batches(block).columns)
            )

    coalesced = links.coalesce(max(1, math.ceil(links.count() / block_size)))
    edges = store(coalesced.mapInArrow(contract_edges, "node long, root long"))
    while not _is_forest_of_stars(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _orient_edges(links: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    endpoints = links.columns
    edges = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _find_min_neighbours(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return the smallest neighbour of each ``node``.

    Materialized because Spark only splits a skewed join if its stage contains no aggregate.
    """
    return store(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges, store).withColumnRenamed(
        "node", "root"
    )
    return _orient_edges(
        edges.join(min_neighbours, "root", "left").select(
            "node", F.coalesce("least", "root")
        )
    )


def _small_star(edges: DataFrame, store: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges, store)
    return _orient_edges(
        edges.join(min_neighbours, "node").select("root", "least").union(min_neighbours)
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("is_upper"))
    endpoints = endpoints.union(edges.select("root", F.lit(False)))
    not_converged = (F.bool_or("is_upper") & (F.count("*") > 1)).alias("unfinished")
    return endpoints.groupBy("node").agg(not_converged).filter("unfinished").isEmpty()
