"""Count the links within candidate groups and find their connected components, without materialising pairs.

A large group is split into blocks, and each pair of blocks forms a tile that one task compares as a matrix. A tile
emits one row per linked node, with its link count and the smallest node reachable from it within that tile.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape.llm.batches import SLICE_BYTES, release_memory
from crowdtape.operators.graphs import connected_components
from crowdtape.scratch import Scratch
from crowdtape.session import get_shuffle_partitions

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def compare_in_tiles(members: DataFrame, are_linked: Comparison) -> DataFrame:
    """Run `compare_blocks` within each group, whose blocks must be numbered from 0.

    `members` has one row per `group` and `node`, with its `block` and `meets`, the number of blocks to compare it to.
    """
    assignments = members.filter(F.col("meets") > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    return compare_blocks(assignments, are_linked, within=["group"])


def compare_blocks(
    assignments: DataFrame, are_linked: Comparison, within: Sequence[str] = ()
) -> DataFrame:
    """Compare pairs of blocks and return per-tile `node`, `links` and `reached` rows for `aggregate_links`.

    `assignments` has one row per `node` and `other` block to compare it to, with its own `block` and the number of
    `copies` it represents. Two nodes are compared, in exactly one tile, if each is assigned to the other's block.
    `are_linked` receives the rows of two blocks, including any extra columns, and returns a Boolean matrix.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, blocks, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        low_block = tile["low"][0].as_py()
        high_block = tile["high"][0].as_py()
        rows = np.flatnonzero(blocks == low_block)
        columns = np.flatnonzero(blocks == high_block)
        if low_block == high_block:
            adjacency = np.triu(are_linked(tile, tile), 1)
        elif len(rows) and len(columns):
            adjacency = are_linked(tile.take(rows), tile.take(columns))
        else:
            adjacency = np.zeros((len(rows), len(columns)), bool)

        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[rows] += adjacency @ copies[columns]
        link_counts[columns] += copies[rows] @ adjacency
        edge_rows, edge_columns = np.nonzero(adjacency)
        local_roots = nodes[
            label_connected_components(
                rows[edge_rows], columns[edge_columns], len(nodes)
            )
        ]
        if tile.nbytes > SLICE_BYTES:
            release_memory()
        return pa.table(
            {"node": nodes, "links": link_counts, "reached": local_roots}
        ).filter(link_counts > 0)

    return (
        assignments.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartition(
            get_shuffle_partitions(assignments.sparkSession), *within, "low", "high"
        )
        .groupBy(*within, "low", "high")
        .applyInArrow(compare_tile, "node long, links long, reached long")
    )


def aggregate_links(tile_links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each linked `node` with its total `links` and its `component`, the smallest node connected to it."""
    tile_links = scratch.save(
        tile_links.groupBy("node", "reached").agg(F.sum("links").alias("links"))
    )
    components = connected_components(
        tile_links.select(
            F.col("node").alias("source"), F.col("reached").alias("target")
        )
    )
    return (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )


def label_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component, given the edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        crosses_components = roots[left] != roots[right]
        left = roots[left[crosses_components]]
        right = roots[right[crosses_components]]
    return roots
