"""Compute connected components from links found by separate tasks.

Tasks never emit individual pairs. For each linked row, a task reports its degree and the lowest id
in its local component, so the output for a dense group is linear in its size rather than quadratic.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate
from outreach.operators.joins import join_salted
from outreach.sources.storage import materialize

LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, links bigint"


class LinkAccumulator:
    """Track link counts and a union-find forest for one task's rows, which must be sorted by id.

    Each row represents `copies` duplicates, and a link to it is weighted by that count.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._roots = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the rows at the given indices. Each pair must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots[:] = grandparents

    def table(self) -> pa.Table:
        columns = {
            "node": self._ids,
            "parent": self._ids[self._roots],
            "links": self._links,
        }
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def assign_components(
    df: DataFrame, groups: DataFrame, link_summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add `n_links` and `component_id` columns to `df`.

    Rows with the same neighbours share a `copy_key`, which is null for a row that links to nothing.
    For each key, `groups` holds the lowest id (`node`), the row count (`copies`) and whether the
    rows link to each other (`alike`). If they do not, they are connected only through a common
    neighbour.
    """
    link_summaries = materialize(link_summaries, "tallies")
    degrees = aggregate(link_summaries, ["node"], "sum(links) AS links")
    roots = connected_components(link_summaries.select("node", "parent"))
    group_components = (
        groups.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "copy_key",
            "if(alike, copies - 1, 0) + coalesce(links, 0) AS links",
            "if(alike OR links > 0, coalesce(parent, node), NULL) AS root",
        )
    )
    return join_salted(
        df, group_components, ["copy_key"], id_column, "left"
    ).selectExpr(
        *(name for name in df.columns if name != "copy_key"),
        "coalesce(links, 0) AS n_links",
        f"coalesce(root, {id_column}) AS component_id",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `(node, parent)` edges to one row per node, with its component's lowest id as parent.

    Root nodes have no row. Uses the alternating small-star/large-star algorithm (Kiveris et al.,
    2014), which takes a logarithmic number of steps on long chains. Each step is materialized, so
    losing an executor recomputes at most one step.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    steps = cycle([_small_star, _large_star])
    while True:
        materialized_edges = materialize(
            oriented_edges.filter("node != parent").distinct(), "edges"
        )
        if _is_forest_of_stars(materialized_edges):
            return materialized_edges
        oriented_edges = next(steps)(materialized_edges)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], "min(parent) AS lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its parents to its lowest parent."""
    joined = join_salted(edges, _get_min_parents(edges), ["node"], "parent")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its lowest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_salted(edges, grandparents, ["parent"], "node", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("posexplode(array(node, parent)) AS (is_parent, id)")
    role_counts = aggregate(
        endpoints, ["id"], "sum(1 - is_parent) + max(is_parent) AS roles"
    )
    return role_counts.filter("roles > 1").count() == 0
