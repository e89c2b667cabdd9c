"""Decision trees as plain data, and tree ensemble scoring as a single SQL expression."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from outreach.functions.sql import literal

_NODE_LINE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (.+)\)|Predict: (.+))$", re.MULTILINE
)


@dataclass(frozen=True)
class Split:
    """Internal node that routes rows with `feature` <= `threshold` to `low`. Leaves are lists."""

    feature: int
    threshold: float
    low: Tree
    high: Tree
    gain: float = 0.0


Tree = Split | list[float]


def parse_trees(debug_string: str) -> list[Tree]:
    """Parse the `toDebugString` of MLlib trees on continuous features. Leaves hold their class."""
    lines = iter(_NODE_LINE_PATTERN.findall(debug_string))

    def parse_node(feature: str, threshold: str, prediction: str) -> Tree:
        if prediction:
            return [float(prediction)]
        return Split(
            int(feature),
            float(threshold),
            parse_node(*next(lines)),
            parse_node(*next(lines)),
        )

    return [parse_node(*line) for line in lines]


def tree_from_json(stored: Mapping | list[float]) -> Tree:
    if isinstance(stored, list):
        return stored
    return Split(
        **{**stored, **{side: tree_from_json(stored[side]) for side in ("low", "high")}}
    )


def iter_splits(tree: Tree) -> Iterator[Split]:
    if isinstance(tree, Split):
        yield tree
        yield from iter_splits(tree.low)
        yield from iter_splits(tree.high)


def sum_leaf_values(trees: Sequence[Tree], features: str, initial: str) -> str:
    """Build SQL that adds each tree's leaf values for the `features` array to the `initial` array.

    The nodes are embedded as constants that the expression traverses, so the size of the query plan
    does not depend on the trees.
    """
    nodes: list[dict] = []

    def flatten_tree(tree: Tree) -> tuple[int, int]:
        """Append a tree's nodes and return its root index and depth. Leaves point to themselves."""
        if isinstance(tree, list):
            nodes.append(
                {"f": 0, "t": 0, "low": len(nodes), "high": len(nodes), "v": tree}
            )
            return len(nodes) - 1, 0
        (low, low_depth), (high, high_depth) = flatten_tree(tree.low), flatten_tree(
            tree.high
        )
        nodes.append({"f": tree.feature, "t": tree.threshold, "low": low, "high": high})
        return len(nodes) - 1, 1 + max(low_depth, high_depth)

    if not trees:
        return initial
    roots, depths = zip(*map(flatten_tree, trees))

    def field_array(name: str, dtype: str) -> str:
        return f"from_json('{json.dumps([node.get(name) for node in nodes])}', 'array<{dtype}>')"

    is_low = (
        f"cells[{field_array('f', 'int')}[node]] <= {field_array('t', 'double')}[node]"
    )
    next_node = f"IF({is_low}, {field_array('low', 'int')}[node], {field_array('high', 'int')}[node])"
    leaf = (
        f"aggregate(array_repeat(0, {max(depths)}), root, (node, level) -> {next_node})"
    )
    updated_sums = f"zip_with(sums, {field_array('v', 'array<double>')}[{leaf}], (sum, part) -> sum + part)"
    total = f"aggregate({literal(roots)}, {initial}, (sums, root) -> {updated_sums})"
    # Bind `features` outside the traversal; otherwise it would be re-evaluated at every step.
    return f"transform(array({features}), cells -> {total})[0]"
