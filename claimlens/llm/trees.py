"""Tree models of MLlib as plain rules, one per leaf."""

from __future__ import annotations

import re
from typing import NamedTuple

_TREE = re.compile(r"\s*Tree \d+ \(weight ([-\d.eE]+)\):")
_BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)")
_LEAF = re.compile(r"( *)Predict: ([-\d.eE]+)")


class Condition(NamedTuple):
    feature: int
    above: bool  # value > threshold; otherwise value <= threshold
    threshold: float


class Leaf(NamedTuple):
    """Rows that meet all conditions get the value."""

    conditions: tuple[Condition, ...]
    value: float


def leaves(debug_string: str) -> list[Leaf]:
    """Every leaf of a tree or ensemble, from the model's ``toDebugString``.

    A leaf's value is its prediction times the weight of its tree, so an
    ensemble's output is the sum of the values of the leaves that a row meets.
    All features must be continuous.
    """
    found: list[Leaf] = []
    weight, path = 1.0, []
    for line in debug_string.splitlines():
        if tree := _TREE.match(line):
            weight, path = float(tree[1]), []
        elif branch := _BRANCH.match(line):
            while path and path[-1][0] >= len(branch[1]):
                path.pop()
            path.append((len(branch[1]), Condition(int(branch[2]), branch[3] == ">", float(branch[4]))))
        elif leaf := _LEAF.match(line):
            above = tuple(c for depth, c in path if depth < len(leaf[1]))
            found.append(Leaf(above, weight * float(leaf[2])))
    return found
