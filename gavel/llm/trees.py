"""The paths of fitted decision trees, as rules."""

from __future__ import annotations

import re

#: (number of the feature, whether it must be at most the limit, limit)
Condition = tuple[int, bool, float]

_IF = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_LEAF = re.compile(r"^ *Predict: (\S+)$")


def tree_paths(tree) -> list[tuple[list[Condition], float]]:
    """Every path of a fitted Spark ML tree on continuous features, with what its leaf predicts."""
    path: dict[int, Condition] = {}
    out = []
    for line in tree.toDebugString.splitlines():
        if m := _IF.match(line):
            depth = len(m[1])
            path = {d: c for d, c in path.items() if d < depth} | {depth: (int(m[2]), m[3] == "<=", float(m[4]))}
        elif m := _LEAF.match(line):
            out.append((list(path.values()), float(m[1])))
    return out
