"""The configurable equi-join transform of a declarative spec."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Strategy names accepted by the join transform and the Spark join type each means.
JOIN_STRATEGIES = {
    "inner": "inner",
    "left": "left_outer",
    "left outer": "left_outer",
    "left_outer": "left_outer",
    "right": "right_outer",
    "right outer": "right_outer",
    "right_outer": "right_outer",
    "full": "full_outer",
    "full outer": "full_outer",
    "full_outer": "full_outer",
    "left semi": "left_semi",
    "left_semi": "left_semi",
    "left anti": "left_anti",
    "left_anti": "left_anti",
    "right semi": "right_semi",
    "right_semi": "right_semi",
    "right anti": "right_anti",
    "right_anti": "right_anti",
}


def join_inputs(inputs: list[DataFrame], keys: list[str] | str = "resource_id", strategy: str = "left") -> DataFrame:
    """Join the first input with the second on ``keys`` (plain equality: null never matches).

    Unknown strategies and more than two inputs raise rather than silently
    returning an unjoined table. Right semi/anti joins are run as left joins
    with the inputs swapped. A column that both inputs have, apart from the keys,
    keeps its name on the left; the right one gets the suffix ``_right``.
    """
    if len(inputs) != 2:
        raise ValueError(f"join takes exactly two inputs, got {len(inputs)}")
    how = JOIN_STRATEGIES.get(strategy.lower().replace("-", " ").strip())
    if how is None:
        raise ValueError(f"unknown join strategy {strategy!r}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = inputs
    if how in ("right_semi", "right_anti"):
        return right.join(left, keys, how.replace("right", "left"))
    if how not in ("left_semi", "left_anti"):
        right = right.withColumnsRenamed({c: f"{c}_right" for c in right.columns if c in left.columns and c not in keys})
    return left.join(right, keys, how)
