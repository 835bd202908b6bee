"""Pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001) as a reduction tree.

Each unit has a ``size`` and a ``mass``: its size times its inclusion probability. A pivotal step
transfers mass between two fractional units until one has probability 0 or 1. The direction is drawn
so that each unit's expected mass and the pair's total mass are unchanged. This preserves inclusion
probabilities while keeping the total sampled size nearly constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.plans.reuse import materialize

# Approximate number of units per tree node, regardless of group size.
FAN_IN = 64


def select_pivotal_sample(
    units: DataFrame, max_group_count: int, seed: int
) -> DataFrame:
    """Return the ``group`` and ``id`` of the sampled units.

    ``units`` is keyed by those two columns and also has ``size``, ``mass`` and ``group_count``, the
    approximate number of units in the group (at most ``max_group_count``). Each node reduces its
    units sequentially to one residual, which is passed to its parent. The residual at a group's
    root is rounded to nearest, so the sampled size is within half a unit of the group's mass. All
    random draws are hashes of ids and ``seed``, so task retries are deterministic.
    """
    num_leaves = ceil(col("group_count") / FAN_IN)
    residuals = units.withColumn("node", pmod(xxhash64("id", lit(seed)), num_leaves))
    selected_by_level, level = [], 0
    while level == 0 or FAN_IN**level < max_group_count:
        level += 1
        random_key = xxhash64(lit(seed), lit(level), "group", "id").alias("lot")
        queue = sort_array(
            collect_list(struct(random_key, "id", "size", "mass"))
        ).alias("queue")
        nodes = residuals.groupBy("group", "node").agg(queue)
        outcome = inline(array(_run_pivotal_pass(col("queue"))))
        reduced = materialize(nodes.select("group", "node", outcome))
        selected_by_level.append(reduced.select("group", explode("taken").alias("id")))
        residuals = reduced.select(
            "group", expr(f"node DIV {FAN_IN}").alias("node"), "holder.*"
        )

    result = residuals.filter("2 * mass >= size").select("group", "id")
    for selected in selected_by_level:
        result = result.unionByName(selected)
    return result


def _run_pivotal_pass(queue: Column) -> Column:
    """Reduce a queue to a struct of the residual unit (``holder``) and selected ids (``taken``)."""
    empty_ids = F.slice(queue["id"], 1, 0)
    initial_state = struct(queue[0].alias("holder"), empty_ids.alias("taken"))
    return aggregate(
        F.slice(queue, 2, array_size(queue)), initial_state, _apply_pivotal_step
    )


def _apply_pivotal_step(state: Column, challenger: Column) -> Column:
    residual = state.holder
    max_gain = least(residual["size"] - residual.mass, challenger.mass)
    max_loss = least(residual.mass, challenger["size"] - challenger.mass)
    uniform_draw = pmod(xxhash64(challenger.lot), lit(2**52)) / 2**52
    return when(
        uniform_draw * (max_gain + max_loss) < max_loss,
        _transfer_mass(state.taken, challenger, residual),
    ).otherwise(_transfer_mass(state.taken, residual, challenger))


def _transfer_mass(selected_ids: Column, source: Column, target: Column) -> Column:
    """Transfer mass until ``target`` is full and selected, or ``source`` is empty and dropped."""
    total = source.mass + target.mass
    target_selected = struct(
        source.withField("mass", total - target["size"]).alias("holder"),
        concat(selected_ids, array(target.id)).alias("taken"),
    )
    source_dropped = struct(
        target.withField("mass", total).alias("holder"), selected_ids.alias("taken")
    )
    return when(total >= target["size"], target_selected).otherwise(source_dropped)
