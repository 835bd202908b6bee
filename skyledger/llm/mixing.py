"""Mix sources to target weights by downsampling and upsampling whole documents."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from skyledger.llm.pivotal import select_pivotal_sample
from skyledger.llm.texts import word_count
from skyledger.plans.lookup import LookupTable
from skyledger.plans.ordering import with_positions
from skyledger.plans.reuse import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("is_null", col("source").isNull())
        weight_index = (col("position") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return with_positions(flagged_df, [], ["is_null", "source"]).withColumn(
            "weight", weight
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The number of copies of each document to include in a mix. Created by ``plan_mix``."""

    id_column: str
    source: str
    sizes: DataFrame
    sources: LookupTable
    rounded_up: LookupTable

    def decisions(self) -> DataFrame:
        """Return each row's id, source, ``size``, ``source_size``, ``target`` and ``copies``."""
        return self._with_copies(self.sizes).select(
            col("id.value").alias(self.id_column),
            col("group.value").alias(self.source),
            "size",
            "source_size",
            "target",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row, preserving all columns."""
        keyed_df = docs.select(
            *_keys(self.id_column, self.source), struct("*").alias("row")
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed_df).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined_df = self.rounded_up.join(self.sources.join(df))
        return joined_df.withColumn("copies", floor("rate") + coalesce("extra", lit(0)))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_repeats: int,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus size, allocated to sources by weight.

    ``size`` defaults to the word count of ``text``. Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed by weight. Each document gets
    ``target / source_size`` copies, rounded up or down by pivotal sampling. As a result, each
    source is within half a document of its target, no document is truncated, and the plan is
    deterministic. Only ids and sizes are shuffled.

    A null source is treated as a regular source. Documents with null or zero size contribute
    nothing and are rounded down; a source with only such documents gets no copies. Rows with the
    same id and source, including null ids, are rounded together. Empty input produces an empty
    mix. Other columns are ignored.
    """
    doc_size = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    sizes = materialize(
        docs.select(*_keys(id_column, source_column), doc_size.alias("size"))
    )
    source_totals = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("group_count")
    )
    weighted_df = materialize(
        weighting(source_totals.withColumn("source", col("group.value")))
    )
    total_size, max_group_count = weighted_df.agg(
        F.sum("source_size"), F.max("group_count")
    ).first()

    target = _compute_target_size(
        weighted_df, budget * (total_size or 0), max_repeats
    ).alias("target")
    rate = coalesce(try_divide(target, "source_size"), lit(0.0)).alias("rate")
    source_rates = weighted_df.select(
        "group", "source_size", "group_count", target, rate
    )
    sources = LookupTable(source_rates, ["group"])

    sampling_units = sizes.groupBy("group", "id").agg(
        F.sum("size").cast("double").alias("size")
    )
    sampling_units = sources.join(sampling_units).withColumn(
        "mass", col("size") * (col("rate") % 1)
    )
    sample_df = select_pivotal_sample(
        sampling_units.filter("mass > 0"), max_group_count or 0, seed
    )
    rounded_up = LookupTable(sample_df.withColumn("extra", lit(1)), ["group", "id"])
    return MixPlan(id_column, source_column, sizes, sources, rounded_up)


def _keys(id_column: str, source_column: str) -> list[Column]:
    """Return the id and source join keys, wrapped in structs to make joins null-safe."""
    key_columns = {"id": id_column, "group": source_column}
    return [
        struct(col(column).alias("value")).alias(key)
        for key, column in key_columns.items()
    ]


def _compute_target_size(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute each source's target size by water-filling.

    The size per unit of weight increases until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    max_size = (max_repeats * col("source_size")).cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= size_per_weight * weight
        agg_exprs = [F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, weight))]
        capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (budget - (capped_size or 0)) / uncapped_weight <= size_per_weight
        ):
            return least(max_size, size_per_weight * weight)
        size_per_weight = (budget - (capped_size or 0)) / uncapped_weight
