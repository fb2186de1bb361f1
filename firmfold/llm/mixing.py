"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import typed_literal
from firmfold.llm.frames import LookupTable, nest_columns, unnest_columns
from firmfold.llm.text import word_count
from firmfold.operators.grouping import collect_sorted, number_rows
from firmfold.runtime import checkpoint, stage_as_parquet

MAX_REPEATS = 3.0
# Number of largest documents per source that use correlated sampling. They account for most of the variance.
BALANCED_DRAWS = 512

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_MANTISSA_BITS = 53


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name. Unlisted sources and the null source get ``default``."""

    def add_weight(sources_df: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            typed_literal(dict(weights), "map<string, double>"), F.col("source")
        )
        return sources_df.withColumn(
            "weight", F.coalesce(weight, F.lit(float(default)))
        )

    return add_weight


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weight(sources_df: DataFrame) -> DataFrame:
        ranked_df = number_rows(
            sources_df, [F.col("source").asc_nulls_last()], "rank", start=0
        )
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", typed_literal(list(weights), "array<double>")[weight_index]
        ).drop("rank")

    return add_weight


def _solve_size_per_weight(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> float:
    """Compute the target size per unit of weight, after redistributing the excess from capped sources.

    Each iteration runs one aggregation over the sources, and all but the last cap at least one more source.
    """
    size_per_weight = 0.0
    size_cap = F.col("source_size") * max_repeats
    while True:
        is_capped = F.col("weight") * size_per_weight >= size_cap
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or (
            updated := (budget - (capped_size or 0)) / uncapped_weight
        ) <= size_per_weight * (1 + 1e-12):
            return size_per_weight
        size_per_weight = updated


def compute_source_rates(
    sizes_df: DataFrame, weighting: Weighting, share: float, max_repeats: float
) -> DataFrame:
    """Compute ``source_size``, ``target`` and sampling ``rate`` per source from (``source``, ``size``) rows.

    A budget of ``share`` times the total size is split by weight. Each target is capped at ``max_repeats`` times
    the source's size, and the excess is redistributed to the other sources by weight. A source of size 0 has rate 0.
    """
    sources_df = checkpoint(
        weighting(
            checkpoint(
                sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    total_size, min_weight = sources_df.agg(
        F.sum("source_size"), F.min("weight")
    ).first()
    if min(share, max_repeats, min_weight or 0) < 0:
        raise InputError("weights, share and repeats can't be negative")
    size_per_weight = _solve_size_per_weight(
        sources_df, share * (total_size or 0), max_repeats
    )
    uncapped_target = F.col("weight") * size_per_weight
    rate = F.when(
        F.col("source_size") > 0,
        F.least(F.lit(float(max_repeats)), uncapped_target / F.col("source_size")),
    )
    return sources_df.select(
        "source",
        "source_size",
        F.least(uncapped_target, F.col("source_size") * float(max_repeats)).alias(
            "target"
        ),
        rate.otherwise(0.0).alias("rate"),
    )


def _uniform_draw(doc_hash: Column) -> Column:
    """Map a document hash to a uniform value in [0, 1). It is rehashed because it also breaks ties in the size order."""
    return F.shiftrightunsigned(F.xxhash64(doc_hash), 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def _update_draw_state(state: Column, document: Column) -> Column:
    """Sample one document, then adjust the remaining documents' probability (``chance``) to offset the outcome.

    The adjustment has zero mean and keeps the probability between 0 and 1 for either outcome, so every
    document's marginal inclusion probability is exactly the initial one.
    """
    prob = state["chance"]
    remaining_size = state["left"] - document["size"]
    is_selected = _uniform_draw(document["lot"]) < prob
    bounds = (
        F.try_divide(document["size"], remaining_size),
        F.try_divide(prob, 1 - prob),
        F.try_divide(1 - prob, prob),
    )
    next_prob = prob - (is_selected.cast("double") - prob) * F.least(*bounds)
    return F.struct(
        next_prob.alias("chance"),
        remaining_size.alias("left"),
        F.array_append(state["wins"], is_selected).alias("wins"),
    )


def _with_balanced_draws(
    hashes_df: DataFrame, rates_df: DataFrame, balanced_draws: int
) -> DataFrame:
    """Add each source's ``largest`` document hashes, their outcomes (``wins``) and the probability for the rest (``chance``)."""
    size_rank = F.row_number().over(
        Window.partitionBy("source").orderBy(F.desc("size"), "lot")
    )
    ranked_df = (
        hashes_df.groupBy("source", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn("place", size_rank)
    )
    largest_df = ranked_df.filter(F.col("place") <= balanced_draws).withColumnRenamed(
        "source", "owner"
    )
    grouped_df = collect_sorted(
        largest_df, ["owner"], F.struct("place", "lot", "size"), "documents"
    )
    initial_state = F.expr(
        "struct(rate - floor(rate) AS chance, source_size AS left, CAST(array() AS ARRAY<BOOLEAN>) AS wins)"
    )
    final_state = F.aggregate(
        F.coalesce("documents", F.array()), initial_state, _update_draw_state
    )
    draws_df = rates_df.join(grouped_df, F.expr("source <=> owner"), "left").withColumn(
        "end", final_state
    )
    return draws_df.select(
        *rates_df.columns,
        F.col("documents.lot").alias("largest"),
        "end.wins",
        "end.chance",
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    size: Column | None = None,
    balanced_draws: int = BALANCED_DRAWS,
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional part. Sampling
    uses a hash of ``seed`` and ``doc_id`` (or of the text if the id is null), so it is deterministic across reruns
    and task retries. Duplicate rows each count towards the size and get the same outcome. ``size`` defaults to the
    word count; a token count, for example, can be passed instead. Null sources are grouped as one source. Texts
    are not shuffled unless there are too many sources to broadcast.

    With independent sampling, a source of a few dozen documents could miss its target by half, so the draws are
    correlated (Bondesson and Thorburn, 2008): each source's ``balanced_draws`` largest documents are sampled first,
    and the smaller ones compensate for the deviation. Each document is still sampled once, with probability exactly
    equal to the fractional part. Set ``balanced_draws`` to 0 for independent sampling.
    """
    nested_df = nest_columns(
        docs,
        source=F.col("source"),
        size=(
            word_count("text")
            if size is None
            else F.coalesce(size.cast("bigint"), F.lit(0))
        ),
        lot=F.xxhash64(
            F.lit(seed), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
        ),
    )
    hashes_df = stage_as_parquet(nested_df.drop("row"))
    rates_df = _with_balanced_draws(
        hashes_df,
        compute_source_rates(hashes_df, weighting, share, max_repeats),
        balanced_draws,
    )
    has_extra_copy = F.coalesce(
        F.expr("get(wins, int(array_position(largest, lot)) - 1)"),
        _uniform_draw(F.col("lot")) < F.col("chance"),
    )
    plan_df = (
        LookupTable(rates_df, ["source"])
        .join_to(nested_df)
        .withColumn("copies", F.floor("rate") + has_extra_copy.cast("bigint"))
    )
    return unnest_columns(plan_df, "size", "source_size", "target", "rate", "copies")


def mix(docs: DataFrame, weighting: Weighting, **kwargs) -> DataFrame:
    """Return each document unchanged, repeated by the number of copies that ``plan_mix`` assigns for the same arguments."""
    columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    size = kwargs.pop("size", None)
    nested_df = nest_columns(
        docs, **columns, size=word_count("text") if size is None else size
    )
    plan_df = plan_mix(nested_df, weighting, size=F.col("size"), **kwargs)
    return unnest_columns(
        plan_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )
