"""Mixing sources to target weights by entropy balancing, with built-in functions only.

Among all sampling rates that give each source its target number of words, entropy balancing takes
those nearest to "every document once" in relative entropy. They have the form

    rate = min(max_copies, exp(tilt * size))

with one ``tilt`` per source, which minimises the convex dual of that problem. The dual's gradient
is the words taken less the target, and its Hessian is diagonal, so one aggregation is one Newton
step for all sources. Documents enter only through their source and size, so all steps run on the
counts of such cells, and a hot source costs no more than its distinct sizes.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    nullif,
    regexp_count,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offerloom.llm.documents import document_key, text_or_empty, replicate_documents
from offerloom.llm.numbering import add_global_index, add_shuffled_group_index
from offerloom.llm.staging import broadcast_if_small, materialise_compacted
from offerloom.runtime import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_NEWTON_STEPS = 60
CELLS_PER_TASK = 500_000

# A source is balanced within half a word or this share of its target.
_RELATIVE_TOLERANCE = 1e-6

WeightsFn = Callable[[DataFrame], DataFrame]


def cyclic_weights(cycle: Sequence[float]) -> WeightsFn:
    """Give the sources, in order of code points with null last, the weights ``cycle`` in turn."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = add_global_index(sources, asc_nulls_last("source"))
        turn = (col("place") % len(cycle)).cast("int")
        return numbered.withColumn("weight", get(lit(list(map(float, cycle))), turn))

    return weigh


def weights_from_table(weights: DataFrame) -> WeightsFn:
    """Weigh the sources by a table of distinct ``source`` and ``weight``; others weigh nothing."""

    def weigh(sources: DataFrame) -> DataFrame:
        listed = weights.select(col("source").alias("listed"), "weight")
        return sources.join(listed, col("source").eqNullSafe(col("listed")), "left")

    return weigh


def plan_mix(
    documents: DataFrame, weights: WeightsFn, max_copies: int = 3
) -> DataFrame:
    """Decide how often each row is taken, so that sources share the corpus's words by weight.

    A source's target stops at ``max_copies`` times its size, and the excess is shared again by
    weight. Returns per row ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``rate``,
    ``copies`` (the rate rounded down or up) and ``document``. A source that is thinned loses long
    documents first, and one that is repeated repeats them first.

    Null is a source of its own, and a null text has no words. A text without words is taken once,
    unless its source weighs nothing. Repeated rows count separately, each for its own source.
    Hashes break all ties, so that reruns agree, and an empty table gives no rows.
    """
    if max_copies < 1:
        raise ValueError("A document must be allowed at least one copy")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    # Sources are wrapped in a struct, which joins even when the source is null.
    cell = struct(struct("source").alias("origin"), size.alias("size"))
    rows = materialise(documents.select(document_key("source"), cell.alias("cell")))
    cells = rows.groupBy("cell").agg(count("*").alias("n")).select("cell.*", "n")
    cells = materialise_compacted(cells, like=rows)
    cells = cells.coalesce(max(1, math.ceil(cells.count() / CELLS_PER_TASK)))
    sources = _solve_tilts(cells, _with_targets(cells, weights, max_copies), max_copies)
    rated = cells.join(broadcast_if_small(sources), "origin").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    quotas = _round_sampling_rates(rated).select(
        struct("origin", "size").alias("cell"), "source_size", "target", "rate", "n_up"
    )
    drawn = add_shuffled_group_index(rows, "cell", col("document"), quotas)
    copies = floor("rate") + (col("place") < col("n_up")).cast("long")
    return drawn.select(
        "document.doc_id",
        "cell.size",
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
        "document",
    )


def mix_sources(
    documents: DataFrame, weights: WeightsFn, max_copies: int = 3
) -> DataFrame:
    """The rows of ``documents``, with all their columns, each as often as ``plan_mix`` says."""
    plan = plan_mix(documents, weights, max_copies).groupBy("document")
    totals = plan.agg(count("*").alias("repeats"), F.sum("copies").alias("copies"))
    return replicate_documents(documents, totals, "source")


def _with_targets(cells: DataFrame, weights: WeightsFn, max_copies: int) -> DataFrame:
    """Each source's ``target``: its weight times a level that rises until all words are shared."""
    sizes = cells.groupBy("origin").agg(
        F.sum(col("size") * col("n")).alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
    )
    weighed = weights(sizes.withColumn("source", col("origin.source")))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialise_compacted(
        weighed.select(*sizes.columns, weight.alias("weight")), like=sizes
    )
    most = (max_copies * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_full = level * col("weight") >= most
        unshared = F.sum(col("source_size") - when(is_full, most).otherwise(0))
        open_weight = F.sum(when(~is_full, col("weight")))
        (higher,) = sources.agg(try_divide(unshared, open_weight)).first()
        if higher is None or higher <= level:
            return sources.withColumn("target", least(level * col("weight"), most))
        level = higher


def _sampling_rate(max_copies: int) -> Column:
    tilted = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("weight") > 0, tilted).otherwise(0.0)


def _solve_tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt``, by Newton steps that fall back on halving a bracket."""
    ratio = try_divide("target", "source_size")
    # At these tilts even the shortest document passes the source's mean rate, or the most copies.
    far = coalesce(2 * log(ratio) / col("shortest"), lit(0.0))
    full = math.log(max_copies + 1) / col("shortest")
    start = {
        "tilt": when(ratio >= max_copies, full).otherwise(0.0),
        "low": least(far, lit(0.0)),
        "high": greatest(far, lit(0.0)),
    }
    state = materialise(sources.withColumns(start))
    columns = state.columns
    words = col("n") * col("size") * _sampling_rate(max_copies)
    curvature = when(_sampling_rate(max_copies) < max_copies, words * col("size"))
    for _ in range(MAX_NEWTON_STEPS):
        sums = cells.join(broadcast_if_small(state), "origin").groupBy(columns)
        sums = sums.agg(F.sum(words).alias("words"), F.sum(curvature).alias("hessian"))
        state = materialise_compacted(_newton_step(sums), like=state)
        if state.filter("NOT is_balanced").isEmpty():
            return state
    raise ArithmeticError(f"The mix was not balanced after {MAX_NEWTON_STEPS} steps")


def _newton_step(sums: DataFrame) -> DataFrame:
    tilt = col("tilt")
    words = col("words")
    target = col("target")
    is_balanced = F.abs(words - target) <= greatest(
        _RELATIVE_TOLERANCE * target, lit(0.5)
    )
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    # The gradient's root is sought on a log scale, where words are nearly linear in the tilt.
    step = tilt - log(try_divide(words, target)) * try_divide(words, "hessian")
    safe = when((step > low) & (step < high), step).otherwise((low + high) / 2)
    return sums.withColumns(
        {
            "tilt": when(is_balanced, tilt).otherwise(safe),
            "low": low,
            "high": high,
            "is_balanced": is_balanced,
        }
    ).drop("words", "hessian")


def _round_sampling_rates(rated: DataFrame) -> DataFrame:
    """Add ``n_up``: how many documents of each cell have their rate rounded up.

    Systematic sampling along the sizes is unbiased and misses the target by one long document at
    most. What it misses is then made up by flipping the shortest documents.
    """
    source = Window.partitionBy("origin")
    upwards = source.orderBy("size")
    size, whole = col("size"), floor("rate")
    expected = col("n") * (col("rate") - whole)
    phase = xxhash64("origin") / 2.0**64 + 0.5
    reached = rated.withColumn("reached", floor(F.sum(expected).over(upwards) + phase))
    drawn = reached.withColumn(
        "n_up", col("reached") - lag("reached", 1, 0).over(upwards)
    )
    taken = F.sum((col("n") * whole + col("n_up")) * size).over(source)
    checked = drawn.withColumn("missing", col("target") - taken)
    can_rise = when(expected > 0, col("n") - col("n_up")).otherwise(0)
    flippable = when(col("missing") > 0, can_rise).otherwise(col("n_up"))
    still_missing = F.abs("missing") - (
        F.sum(flippable * size).over(upwards) - flippable * size
    )
    flips = least(flippable, greatest(F.round(try_divide(still_missing, size)), lit(0)))
    return checked.withColumn(
        "n_up", col("n_up") + (signum("missing") * flips).cast("long")
    )
