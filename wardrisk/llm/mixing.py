"""Mix sources to target weights using capped water-filling and seeded resampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardrisk.llm.frames import WORD, join_lookup, store, unique_column_name
from wardrisk.operators.ordered import OrderedGroups, add_row_number
from wardrisk.workspace import ScratchScope


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 42,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the corpus size is allocated to sources in proportion to ``weights``, a mapping
    or a DataFrame of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is iteratively redistributed to the other sources by weight. If every source reaches its cap, the mix
    is smaller than requested.

    Every document is included once per full epoch of its source. For the fractional epoch, documents are sampled in a
    seeded order until the target is met to within half a document. The result is deterministic and independent of
    partitioning.

    Adds ``size`` (word count by default, 0 for null text), the source's ``source_size`` and ``target``, ``copies``,
    and ``taken`` (``copies * size``). A null source is treated like any other. A source with no positive weight or no
    words has target 0. Every row counts as a document, including duplicates and rows with a null id. Rows with the
    same id and size are sampled consecutively, so a source's cutoff may fall among them. Texts are never truncated,
    and empty input produces empty output.
    """
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share cannot be negative, and max_epochs must be positive"
        )
    size_expr = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    temp_cols = size_col, source_col, row_num_col = [
        unique_column_name(docs, name) for name in ("size", "source", "turn")
    ]
    docs, size, source_plan = (
        docs.withColumn(size_col, size_expr),
        col(size_col),
        col(source_col),
    )
    sample_key = xxhash64(lit(seed), col("doc_id").cast("long"), xxhash64(size))
    with ScratchScope() as scratch:
        by_sample_key = docs.groupBy(
            _source_key().alias("key"), sample_key.alias("draw")
        )
        group_sizes = by_sample_key.agg(
            F.sum(size).alias("size"), count("*").alias("rows")
        )
        sample_groups = OrderedGroups.of(store(group_sizes), ["key"], ["draw"])
        source_sizes = sample_groups.rows.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        sources = store(
            source_sizes.join(_weight_table(docs, weights), "key", "left").fillna(
                0.0, ["weight"]
            )
        )
        targets = _water_fill(sources, total_share, max_epochs)
        plan = scratch.keep(
            store(
                targets.join(_find_cutoff_draws(sample_groups, targets), "key", "left")
            )
        )

    def with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = source_plan["epochs"] + when(is_sampled, 1).otherwise(0)
        plan_columns = {
            "size": size,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
        }
        return df.withColumns(
            plan_columns | {"copies": copies, "taken": copies * size}
        ).drop(*temp_cols)

    joined = join_lookup(docs, _source_key(), plan, lambda match: {source_col: match})
    cutoff = source_plan["last"]
    if plan.where("last.wanted < last.rows").isEmpty():
        return with_copies(joined, sample_key <= cutoff["draw"])
    is_tied = sample_key.eqNullSafe(cutoff["draw"]) & (
        cutoff["wanted"] < cutoff["rows"]
    )
    tied = with_copies(
        _number_rows_per_source(joined.where(is_tied), row_num_col),
        col(row_num_col) < cutoff["wanted"],
    )
    return with_copies(joined.where(~is_tied), sample_key <= cutoff["draw"]).union(tied)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return plan.where("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = store(
        docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    )
    numbered = add_row_number(sources, [], ["unnamed", "source"], "number")
    weight = get(
        lit([float(value) for value in cycle]), (col("number") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _weight_table(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        pairs = array(
            *(
                struct(lit(source), lit(float(weight)))
                for source, weight in weights.items()
            )
        )
        weights = docs.sparkSession.range(1).select(
            inline(pairs.cast("array<struct<source:string,weight:double>>"))
        )
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
    return valid_weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )


def _water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` and its number of full ``epochs``. The water level is the target per unit of weight.

    Each iteration caps the sources that are saturated at the current level and redistributes the remaining budget,
    which raises the level. Only one aggregate row is collected per iteration, so this scales to any number of sources.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        sums = (
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        corpus_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (total_share * corpus_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(cap, level * weight)
    return sources.withColumns(
        {"target": target, "epochs": floor(target / greatest(size, lit(1)))}
    )


def _find_cutoff_draws(sample_groups: OrderedGroups, targets: DataFrame) -> DataFrame:
    """Find each source's ``last`` sample group with a row that brings the fractional epoch closer to its target.

    A sample group consists of the ``rows`` that share a sampling key (``draw``); ``wanted`` is how many to include.
    Running totals are computed over balanced key ranges, so even a very large source is spread across many tasks.
    """
    remainders = store(
        targets.selectExpr("key", "target - epochs * source_size AS rest")
    )
    candidates = (
        sample_groups.accumulate("size")
        .rows.join(remainders, "key")
        .withColumn("room", expr("rest - running_size + size"))
    )
    rows_needed = expr("least(rows, ceil(try_divide(room * rows, size) - 0.5))")
    sampled = candidates.withColumn("wanted", rows_needed).where(
        "room > 0 AND wanted > 0"
    )
    return sampled.groupBy("key").agg(
        F.max(struct("draw", "rows", "wanted")).alias("last")
    )


def _number_rows_per_source(df: DataFrame, output_col: str) -> DataFrame:
    """Number each source's rows from 0 over balanced ranges. Only exact duplicates may swap order between runs."""
    packed = df.select(_source_key().alias("key"), struct("*").alias("document"))
    sort_keys = {
        "content": xxhash64(col("document").cast("string")),
        "serial": monotonically_increasing_id(),
    }
    with ScratchScope() as scratch:
        numbered = add_row_number(
            store(packed.withColumns(sort_keys)), ["key"], list(sort_keys), "turn"
        )
        return scratch.keep(store(numbered)).select(
            "document.*", col("turn").alias(output_col)
        )
