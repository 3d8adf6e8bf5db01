"""Collocation mining per language: find n-grams whose parts are strongly associated at every binary split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from wardrisk.llm.frames import store
from wardrisk.llm.phrase_counts import MAX_SCHEDULE_BITS, frequent_phrases
from wardrisk.operators.ordered import add_row_number
from wardrisk.workspace import ScratchScope

# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    absorbed_percent: int = 80,
    schedule_bits: int = MAX_SCHEDULE_BITS,
) -> DataFrame:
    """Count phrases across all texts and return the ``top`` phrases per ``lang``, ranked by ``rank_collocations``.

    A null language is treated as ``und``. Null and empty texts contribute no words, long texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored. An empty input, or a language without candidates,
    produces no rows.
    """
    with ScratchScope() as scratch:
        counts = frequent_phrases(
            docs, min_count, max_words, schedule_bits=schedule_bits
        )
        return scratch.keep(store(rank_collocations(counts, top, absorbed_percent)))


def rank_collocations(counts: DataFrame, top: int, absorbed_percent: int) -> DataFrame:
    """Score the output of ``frequent_phrases`` and return the ``top`` phrases per language.

    The result has ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the phrase count
    and ``n`` the total word count of its language. ``l`` and ``r`` are the counts of the left and right parts of a
    split, and ``score`` is their Dice coefficient in millionths, rounded down. The lowest-scoring split is used, with
    ties going to the leftmost.

    A phrase is dropped if a longer phrase accounts for at least ``absorbed_percent`` of its occurrences. Phrases are
    ranked by score descending, then count descending, then byte order. Products use decimals to avoid overflow.
    """
    candidates = counts.where("n_words >= 2").selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    superphrase_counts = store(
        _subphrases(candidates).groupBy("lang", "phrase").agg(F.max("a").alias("outer"))
    )
    scored = _weakest_splits(candidates, counts).join(
        superphrase_counts, ["lang", "phrase"], "left"
    )
    unabsorbed = store(
        scored.where(f"outer IS NULL OR 100BD * outer < {absorbed_percent}BD * a")
    )
    totals = store(counts.where("n_words = 0").selectExpr("lang", "count AS n"))
    ranked = _top_k_per_language(unabsorbed, top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring binary split of each candidate.

    Both parts of every split are looked up in a single join, where Spark can handle the skew from very common words.
    """
    splits = candidates.withColumn("k", expr("explode(sequence(1, size(words) - 1))"))
    parts_sql = "array(array_join(slice(words, 1, k), ' '), array_join(slice(words, k + 1, size(words)), ' '))"
    parts = splits.selectExpr(
        "lang", "phrase", "a", "k", f"posexplode({parts_sql}) AS (side, part)"
    )
    part_counts = parts.join(
        counts.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
    )
    side_aggs = [
        expr(f"max(if(side = {side}, count, NULL)) AS {name}")
        for side, name in enumerate("lr")
    ]
    split_counts = (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "k")
        .agg(*side_aggs)
    )
    score = expr(f"({2 * SCORE_SCALE}BD * a) div (1BD * l + r) AS score")
    weakest = split_counts.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _subphrases(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into its proper subphrases of two or more words, each with the candidate's count."""
    with_size = candidates.where("size(words) > 2").withColumn(
        "size", expr("explode(sequence(2, size(words) - 1))")
    )
    with_start = with_size.withColumn(
        "start", expr("explode(sequence(1, size(words) - size + 1))")
    )
    return with_start.selectExpr(
        "lang", "array_join(slice(words, start, size), ' ') AS phrase", "a"
    )


def _top_k_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` phrases per language. Ranking uses balanced ranges, so no task sorts an entire language."""
    desc_keys = {"minus_score": -col("score"), "minus_a": -col("a")}
    numbered = add_row_number(
        phrases.withColumns(desc_keys), ["lang"], [*desc_keys, "phrase"], "place"
    )
    return numbered.where(col("place") < top).withColumn("rank", col("place") + 1)
