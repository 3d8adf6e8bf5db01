"""Rule-based URL filtering, using an inverted token index to skip rules that cannot match."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    from_json,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from wardrisk.llm.frames import (
    join_lookup,
    without_broadcast,
    store,
    unique_column_name,
)
from wardrisk.sources.tables import create_small_table
from wardrisk.workspace import ScratchScope

VERDICTS = ("allow", "block")

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Emitted for every URL. Rules with no indexable token or token prefix are indexed under it.
CATCH_ALL_TOKEN = ""
# A token that may be a prefix of a longer URL token is indexed by its stem: up to this many characters, plus "*".
STEM_CHARS = 16

# Inline the index in the query plan if its regexes total at most this many characters (a few hundred rules).
INLINE_CHARS = 16_384


class UrlRule(NamedTuple):
    """A host and the start of a path, such as ``example.org/docs/``, and the verdict on the URLs that it fits.

    The host fits itself and all its subdomains, in any case. The path is compared exactly and may run on into the
    query. ``*`` stands for any characters within the host, or any at all after it. Of the rules that fit a URL, the
    highest priority wins, then the longest pattern, then ``block``, then the last pattern by code points.
    """

    verdict: str
    pattern: str
    priority: int = 0


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    return create_small_table(
        spark, rules, "verdict string, pattern string, priority int"
    )


def apply_url_rules(
    pages_df: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` against ``rules``, a DataFrame of any size with the ``UrlRule`` schema.

    Each rule is indexed under its literal token that occurs in the fewest URLs. A URL's tokens are looked up in the
    index, and only those candidate rules' regexes are evaluated. A rule with no indexable token, such as ``*casino*``,
    is evaluated against every URL. A small index is inlined as a map-side lookup to avoid shuffling the rows. A larger
    one is joined to the distinct URLs, with the same results.

    Adds ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased), ``path`` (from there
    to ``?`` or ``#``), the best matching ``rule`` and its ``priority`` (null if none matches), and ``verdict`` (the
    rule's verdict, or ``default``). A URL that is null or lacks ``://`` has an empty host and path and matches no rule.
    Rules without a pattern are ignored, a null priority is treated as 0, and a verdict other than allow or block
    raises ``ValueError``. URLs are never truncated, duplicate rows get the same verdict, and empty input gives empty
    output.
    """
    rules = rules.where(F.length("pattern") > 0)
    if (
        default not in VERDICTS
        or not rules.where(
            isnull("verdict") | ~col("verdict").isin(*VERDICTS)
        ).isEmpty()
    ):
        raise ValueError("a verdict must be allow or block")
    raw_host, path, query = (
        coalesce(regexp_extract("url", URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    host = _ascii_lower(raw_host)
    address = concat(host, path, query)
    addresses_df = pages_df.select(address.alias("address"))
    best_rule_col = unique_column_name(pages_df, "winner")

    with ScratchScope() as scratch:
        index = store(index_rules(rules, addresses_df))
        if (index.agg(F.sum(F.length("rule.regex"))).first()[0] or 0) <= INLINE_CHARS:
            result_df = pages_df.withColumn(
                best_rule_col, _best_rule_by_lookup(address, index)
            )
        else:
            best_rules_df = scratch.keep(
                store(_best_rules_by_join(addresses_df, index))
            )
            result_df = join_lookup(
                pages_df,
                address,
                without_broadcast(best_rules_df),
                lambda match: {best_rule_col: match["rule"]},
            )

    rule = col(best_rule_col)
    verdict = coalesce(rule["verdict"], lit(default))
    new_columns = {
        "host": host,
        "path": path,
        "rule": rule["pattern"],
        "priority": rule["priority"],
        "verdict": verdict,
    }
    return result_df.withColumns(new_columns).drop(best_rule_col)


def index_rules(rules: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Index each distinct ``rule`` under its least frequent ``token`` in ``addresses_df`` (URLs without a scheme).

    ``rule`` is a struct whose last field is ``regex``. These structs sort by precedence, so the greatest one wins.
    """
    host = _ascii_lower(regexp_extract("pattern", "^[^/?]*", 0))
    path = regexp_replace("pattern", "^[^/?]*", "")
    # A token next to a wildcard, or at the end of a path prefix, may be part of a longer token in the URL.
    glob_pattern = _ascii_lower(concat(host, path, when(path != "", "*").otherwise("")))
    full_tokens = _extract_tokens(glob_pattern, "(?<![a-z0-9*])[a-z0-9]++(?![*])")
    stems = _extract_stems(
        glob_pattern, f"(?<![a-z0-9*])[a-z0-9]{{1,{STEM_CHARS}}}+(?=[a-z0-9]*+[*])"
    )
    regex = concat(
        lit(r"(?s)^(?:[^/?]*\.)?"),
        _glob_to_regex(host, "[^/?]*"),
        lit("(?![^/?])"),
        _prefix_glob_to_regex(path),
    )

    priority = coalesce("priority", lit(0)).alias("priority")
    length = F.length("pattern").alias("length")
    rule = struct(priority, length, "verdict", "pattern", regex.alias("regex"))
    rule_tokens_df = rules.select(
        rule.alias("rule"), explode_outer(concat(full_tokens, stems)).alias("token")
    )
    rule_tokens_df = store(rule_tokens_df.fillna(CATCH_ALL_TOKEN, ["token"]))
    token_counts_df = (
        _explode_url_tokens(addresses_df, rule_tokens_df).groupBy("token").count()
    )
    frequencies_df = store(
        token_counts_df.join(rule_tokens_df.select("token"), "token", "left_semi")
    )
    sort_key = struct(coalesce("count", lit(0)), -F.length("token"), "token")
    rarest_df = (
        rule_tokens_df.join(frequencies_df, "token", "left")
        .groupBy("rule")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    return rarest_df.select("token", "rule")


def find_candidate_rules(addresses_df: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each ``address`` with every ``rule`` indexed under one of its tokens."""
    return _explode_url_tokens(addresses_df, index).join(index, "token").drop("token")


def _best_rules_by_join(addresses_df: DataFrame, index: DataFrame) -> DataFrame:
    candidates_df = find_candidate_rules(
        store(addresses_df.where("address != ''").distinct()), index
    )
    return (
        candidates_df.where(regexp_like("address", "rule.regex"))
        .groupBy("address")
        .agg(F.max("rule").alias("rule"))
    )


def _best_rule_by_lookup(address: Column, index: DataFrame) -> Column:
    rules_by_token = {}
    stem_lengths = _stem_lengths(index)
    for token, rule in index.collect():
        rules_by_token.setdefault(token, []).append(rule.asDict())
    rule_map = from_json(
        lit(json.dumps(rules_by_token)),
        MapType(StringType(), ArrayType(index.schema["rule"].dataType)),
    )

    def find_best_rule(url: Column) -> Column:
        candidates = transform(
            _url_tokens(url, stem_lengths),
            lambda token: try_element_at(rule_map, token),
        )
        matches = F.filter(
            flatten(array_compact(candidates)),
            lambda rule: regexp_like(url, rule["regex"]),
        )
        return when(url != "", array_max(matches))

    return transform(array(address), find_best_rule)[0]


def _explode_url_tokens(addresses_df: DataFrame, index: DataFrame) -> DataFrame:
    return addresses_df.withColumn(
        "token", explode_outer(_url_tokens(col("address"), _stem_lengths(index)))
    )


def _stem_lengths(index: DataFrame) -> list[int]:
    lengths_df = (
        index.where(col("token").endswith("*")).select(F.length("token") - 1).distinct()
    )
    return sorted(length for (length,) in lengths_df.collect())


def _url_tokens(address: Column, stem_lengths: Iterable[int]) -> Column:
    def tokenize(lowercased: Column) -> Column:
        stems = (
            _extract_stems(lowercased, f"(?<![a-z0-9])[a-z0-9]{{{length}}}")
            for length in stem_lengths
        )
        return array_distinct(
            concat(
                array(lit(CATCH_ALL_TOKEN)),
                _extract_tokens(lowercased, "[a-z0-9]+"),
                *stems,
            )
        )

    return transform(array(_ascii_lower(address)), tokenize)[0]


def _ascii_lower(text: Column) -> Column:
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return regexp_extract_all(text, lit(token_regex), 0)


def _extract_stems(text: Column, stem_regex: str) -> Column:
    return transform(
        _extract_tokens(text, stem_regex), lambda prefix: concat(prefix, lit("*"))
    )


def _glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?^$|(){}\[\]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def _prefix_glob_to_regex(pattern: Column) -> Column:
    """Convert a prefix glob to a regex, using atomic groups to prevent backtracking.

    The end is unanchored, so the first match of each literal segment is sufficient.
    """
    return concat(lit("(?>"), _glob_to_regex(pattern, ")(?>.*?"), lit(")"))
