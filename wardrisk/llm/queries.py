"""Jobs that run each corpus operator on a data directory with production settings and return a compact report."""

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
    when,
)

from wardrisk.llm.collocations import mine_collocations
from wardrisk.llm.decontamination import find_leaks, split_answers
from wardrisk.llm.frames import read_table, store
from wardrisk.llm.html_extraction import extract_main_text
from wardrisk.llm.licenses import scan_licenses
from wardrisk.llm.line_dedup import dedup_lines
from wardrisk.llm.mixing import cyclic_weights, mix_sources, word_count
from wardrisk.llm.near_dedup import near_duplicates
from wardrisk.llm.pii import find_personal_data
from wardrisk.llm.pii_labelers import BASE_KINDS
from wardrisk.llm.quality import judge_quality
from wardrisk.llm.substring_dedup import dedup_substrings
from wardrisk.llm.token_files import TokenFiles
from wardrisk.llm.url_filter import UrlRule, apply_url_rules, create_rules_df
from wardrisk.workspace import output_folder

# Site-level rules take precedence over the patterns for advertising, tracking, gambling and login pages.
SITE_PRIORITY = 1
URL_RULES = (
    UrlRule("allow", "org/", SITE_PRIORITY),
    UrlRule("block", "example.org/es/", SITE_PRIORITY),
    UrlRule("block", "example.org/en/1", SITE_PRIORITY),
    UrlRule("allow", "com/fr/", SITE_PRIORITY),
    UrlRule("block", "com/de/", SITE_PRIORITY),
    UrlRule("block", "ads.*"),
    UrlRule("block", "casino.*"),
    UrlRule("block", "tracker.*"),
    UrlRule("block", "*/ads/"),
    UrlRule("block", "*/*/ads/"),
    UrlRule("block", "*/login?"),
    UrlRule("block", "*/*?sessionid="),
    UrlRule("block", "*/*&sessionid="),
)

# The near-duplicate report uses a stricter threshold than deduplication, which uses the operator's default.
NEAR_DUPLICATE_THRESHOLD = 0.85

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def write_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files for ``docs``, then read them back and return a per-document summary.

    Files are written to ``tokens`` under ``output_dir``, which defaults to a new shared directory. The vocabulary is
    loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    if tokenizer_dir is None:
        tokenizer_dir = os.environ["TOKENIZER_DIR"]
        tokenizer_dir = (
            tokenizer_dir
            if "://" in tokenizer_dir
            else f"file://{os.path.abspath(tokenizer_dir)}"
        )
    tokens_dir = output_folder(docs.sparkSession, output_dir) / "tokens"
    token_files = TokenFiles.write(
        docs, tokens_dir.path, f"{tokenizer_dir}/{TOKENIZER_FILE}", EOS_TOKEN_ID
    )
    return token_files.summarize(
        "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4", copy=False))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site ``rule`` matching its URL, falling back to a block ``pattern``."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rules_df(spark, URL_RULES),
    )
    is_site_rule = col("priority") == SITE_PRIORITY
    rule = when(is_site_rule, col("rule"))
    pattern = when(~is_site_rule, col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return dedup_substrings(_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    with_leaks = find_leaks(
        _texts(spark, data_dir), split_answers(read_table(spark, data_dir, "benchmark"))
    )
    return with_leaks.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
        "short_items",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicates(_texts(spark, data_dir), NEAR_DUPLICATE_THRESHOLD).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    doc_sizes = store(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixed = mix_sources(
        doc_sizes,
        cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGET_RATIO,
        MAX_EPOCHS,
        size=col("size"),
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and a digest of each document's base PII spans, plus a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
        "base_sha256"
    )
    with_spans = find_personal_data(_texts(spark, data_dir))
    summary_cols = expr("bigint(size(spans)) AS n_spans"), expr(
        "size(spans) > 0 AS has_personal_data"
    )
    return with_spans.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
        *summary_cols,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document grants, their most restrictive terms, and the licenses it only mentions."""
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id", "licenses", "terms", "mentions", "matches"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    with_quality = judge_quality(_texts(spark, data_dir))
    return with_quality.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def token_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to packed token files, and read back each document's location, length and checksum."""
    return write_tokens(_texts(spark, data_dir), output_dir, tokenizer_dir)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to four words occurring at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
