"""Near-duplicate detection on word shingles using MinHash signatures, LSH banding and exact verification.

1. Signatures are computed map-side. Documents with identical shingle sets are collapsed to one representative.
2. Signatures that match on a full band share a bucket, and become candidates if enough positions match overall.
3. Connected candidates form clusters. Each text is shuffled once to its cluster, rather than once per band or pair.
4. Within a cluster, edges are verified on the full shingle sets, and the verified edges define the components.

A large bucket of similar documents that are not near-duplicates, such as pages sharing a template, would take
quadratic work. All its members are accepted as candidates instead, and their cluster is split by its rarest shingles
(prefix filtering) before edges are verified.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wardrisk.llm import sketches
from wardrisk.llm.components import connected_components
from wardrisk.llm.frames import (
    join_lookup,
    without_broadcast,
    document_key,
    store,
    unique_column_name,
)
from wardrisk.llm.group_links import Similarity, link_to_smallest, spanning_links
from wardrisk.llm.prefix_filter import split_by_rare_features
from wardrisk.llm.sketches import NUM_BINS, RaggedSets
from wardrisk.llm.texts import TextBatch, to_list_array, apply_text_udf, to_struct_array
from wardrisk.workspace import ScratchScope

# Default minimum Jaccard similarity for two documents to count as near-duplicates.
SIMILARITY_THRESHOLD = 0.8

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, sketch binary, bands array<long>"


def near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = 5,
    miss: float = 1e-5,
    seed: int = 42,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, after ASCII
    lowercasing. A shorter text is a single shingle. Null texts and texts without words are never linked.
    Texts are never truncated, and empty input produces empty output.

    There are no false positives. Banding and signature comparison each miss a pair exactly at the threshold with a
    probability of about ``miss``; the false negative rate is far lower for more similar pairs.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the document's component) and ``kept`` (whether that is
    the document's own id). Edges are keyed by id, so texts that share an id share their edges. A row with a null id
    joins the component of a document with an identical shingle set; if there is none, it has no component and is kept.
    """

    def output_columns(match: Column) -> dict[str, Column]:
        return {name: match[name] for name in ("n_shingles", "component_id", "kept")}

    return join_lookup(
        docs,
        document_key(),
        _find_components(docs, threshold, shingle_words, miss, seed),
        output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = 5,
    miss: float = 1e-5,
    seed: int = 42,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with the input schema. Repeated rows are deduplicated.

    Each task deduplicates locally first, and the shuffle that removes the remaining duplicates is reused for the join.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "turn")
    # Use a string join key: a struct key would be cast for the join, which would add another shuffle.
    kept_keys = (
        _find_components(docs, threshold, shingle_words, miss, seed)
        .where("kept")
        .selectExpr(f"string(document) {key_col}")
    )
    keyed = docs.withColumn(key_col, document_key().cast("string"))
    numbered = keyed.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.where(col(row_num_col) == 1)
        .join(kept_keys, key_col)
        .drop(key_col, row_num_col)
    )


def _find_components(
    docs: DataFrame, threshold: float, shingle_words: int, miss: float, seed: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and be at most 1, and a shingle needs a word"
        )
    sketch_fn = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        band_rows=sketches.max_band_rows(threshold, miss),
        seed=seed,
    )
    with ScratchScope() as scratch:
        sketch_struct = apply_text_udf(
            docs.sparkSession, sketch_fn, col("text"), SKETCH_SCHEMA
        ).alias("measures")
        sketched = store(
            docs.select(document_key().alias("document"), sketch_struct).select(
                "document", "measures.*"
            )
        )
        first_values = (
            first(name).alias(name) for name in ("n_shingles", "sketch", "bands")
        )
        by_fingerprint = sketched.where(
            "n_shingles > 0 AND document.doc_id IS NOT NULL"
        ).groupBy("fingerprint")
        unique_sets = store(
            by_fingerprint.agg(
                F.min("document").alias("document"), *first_values
            ).select("*", "document.doc_id")
        )

        clusters = _candidate_clusters(
            unique_sets, sketches.min_signature_matches(threshold, miss)
        )
        verified = _verified_components(
            docs, unique_sets.join(clusters, "doc_id"), threshold, shingle_words
        )

        labelled = unique_sets.join(verified, "doc_id", "left")
        set_components = store(
            labelled.select(
                "fingerprint", coalesce("component", "doc_id").alias("component")
            )
        )
        documents = sketched.select("document", "n_shingles", "fingerprint").distinct()
        component = coalesce("component", "document.doc_id")
        result_columns = component.alias("component_id"), component.eqNullSafe(
            col("document.doc_id")
        ).alias("kept")
        result = documents.join(set_components, "fingerprint", "left").select(
            "document", "n_shingles", *result_columns
        )
        return without_broadcast(scratch.keep(store(result)))


def _compute_sketches(
    texts: TextBatch, shingle_words: int, band_rows: int, seed: int
) -> pa.StructArray:
    """Compute the shingle count, fingerprint, sketch and band keys of each text.

    The sketch keeps only the low byte of each signature value, since collisions can only add candidates.
    """
    shingle_sets = sketches.shingle_sets(texts, shingle_words)
    signatures = sketches.compute_signatures(shingle_sets, seed)
    bands = sketches.band_keys(signatures, band_rows)
    return to_struct_array(
        n_shingles=np.diff(shingle_sets.bounds),
        fingerprint=pa.array(
            [
                xxh3_128_digest(shingles)
                for shingles in np.split(
                    shingle_sets.elements, shingle_sets.bounds[1:-1]
                )
            ]
        ),
        sketch=pa.array([row.tobytes() for row in signatures.astype(np.uint8)]),
        bands=to_list_array(bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]),
    )


def _coordinate_sets(payloads: TextBatch) -> RaggedSets:
    """Encode sketches as sets of (position, value), so the intersection size is the number of matching positions."""
    encoded = payloads.data.reshape(-1, NUM_BINS) + (
        np.arange(NUM_BINS, dtype=np.uint16) << 8
    )
    return RaggedSets(encoded.ravel(), payloads.bounds)


def _candidate_clusters(unique_sets: DataFrame, min_matches: int) -> DataFrame:
    """Return ``doc_id`` and its cluster id, ``group``, for each shingle set that is part of a candidate pair."""
    with ScratchScope() as scratch:
        band_entries = unique_sets.select("doc_id", explode("bands").alias("group"))
        members_checksum = struct(F.min("doc_id"), bit_xor(xxhash64("doc_id"))).alias(
            "roster"
        )
        shared_buckets = (
            band_entries.groupBy("group")
            .agg(count("*").alias("n_members"), members_checksum)
            .where("n_members > 1")
        )
        # Near-duplicates collide in most bands, so deduplicate buckets with the same members and search each once.
        buckets = store(
            shared_buckets.groupBy("n_members", "roster")
            .agg(F.min("group").alias("group"))
            .drop("roster")
        )
        members = band_entries.join(buckets, "group").join(
            unique_sets.selectExpr("doc_id", "sketch AS payload"), "doc_id"
        )
        similarity = Similarity(
            _coordinate_sets, lambda n_matches, _: n_matches >= min_matches
        )
        sized_members = members.withColumn("n_elements", col("n_members") * NUM_BINS)
        edges = spanning_links(sized_members, similarity, link_loose=link_to_smallest)
        return scratch.keep(connected_components(edges).toDF("doc_id", "group"))


def _verified_components(
    docs: DataFrame, clustered: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each shingle set with a verified edge.

    The comparison uses integer arithmetic so that pairs exactly at the threshold are not lost to rounding.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    to_shingle_sets = partial(sketches.shingle_sets, shingle_words=shingle_words)
    similarity = Similarity(
        to_shingle_sets,
        lambda intersection, union: denominator * intersection >= numerator * union,
    )

    def split_and_link(unresolved: DataFrame) -> DataFrame:
        return spanning_links(
            split_by_rare_features(unresolved, similarity), similarity
        )

    with ScratchScope() as scratch:
        candidates = store(
            clustered.select("document", "doc_id", "group", "n_shingles")
        )
        cluster_sizes = candidates.groupBy("group").agg(
            count("*").alias("n_members"), F.sum("n_shingles").alias("n_elements")
        )
        texts = docs.select(
            document_key().alias("document"),
            col("text").cast("binary").alias("payload"),
        )
        sized_candidates = without_broadcast(
            store(candidates.join(store(cluster_sizes), "group"))
        )
        members = texts.join(sized_candidates, "document").dropDuplicates(["document"])
        edges = spanning_links(members, similarity, link_loose=split_and_link)
        return scratch.keep(connected_components(edges).toDF("doc_id", "component"))
