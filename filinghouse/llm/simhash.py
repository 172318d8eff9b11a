"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Each fingerprint is split into three segments. Two fingerprints that differ in at most two bits
match exactly on at least one segment and share a Golay codeword in the next. A segment combined
with a codeword of the next one forms a bucket key of at least 33 bits. Each fingerprint has at
most 18 keys, and every pair within the distance threshold shares at least one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filinghouse.llm import golay
from filinghouse.llm.arrays import (
    lengths_to_bounds,
    segment_sums,
    owners,
    concat_ranges,
)
from filinghouse.llm.components import connected_components
from filinghouse.llm.selection import filter_by_ids, exclude_by_ids
from filinghouse.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_partitions,
    sanitize_text,
    with_computed_columns,
)
from filinghouse.llm.words import find_words
from filinghouse.operators.joins import lookup_join
from filinghouse.scratch import cut_lineage
from filinghouse.steps import InputError

SEED = 42

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for every row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    duplicates. A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter
    text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            yield chunk["doc_id"], _majority_bits(
                *_shingle_hashes(chunk["text"], shingle_words)
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_partitions(texts, fingerprint_partition, "doc_id long, fingerprint long")


def find_similar_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Return (``low``, ``high``) fingerprint pairs within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. Candidates come from a self-join of the distinct
    fingerprints on their Golay keys and are then verified. To handle skew, fingerprints in buckets
    larger than ``max_bucket_size`` are rekeyed by their own value and their 64 one-bit neighbours.
    Every similar pair also shares one of these keys, and each key matches at most 65 fingerprints,
    so large clusters lose no edges and their cost stays linear in their size.
    """
    if not 0 <= max_distance <= 2:
        raise InputError("the keys find fingerprints that differ in 0 to 2 bits")
    keys = map_partitions(
        distinct_fingerprints.select("fingerprint"),
        _golay_keys,
        "fingerprint long, key long",
    )
    shared_keys = keys.groupBy("key").count().filter("count > 1")
    candidates = cut_lineage(lookup_join(keys, shared_keys, "key", "inner"))

    is_hot_key = F.col("count") > max_bucket_size
    flip_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    skewed = candidates.filter(is_hot_key).select("fingerprint").distinct()
    skewed = skewed.select("fingerprint", F.explode(flip_masks).alias("flip"))
    buckets = candidates.filter(~is_hot_key).select(
        "fingerprint", "key", F.lit(False).alias("crowded")
    )
    buckets = buckets.union(
        skewed.selectExpr("fingerprint", "fingerprint ^ flip", "true")
    )

    join_keys = ["key", "crowded"]
    pairs = buckets.toDF("low", *join_keys).join(
        buckets.toDF("high", *join_keys), join_keys
    )
    return pairs.filter(f"low < high AND bit_count(low ^ high) <= {max_distance}").drop(
        *join_keys
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    The component id is the minimum ``doc_id`` in the connected component, where edges link
    fingerprints at most ``max_distance`` bits apart. Fingerprints are deduplicated before pairs are
    generated. Texts without words share fingerprint 0, which is matched like any other. Duplicate
    rows each get a result, a component with only null ids has a null id, and other columns are
    ignored.
    """
    fingerprints = cut_lineage(compute_fingerprints(docs, shingle_words))
    components = _find_components(fingerprints, max_distance)
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per connected component, preserving all columns.

    The row with the lowest id is kept (nulls last), with ties broken by text in descending order.
    Dissimilar texts are all kept, even if their ids are duplicated or null.
    """
    fingerprints = cut_lineage(compute_fingerprints(docs, shingle_words))
    components = _find_components(fingerprints, max_distance)
    is_representative = F.expr("bool_or(doc_id <=> component_id)").alias("leads")
    by_doc_id = lookup_join(fingerprints, components, "fingerprint").groupBy("doc_id")
    affected_ids = cut_lineage(
        by_doc_id.agg(is_representative, F.count("*").alias("n")).filter(
            "NOT leads OR n > 1"
        )
    )
    unaffected_docs = exclude_by_ids(docs, affected_ids)
    ambiguous_ids = affected_ids.filter("leads")
    if ambiguous_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        _select_representative_rows(
            filter_by_ids(docs, ambiguous_ids), components, shingle_words
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its component's minimum fingerprint (``root``) and id."""
    distinct_fingerprints = cut_lineage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance)
    )

    connected = roots.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    )
    connected = connected.distinct().join(distinct_fingerprints, "fingerprint")
    min_ids = connected.groupBy("root").agg(F.min("first_id").alias("first_id"))
    self_loops = distinct_fingerprints.withColumn("root", F.col("fingerprint"))
    assignments = lookup_join(connected.drop("first_id"), min_ids, "root").unionByName(
        self_loops
    )
    return assignments.groupBy("fingerprint").agg(
        F.min("root").alias("root"), F.min("first_id").alias("component_id")
    )


def _select_representative_rows(
    docs: DataFrame, components: DataFrame, shingle_words: int
) -> DataFrame:
    """Select one representative per component from rows whose ``doc_id`` is not unique."""

    def fingerprint_texts(texts: pa.Array) -> Columns:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words))]

    df = docs.select(F.struct("*").alias("doc"))
    df = with_computed_columns(
        df, sanitize_text("doc.text"), fingerprint_texts, "fingerprint long"
    )
    candidates = lookup_join(df, components, "fingerprint").filter(
        "doc.doc_id <=> component_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy(F.desc("doc.text"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("doc.*")
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(pc.ascii_lower(texts))
    # Normalise to a single space after each word, so every shingle is a contiguous byte slice.
    sizes = words.ends - words.starts + 1
    offsets = lengths_to_bounds(sizes)
    normalized = words.data.take(concat_ranges(words.starts, sizes), mode="clip")
    normalized[offsets[1:] - 1] = ord(" ")
    normalized = normalized.tobytes()

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    bounds = lengths_to_bounds(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.bounds[1:][owners(bounds)]
    )
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = (xxh64_intdigest(normalized[start:end], SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(shingle_starts)).view(np.int64), bounds


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    counts = np.diff(bounds)
    fingerprints = np.zeros(len(bounds) - 1, np.int64)
    for bit in range(64):
        fingerprints |= (2 * segment_sums(hashes >> bit & 1, bounds) > counts).astype(
            np.int64
        ) << bit
    return fingerprints


def _golay_keys(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        for segment_index, segment in enumerate(segments):
            indices = golay.nearby_indices(
                segments[(segment_index + 1) % len(segments)]
            )
            keys = (segment_index << golay.WORD_BITS | segment)[
                :, None
            ] << golay.INDEX_BITS | indices
            is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
            yield np.repeat(fingerprints, is_distinct.sum(axis=1)), keys[is_distinct]
