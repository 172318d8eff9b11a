"""Detect benchmark contamination in documents: verbatim, paraphrased or partially quoted items.

A cosine similarity search in a latent space retrieves candidate passages, which are then verified
by word overlap. Matching ignores case, punctuation, symbols and whitespace in every script. In
Chinese and Japanese, each character counts as a word.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.latent_index import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentIndex,
    TermVocabulary,
    compute_idf,
    word_hashes,
)
from filinghouse.llm.selection import row_key, exclude_by_row_keys
from filinghouse.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_partitions,
    broadcast_model,
    sanitize_text,
)
from filinghouse.llm.words import UNSPACED_SCRIPT_RANGES
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage

_MATCH_SCHEMA = "doc_id long, row_key long, item_id long, cosine double, lcs_share double, answer_found boolean"
_SEPARATOR_CHARS = r"\s\p{P}\p{S}\p{Z}\p{Cf}"
_UNSPACED_CHARS = "".join(
    f"{chr(start)}-{chr(end)}" for start, end in UNSPACED_SCRIPT_RANGES
)
_WORD = f"(?:[{_SEPARATOR_CHARS}]*+(?:[{_UNSPACED_CHARS}]|[^{_SEPARATOR_CHARS}{_UNSPACED_CHARS}]++))"
_CHUNK_WORDS = 256
# Split sentences at these punctuation marks, ignoring any sentence without a word.
_LAST_SENTENCE = r"(?s)^(?:.*(?:[.?!]\s|[。？！]))?(.*[\p{L}\p{N}])"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to a benchmark item.

    A passage must reach ``min_cosine`` to be a candidate, and contain ``min_weight`` of the item's
    words by IDF weight, so that common words alone cannot match. Its longest common subsequence
    (LCS) with the item must then cover ``min_lcs`` of the item, or ``min_lcs_with_answer`` if it
    also leaks the answer by containing ``min_answer_weight`` of the answer's words in any order.
    In both cases the LCS needs at least ``min_lcs_words`` words, or the whole item if it is shorter.

    A passage also matches, regardless of coverage, if it quotes ``min_quoted_words`` consecutive
    words, most of them distinct. Setting this below the default reduces the recall of the cosine
    search for such quotes, unless ``min_cosine`` is lowered too.
    """

    min_cosine: float = 0.4
    min_weight: float = 0.5
    min_lcs: float = 0.6
    min_lcs_with_answer: float = 0.3
    min_answer_weight: float = 0.7
    min_lcs_words: int = 5
    min_quoted_words: int = BLOCK_WORDS


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: list[int]
    weights: dict[int, float]
    answer_weights: dict[int, float]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = 256,
    benchmark_bytes_per_pass: int = 1 << 20,
) -> DataFrame:
    """Return one row per matching document and item, with their ids, ``row_key`` and best scores.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last sentence. IDF weights are computed over all documents, and every window of every document
    is searched. The ``rank``-dimensional latent space is fitted to the items and all documents.
    A large benchmark is processed in passes of about ``benchmark_bytes_per_pass`` to limit the
    broadcast size. Documents are never shuffled.

    Items of many hundreds of words are split into chunks, and each matching chunk yields a row.
    Chunks overlap so that any ``min_quoted_words`` consecutive words fall within one chunk.
    Texts that are null or have no words never match, on either side. Benchmark rows are
    deduplicated, but documents are not. Null ids are passed through, and other columns are
    ignored.
    """
    raw_answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    answer = F.make_valid_utf8(
        F.coalesce(raw_answer, F.regexp_extract("text", _LAST_SENTENCE, 1))
    )
    chunk_pattern = _build_chunk_pattern(overlap=max(criteria.min_quoted_words - 1, 0))
    chunks = F.explode(F.regexp_extract_all(sanitize_text(), F.lit(chunk_pattern), 1))
    items = benchmark.withColumn("text", chunks).withColumn("answer", answer)
    items = cut_lineage(
        items.select(F.col("item_id").cast("long"), "text", "answer").distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
    if not total_bytes:
        return _empty_matches(docs)

    idf = compute_idf(docs)
    n_passes = math.ceil(total_bytes / benchmark_bytes_per_pass)
    matches = []
    for pass_index in range(n_passes):
        bucket = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        table = bucket.toArrow().sort_by(
            [(name, "ascending") for name in bucket.columns]
        )
        table = table.filter(
            np.diff(word_hashes(table["text"].combine_chunks())[1]) > 0
        )
        if len(table):
            index = LatentIndex.build(table["text"].combine_chunks(), docs, idf, rank)
            matches.append(
                cut_lineage(
                    _search_documents(
                        docs,
                        index,
                        _build_benchmark_items(table, index.terms),
                        criteria,
                    )
                )
            )
    return union_all(matches) if matches else _empty_matches(docs)


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items`` and its best match.

    The best match has the highest ``lcs_share``, with ties broken by the highest ``cosine``, then
    ``item_id``. Its columns are null for a clean document.
    """
    sort_key = F.struct("lcs_share", "cosine", "item_id", "answer_found")
    combined = matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    flagged = combined.groupBy("doc_id").agg(
        F.max(F.when(F.col("lcs_share").isNotNull(), sort_key)).alias("best"),
        F.count_distinct("item_id").alias("n_items"),
    )
    contaminated = F.col("best").isNotNull().alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "best.*")


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows that have no match, with their columns unchanged.

    A clean document is kept even if it shares its id, null or not, with a contaminated one.
    """
    return exclude_by_row_keys(docs, matches.select("row_key").distinct())


def lcs_length(first: Sequence[int], second: Iterable[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: defaultdict[int, int] = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        if matched := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _build_chunk_pattern(overlap: int) -> str:
    """Build a regex capturing chunks that share ``overlap`` words. The last may be 50% longer."""
    length = max(_CHUNK_WORDS, 2 * overlap)
    last = f"{_WORD}{{1,{length * 3 // 2}}}+(?!{_WORD})"
    return (
        rf"\G(?=({last}|{_WORD}{{{length}}}+))(?:{last}|{_WORD}{{{length - overlap}}}+)"
    )


def _empty_matches(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)


def _build_benchmark_items(
    items: pa.Table, vocabulary: TermVocabulary
) -> list[_BenchmarkItem]:
    def tokenize(column: str) -> list[np.ndarray]:
        hashes, offsets = word_hashes(items[column].combine_chunks())
        return np.split(hashes, offsets[1:-1])

    def compute_weights(words: np.ndarray) -> dict[int, float]:
        unique_words = np.unique(words)
        weights = vocabulary.weights(unique_words)
        return dict(zip(unique_words.tolist(), (weights / weights.sum()).tolist()))

    rows = zip(items["item_id"].to_pylist(), tokenize("text"), tokenize("answer"))
    return [
        _BenchmarkItem(
            item_id, text.tolist(), compute_weights(text), compute_weights(answer)
        )
        for item_id, text, answer in rows
    ]


def _verify_match(
    item: _BenchmarkItem, passage: list[int], criteria: MatchCriteria
) -> tuple[float, bool] | None:
    """Return ``(lcs_share, answer_found)`` if the passage matches the item, otherwise None."""
    passage_words = set(passage)

    def sum_matched_weights(weights: dict[int, float]) -> float:
        return sum(weights[word] for word in passage_words.intersection(weights))

    is_quoted = _has_verbatim_overlap(item, passage, criteria.min_quoted_words)
    if not is_quoted and sum_matched_weights(item.weights) < criteria.min_weight:
        return None
    lcs_share = lcs_length(item.words, passage) / len(item.words)
    answer_found = (
        sum_matched_weights(item.answer_weights) >= criteria.min_answer_weight
    )
    threshold = criteria.min_lcs_with_answer if answer_found else criteria.min_lcs
    threshold = max(threshold, min(criteria.min_lcs_words / len(item.words), 1))
    return (lcs_share, answer_found) if is_quoted or lcs_share >= threshold else None


def _has_verbatim_overlap(item: _BenchmarkItem, passage: list[int], n: int) -> bool:
    """Return whether the passage and item share an n-gram of mostly distinct words."""

    def get_ngrams(words: list[int]) -> set[tuple[int, ...]]:
        return set(zip(*(words[offset:] for offset in range(n))))

    # Cheap prefilter: few passages have n consecutive words that all occur in the item.
    if bytes([True]) * n not in bytes(word in item.weights for word in passage):
        return False
    return any(
        2 * len(set(ngram)) > n
        for ngram in get_ngrams(item.words) & get_ngrams(passage)
    )


def _search_documents(
    docs: DataFrame,
    index: LatentIndex,
    items: list[_BenchmarkItem],
    criteria: MatchCriteria,
) -> DataFrame:
    broadcast = broadcast_model(docs.sparkSession, (index, items))

    def search_partition(batches: Batches) -> Iterator[Columns]:
        local_index, local_items = broadcast.value
        for chunk in chunk_batches(batches):
            hashes, offsets = word_hashes(chunk["text"])
            best_scores: dict[tuple[int, int], tuple[float, bool, float]] = {}
            for row, item, start, cosine in local_index.search(
                hashes, offsets, criteria.min_cosine
            ):
                if best_scores.get((row, item), ()) >= (1.0, True, cosine):
                    continue
                words = hashes[offsets[row] : offsets[row + 1]]
                margin = len(local_items[item].words)
                passage = words[max(start - margin, 0) : start + PASSAGE_WORDS + margin]
                if scores := _verify_match(
                    local_items[item], passage.tolist(), criteria
                ):
                    best_scores[row, item] = max(
                        best_scores.get((row, item), ()), (*scores, cosine)
                    )
            if best_scores:
                lcs_shares, answer_flags, cosines = map(
                    list, zip(*best_scores.values())
                )
                keys = chunk.select(["doc_id", "row_key"]).take(
                    [row for row, _ in best_scores]
                )
                item_ids = [local_items[item].item_id for _, item in best_scores]
                yield *keys.columns, item_ids, cosines, lcs_shares, answer_flags

    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), sanitize_text()
    )
    return map_partitions(texts, search_partition, _MATCH_SCHEMA)
