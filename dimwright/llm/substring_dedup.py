"""Cross-document substring deduplication using seed-and-extend matching.

A *window* is ``min_words`` consecutive words. A word is repeated if it lies in a window that also occurs in a document
with a smaller id.

**Seed.** Winnowing assigns each window an *anchor*: the shorter n-gram within it that has the smallest hash. Equal
windows have equal anchors, and consecutive windows usually share one, so only about two in nine words start a seed.
Documents are joined on these hashes alone, and seeds that occur in no other document are dropped.

**Extend.** The remaining seeds are shuffled by anchor along with their surrounding words. All seeds of an anchor are
extended together, one word at a time to the left and right, and split into equivalence classes where their words
differ. This is linear in the number of seeds and never generates pairs. Words are compared exactly; hashes are only
used to group candidates.

A skewed anchor with many seeds is salted into slices. Each slice emits the windows it has not seen in an earlier
document, and this small set is compared across slices, so no match is lost. Finally, overlapping matches are merged
into maximal repeats.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from dimwright.functions.rows import quote_identifier
from dimwright.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    map_texts,
    concat_ranges,
    find_run_starts,
    align_batches_to_groups,
)
from dimwright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    normalize_whitespace,
    with_group_totals,
)
from dimwright.llm.words import Words, mix64
from dimwright.operators.skew import shuffle_lookup_join
from dimwright.sources.scratch import materialize, materializes_result, release

MIN_WORDS = 13
ANCHOR_WORDS = 6
SEEDS_PER_SLICE = 512

# The text hash distinguishes rows with duplicate ids.
_TEXT_KEY = ["doc_id", "text_hash"]
_SEED_SCHEMA = "anchor long, slice int, sliced boolean, doc_id long, text_hash long, start int, lead int, context binary"
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int, open_window binary"
_REPEATS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _Seeds:
    """Runs of windows sharing an anchor: its hash and word position, and the positions of the first and last window."""

    anchors: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def _winnow(words: Words, min_words: int, anchor_words: int) -> _Seeds:
    """Select seeds by winnowing. Ties go to the leftmost n-gram, so the anchor depends only on the window's content."""
    hashes = words.ngram_hashes(anchor_words)
    ngrams_per_window = min_words - anchor_words + 1
    offset_mask = np.uint64((1 << ngrams_per_window.bit_length()) - 1)
    ranks = hashes & ~offset_mask
    min_ranks = ranks.copy()
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_ranks[:-offset],
            ranks[offset:] | np.uint64(offset),
            out=min_ranks[:-offset],
        )
    window_starts = np.flatnonzero(words.remaining >= min_words)
    positions = window_starts + (min_ranks[window_starts] & offset_mask).view(np.int64)
    run_starts = find_run_starts(positions)
    run_ends = run_starts + np.diff(run_starts, append=len(positions)) - 1
    return _Seeds(
        hashes[positions[run_starts]].view(np.int64),
        positions[run_starts],
        window_starts[run_starts],
        window_starts[run_ends],
    )


def _extract_anchors(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> dict:
    """Return the distinct anchors of each text with their seed counts in that text."""
    words = Words.of(batch["text"])
    seeds = _winnow(words, min_words, anchor_words)
    order = np.argsort(seeds.anchors, kind="stable")
    run_starts = find_run_starts(
        seeds.anchors[order], words.owners[seeds.places[order]]
    )
    counts = np.zeros(len(order), np.int32)
    counts[order[run_starts]] = np.diff(run_starts, append=len(order))
    distinct_indices = np.flatnonzero(counts)
    doc_ids = batch["doc_id"].take(words.owners[seeds.places[distinct_indices]])
    return {
        "anchor": seeds.anchors[distinct_indices],
        "doc_id": doc_ids,
        "seeds": counts[distinct_indices],
    }


def _extract_shared_seeds(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> dict:
    """Return the seeds whose anchors are in the ``shared`` column, each with the text that its windows cover."""
    words = Words.of(batch["text"])
    seeds = _winnow(words, min_words, anchor_words)
    shared_anchors = batch["shared"].flatten().sort(by="anchor")
    anchors = shared_anchors.field("anchor").to_numpy()
    anchor_indices = np.minimum(
        np.searchsorted(anchors, seeds.anchors), len(anchors) - 1
    )
    seed_indices = np.flatnonzero(anchors[anchor_indices] == seeds.anchors)
    slice_counts = shared_anchors.field("slices").to_numpy()[
        anchor_indices[seed_indices]
    ]
    first_windows = seeds.first_windows[seed_indices]
    text_indices = words.owners[first_windows]
    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    starts = first_windows - words.bounds[text_indices]
    salts = mix64(mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64)).view(
        np.int64
    )
    return {
        "anchor": seeds.anchors[seed_indices],
        "slice": (salts % slice_counts).astype(np.int32),
        "sliced": slice_counts > 1,
        "doc_id": doc_ids,
        "text_hash": batch["text_hash"].take(text_indices),
        "start": starts.astype(np.int32),
        "lead": (seeds.places[seed_indices] - first_windows).astype(np.int32),
        "context": words.passages(
            first_windows, seeds.last_windows[seed_indices] - first_windows + min_words
        ),
    }


def _refine_classes(classes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Split equivalence classes on the values in ``by``. Classes are numbered in order of first occurrence."""
    return (
        pa.array((classes.astype(np.int64) << 32) + by)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _extend_seeds(batches: Batches, min_words: int, anchor_words: int) -> Batches:
    """Extend seeds into matches. The input must be sorted by anchor, slice and document.

    In the window masks, column *j* is the window that starts *j* words before the anchor.
    """
    max_extension = min_words - anchor_words
    for batch, group_offsets in align_batches_to_groups(batches, "anchor", "slice"):
        words = Words.of(batch["context"])
        codes, doc_ids, anchor_offsets = (
            words.codes(),
            batch["doc_id"].to_numpy(),
            batch["lead"].to_numpy()[:, None],
        )
        positions = anchor_offsets + np.arange(-max_extension, min_words)
        in_bounds = (positions >= 0) & (positions < words.counts[:, None])
        context_codes = np.where(
            in_bounds, codes.take(words.bounds[:-1, None] + positions, mode="clip"), -1
        ).T

        anchor_classes = np.repeat(
            np.arange(len(group_offsets) - 1), np.diff(group_offsets)
        )
        anchor_classes = reduce(
            _refine_classes, context_codes[max_extension:min_words], anchor_classes
        )
        left_classes = accumulate(
            context_codes[:max_extension][::-1], _refine_classes, initial=anchor_classes
        )
        right_classes = list(
            accumulate(
                context_codes[min_words:], _refine_classes, initial=anchor_classes
            )
        )
        window_classes = map(_refine_classes, left_classes, reversed(right_classes))
        min_doc_ids = [
            doc_ids[find_run_starts(np.maximum.accumulate(classes))][classes]
            for classes in window_classes
        ]
        is_full_window = (
            in_bounds[:, : max_extension + 1] & in_bounds[:, min_words - 1 :]
        )[:, ::-1]
        is_repeated = is_full_window & (np.column_stack(min_doc_ids) < doc_ids[:, None])

        # All windows of a seed overlap at its anchor, so the repeated ones form one contiguous span.
        seed_indices = np.flatnonzero(is_repeated.any(axis=1))
        max_left = max_extension - is_repeated[seed_indices, ::-1].argmax(axis=1)
        min_left = is_repeated[seed_indices].argmax(axis=1)
        start_offsets = anchor_offsets[seed_indices, 0] - max_left
        yield _build_match_batch(
            batch,
            seed_indices,
            start_offsets,
            min_words + max_left - min_left,
            pa.nulls(len(seed_indices), pa.binary()),
        )

        seed_indices, left_extensions = np.nonzero(
            is_full_window
            & ~is_repeated
            & batch["sliced"].to_numpy(zero_copy_only=False)[:, None]
        )
        start_offsets = anchor_offsets[seed_indices, 0] - left_extensions
        yield _build_match_batch(
            batch,
            seed_indices,
            start_offsets,
            min_words,
            words.passages(words.bounds[seed_indices] + start_offsets, min_words),
        )


def _build_match_batch(
    seeds: pa.RecordBatch,
    seed_indices: np.ndarray,
    start_offsets: np.ndarray,
    lengths: np.ndarray | int,
    unresolved_windows: pa.Array,
) -> pa.RecordBatch:
    starts = seeds["start"].to_numpy()[seed_indices] + start_offsets
    spans = {
        "start": starts.astype(np.int32),
        "end": (starts + lengths).astype(np.int32),
    }
    keys = {name: seeds[name].take(seed_indices) for name in _TEXT_KEY}
    return pa.record_batch({**keys, **spans, "open_window": unresolved_windows})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    span_window = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
    )
    numbered = flagged.withColumn("repeat", F.sum("opens").over(span_window))
    repeats = numbered.groupBy(*_TEXT_KEY, "repeat").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return repeats.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )


@materializes_result
def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    anchor_words: int = ANCHOR_WORDS,
    seeds_per_slice: int = SEEDS_PER_SLICE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``repeats`` (half-open word ranges) for each text with repeated passages.

    ``anchor_words`` and ``seeds_per_slice`` control how the work is distributed and never change the result. Rows that
    share an id are not matched against each other, nor is a text matched against itself. Rows with a null id are
    skipped. Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if not 1 <= anchor_words <= min_words or seeds_per_slice < 1:
        raise ValueError(
            "anchor_words must lie between 1 and min_words, and seeds_per_slice must be positive"
        )
    size_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    texts = select_id_and_text(docs).where(isnotnull("doc_id"))

    anchors = materialize(
        map_texts(
            texts,
            partial(_extract_anchors, **size_kwargs),
            "anchor long, doc_id long, seeds int",
        )
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("texts"), F.sum("seeds").alias("seeds")
    )
    slice_count = ceil(col("seeds") / seeds_per_slice).cast("int").alias("slices")
    shared_anchors = materialize(
        anchor_counts.where(col("texts") > 1).select("anchor", slice_count)
    )
    joined = shuffle_lookup_join(
        anchors.drop("seeds"), shared_anchors.hint("shuffle_hash"), "anchor", "inner"
    )
    anchors_by_doc = materialize(
        joined.groupBy("doc_id").agg(
            collect_list(struct("anchor", "slices")).alias("shared")
        )
    )
    release(anchors, shared_anchors)

    candidate_docs = texts.join(
        anchors_by_doc.hint("shuffle_hash"), "doc_id"
    ).withColumn("text_hash", xxhash64("text"))
    seeds = map_texts(
        candidate_docs, partial(_extract_shared_seeds, **size_kwargs), _SEED_SCHEMA
    )
    sorted_seeds = seeds.repartition("anchor", "slice").sortWithinPartitions(
        "anchor", "slice", "doc_id"
    )
    matches = materialize(
        map_batches(sorted_seeds, partial(_extend_seeds, **size_kwargs), _MATCH_SCHEMA)
    )

    unresolved = matches.where(isnotnull("open_window"))
    unresolved = unresolved.withColumn(
        "open_window", normalize_whitespace(col("open_window").cast("string"))
    )
    with_min_doc_id = with_group_totals(
        unresolved, ["open_window"], ["doc_id", "start"], earliest=(F.min, "doc_id")
    )
    cross_slice_matches = with_min_doc_id.where(col("earliest") < col("doc_id")).drop(
        "earliest"
    )
    return _merge_spans(
        matches.where(isnull("open_window"))
        .unionByName(cross_slice_matches)
        .drop("open_window")
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Remove each repeated span and its trailing whitespace, or its leading whitespace if the span ends the text."""
    words = Words.of(batch["text"])
    repeats = batch["repeats"]
    text_indices = np.repeat(np.arange(len(batch)), repeats.value_lengths().to_numpy())
    start, end = (
        words.bounds[text_indices] + repeats.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    at_start = start == words.bounds[text_indices]
    at_end = end == words.bounds[text_indices + 1]
    prev_word_ends = np.where(
        at_start, words.byte_bounds[text_indices], words.ends[start - 1]
    )
    byte_starts = np.where(at_end, prev_word_ends, words.starts[start])
    byte_ends = np.where(
        at_end, words.byte_bounds[text_indices + 1], words.starts[end - at_end]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    removed_offsets = lengths_to_offsets(
        np.bincount(text_indices, byte_ends - byte_starts, len(batch)).astype(np.int64)
    )
    return {
        "row": batch["row"],
        "text": to_binary_array(
            words.data[keep_mask], words.byte_bounds - removed_offsets
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, end - start, len(batch)).astype(
            np.int64
        ),
        "repeats": repeats,
    }


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans that :func:`find_repeats` found in the same documents.

    Returns one row per input row: ``row``, a struct of all columns except the text; the remaining ``text``;
    ``n_words`` before removal; ``n_removed``; and the ``repeats``. Whitespace outside repeats is preserved, and a
    text without repeats is unchanged. Null text has no words and becomes an empty string.
    """
    other_columns = struct(
        *(quote_identifier(name) for name in docs.columns if name.lower() != "text")
    ).alias("row")
    texts = docs.select(
        other_columns, coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    keyed = texts.withColumns(
        {"doc_id": col("row.doc_id").cast("long"), "text_hash": xxhash64("text")}
    )
    repeats_or_empty = coalesce("repeats", array()).cast(_REPEATS_TYPE).alias("repeats")
    joined = keyed.join(broadcast_if_small(repeats), _TEXT_KEY, "left").select(
        "row", "text", repeats_or_empty
    )
    result_fields = StructType.fromDDL(
        f"text binary, n_words long, n_removed long, repeats {_REPEATS_TYPE}"
    )
    deduplicated = map_texts(
        joined, _remove_spans, StructType([texts.schema["row"], *result_fields])
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
