"""Corpus self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets are deduplicated to one representative, so copies add no further cost.
2. Representatives are shuffled by band hash. Those that share a *bucket* are candidates.
3. Candidates are verified on their full sets, without building a table of pairs. Colliding documents are assigned to a
   *home* group and compared with its most central document. Those within half the maximum distance of it form the
   *core*. Jaccard distance satisfies the triangle inequality, so all core documents are linked to each other. A tight
   cluster of near-duplicates therefore costs one comparison per document, regardless of its size.
4. All remaining pairs are compared directly. Home groups are split into *blocks* of bounded size. Two blocks that share
   a bucket form a *tile*, whose intersection sizes are computed with a matrix product. Each pair belongs to exactly one
   tile, no matter how many bands it shares, so its link is counted once.
5. Each core and tile emits one row per document, with its local link count and one edge that preserves connectivity.
   Similarity classes are the connected components of those edges.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from dimwright.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    matrix_to_list_array,
    list_array_to_matrix,
    align_batches_to_groups,
)
from dimwright.llm.frames import select_id_and_text, with_group_totals, exclude_doc_ids
from dimwright.llm.minhash import LshBanding, ShingleSets
from dimwright.operators.graph import find_connected_components
from dimwright.operators.skew import fits_broadcast, lookup_join, shuffle_lookup_join
from dimwright.sources.scratch import materialize, materializes_result, release

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 192
BLOCK_DOCUMENTS = 256

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 2048

_TEXT_KEY = ["doc_id", "text_hash"]
_MEMBER_COLUMNS = ["doc_id", "home", "copies", "size", "buckets"]
_TILE_KEY = ["low_home", "low_part", "high_home", "high_part"]


def _compute_sketches(batch: pa.RecordBatch, n: int, banding: LshBanding) -> dict:
    sets = ShingleSets.of(batch["text"], n)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "digest": pa.array(sets.digests(), pa.binary()),
        "size": sets.sizes,
        "bands": matrix_to_list_array(sets.band_hashes(banding)),
    }


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id sketch and ``copies`` count for each non-empty set. Each task shuffles one row per set."""
    representative = F.min(struct(*_TEXT_KEY, "size", "bands")).alias("first")
    sets = (
        sketches.where(col("size") > 0)
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
    )
    return sets.select("digest", "copies", "first.*")


def _find_bucket_collisions(sets: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a shared ``bucket``, with the bucket's size (``members``) and ``lowest`` id."""
    entries = sets.select(explode("bands").alias("bucket"), "doc_id")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"), F.min("doc_id").alias("lowest")
    )
    shared_buckets = materialize(buckets.where(col("members") > 1))
    return shuffle_lookup_join(
        entries, shared_buckets.hint("shuffle_hash"), "bucket", "inner"
    )


def _candidates(texts: DataFrame, sets: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the sets that share a bucket, with their ``text``, shared ``buckets``, ``home`` and ``centrality``.

    A document's ``home`` is the lowest id in its largest bucket. Bucket sizes are compared by order of magnitude, so
    colliding documents usually get the same home group.
    """
    bucket_rank = struct((-floor(log(8.0, "members"))).alias("smallness"), "lowest")
    assignments = collisions.groupBy("doc_id").agg(
        F.min(bucket_rank)["lowest"].alias("home"),
        collect_list("bucket").alias("buckets"),
        F.sum("members").alias("centrality"),
    )
    candidate_sets = materialize(sets.join(assignments, "doc_id"))
    if fits_broadcast(ids := candidate_sets.select("doc_id")):
        # Filter with a broadcast semi join to avoid shuffling the text of non-candidates.
        texts = texts.join(broadcast(ids), "doc_id", "left_semi")
    return materialize(
        candidate_sets.hint("shuffle_hash")
        .join(texts, _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
    )


def _mark_core(batch: pa.RecordBatch, n: int, threshold: float) -> dict:
    central_texts = batch["central_text"].dictionary_encode()
    sets = ShingleSets.of(batch["text"], n)
    central_sets = ShingleSets.of(central_texts.dictionary, n)
    distances = 1 - sets.similarities(central_sets, central_texts.indices.to_numpy())
    # The epsilon defers pairs exactly at the threshold to the tile comparison, where rounding errors do not accumulate.
    is_core = 2 * distances < 1 - threshold - 1e-9
    return {**{name: batch[name] for name in _MEMBER_COLUMNS}, "is_core": is_core}


def _assign_blocks(
    candidates: DataFrame, n: int, threshold: float, block_documents: int
) -> DataFrame:
    """Assign each candidate a ``block``, and add ``all_copies`` and the ``lowest`` id per ``(home, is_core)`` group."""
    central_text = max_by("text", struct("centrality", "doc_id")).alias("central_text")
    central_texts = materialize(candidates.groupBy("home").agg(central_text))
    paired = shuffle_lookup_join(
        candidates.select(*_MEMBER_COLUMNS, "text"), central_texts, "home"
    )
    schema = f"{candidates.select(*_MEMBER_COLUMNS).schema.toDDL()}, is_core boolean"
    members = materialize(
        map_texts(paired, partial(_mark_core, n=n, threshold=threshold), schema)
    )
    aggs = {
        "load": (F.sum, _SHINGLES_PER_DOCUMENT + col("size")),
        "all_copies": (F.sum, "copies"),
        "lowest": (F.min, "doc_id"),
    }
    part = pmod(
        xxhash64("doc_id"),
        ceil(col("load") / (block_documents * _SHINGLES_PER_DOCUMENT)),
    )
    # Core blocks get odd part numbers.
    block = struct("home", (2 * part + col("is_core").cast("int")).alias("part"))
    return materialize(
        with_group_totals(members, ["home", "is_core"], ["doc_id"], **aggs).withColumn(
            "block", block
        )
    )


def _find_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the ``(block, other)`` pairs to compare, including self-pairs, with their shared buckets as ``in_common``.

    Blocks are first joined to whole ``(home, is_core)`` groups, called sides, so no pairs are generated within a core.
    The length of each bucket list is bounded by the number of documents in a block times the number of bands.
    """
    side = struct("home", "is_core").alias("side")
    block_buckets = materialize(
        blocks.select(explode("buckets").alias("bucket"), "block", side).distinct()
    )
    other_blocks = block_buckets.selectExpr(
        "bucket", "side AS other_side", "block AS other"
    )
    # Repartition by bucket so the distinct and the join share one shuffle.
    sides = other_blocks.drop("other").repartition("bucket").distinct()
    matched_sides = block_buckets.join(sides, "bucket").where(
        "NOT (side.is_core AND side = other_side)"
    )
    block_pairs = matched_sides.join(other_blocks, ["bucket", "other_side"]).groupBy(
        "block", "other"
    )
    return block_pairs.agg(collect_list("bucket").alias("in_common"))


def _build_tiles(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each candidate once per block it must be compared with, partitioned and sorted by tile.

    Joining by block prevents a hot bucket from landing in a single task. A document is paired with another block only
    once, no matter how many buckets they share.
    """
    comparisons = blocks.join(_find_block_pairs(blocks), "block").where(
        arrays_overlap("buckets", "in_common")
    )
    low = least("block", "other")
    high = greatest("block", "other")
    keys = [block[field] for block in (low, high) for field in ("home", "part")]
    tiles = candidates.join(
        comparisons.select("doc_id", "block", "other"), "doc_id"
    ).select(
        *(key.alias(name) for key, name in zip(keys, _TILE_KEY, strict=True)),
        (col("block") != low).alias("is_high"),
        *("doc_id", "copies", "bands", "text"),
    )
    # Range partitioning balances rows across tasks; hash partitioning could send several full tiles to the same one.
    return tiles.repartitionByRange(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "is_high", "doc_id"
    )


def _build_tile_adjacency(
    tile: pa.RecordBatch, n: int, banding: LshBanding, threshold: float
) -> np.ndarray:
    """Build the symmetric adjacency matrix: all pairs for a single-block tile, otherwise only cross-block pairs."""
    if (
        tile["low_home"][0] == tile["high_home"][0]
        and tile["low_part"][0] == tile["high_part"][0]
    ):
        low = high = slice(None)
    else:
        low = slice(tile["is_high"].false_count)
        high = slice(tile["is_high"].false_count, None)
    sets = ShingleSets.of(tile["text"], n)
    bands = list_array_to_matrix(tile["bands"], banding.bands)
    shares_band = (bands[low, None] == bands[None, high]).any(axis=2)
    overlaps = sets.overlaps(low, high)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[low, high] = shares_band & (
        overlaps / (sets.sizes[low, None] + sets.sizes[None, high] - overlaps)
        >= threshold
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _label_components(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _verify_candidates(
    batches: Batches, n: int, banding: LshBanding, threshold: float
) -> Batches:
    for batch, bounds in align_batches_to_groups(batches, *_TILE_KEY):
        ids = batch["doc_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        labels = ids.copy()
        for start, end in pairwise(bounds):
            adjacency = _build_tile_adjacency(
                batch.slice(start, end - start), n, banding, threshold
            )
            link_counts[start:end], labels[start:end] = adjacency @ copies[
                start:end
            ], _label_components(adjacency, ids[start:end])
        yield pa.record_batch(
            {"node": ids, "other": labels, "links": link_counts}
        ).filter(link_counts > 0)


def _cluster_sets(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``set_id`` by ``digest`` for sets with duplicates or near-duplicates."""
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(find_connected_components(edges), "node", "left")
    )
    sets_with_links = sets.withColumnRenamed("doc_id", "node").join(
        link_counts, "node", "left"
    )
    return sets_with_links.selectExpr(
        "digest",
        "coalesce(smallest, node) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "node AS set_id",
    ).where(col("n_links") > 0)


@materializes_result
def find_similarity_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    *,
    n: int = NGRAM_WORDS,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents by linking pairs whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Pairs exactly at the threshold are found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below it are never linked. ``block_documents`` limits task memory and does not affect the result.

    Returns one row per ``doc_id`` with ``class_id``, the lowest id in its connected component; ``n_links``, the number
    of documents directly linked to it; and ``set_id``, the lowest id with the same n-gram set.

    Words are not normalized. Texts with fewer than ``n`` words are linked only to texts with the same words, and texts
    that are null or contain no words are never linked. Rows with the same id are deduplicated, keeping the text with
    the lowest hash. Rows with a null id are dropped. Texts are never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    if min(n, block_documents) < 1:
        raise ValueError("n and block_documents must be positive")
    lsh_params = {
        "n": n,
        "banding": LshBanding.for_recall(threshold, recall, max_hashes),
    }
    texts = (
        select_id_and_text(docs)
        .where(isnotnull("doc_id"))
        .withColumn("text_hash", xxhash64("text"))
    )
    schema = "doc_id long, text_hash long, digest binary, size long, bands array<long>"
    sketches = map_texts(texts, partial(_compute_sketches, **lsh_params), schema)
    sketch = F.min(struct("text_hash", "digest", "size", "bands")).alias("sketch")
    sketches = materialize(
        sketches.groupBy("doc_id").agg(sketch).select("doc_id", "sketch.*")
    )

    sets = materialize(_deduplicate_sets(sketches))
    candidates = _candidates(texts, sets.drop("digest"), _find_bucket_collisions(sets))
    blocks = _assign_blocks(candidates, n, threshold, block_documents)
    core_edges = blocks.where("is_core").selectExpr(
        "doc_id AS node", "lowest AS other", "all_copies - copies AS links"
    )
    verify = partial(_verify_candidates, threshold=threshold, **lsh_params)
    edges = materialize(
        core_edges.unionByName(
            map_batches(
                _build_tiles(candidates, blocks),
                verify,
                "node long, other long, links long",
            )
        )
    )
    release(candidates, blocks)

    classes = lookup_join(
        sketches.select("doc_id", "digest"),
        materialize(_cluster_sets(sets, edges)),
        "digest",
    )
    defaults = {"class_id": col("doc_id"), "n_links": lit(0), "set_id": col("doc_id")}
    return classes.select(
        "doc_id",
        *(coalesce(name, value).alias(name) for name, value in defaults.items()),
    )


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the lowest-id document in each class from :func:`find_similarity_classes`, preserving all columns."""
    return exclude_doc_ids(docs, classes.where(col("doc_id") != col("class_id")))
