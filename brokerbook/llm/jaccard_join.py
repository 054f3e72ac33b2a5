"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH and exact verification.

Exact duplicates are collapsed first, so each distinct text has one sketch and is verified once. Texts that share a
MinHash band are candidates, and are linked if the Jaccard similarity of their full n-gram sets meets the threshold.

Candidate pairs are never materialized, since a large group of near-duplicates produces too many. Instead, each text is
assigned to one block of bounded size, usually with its candidates, and replicated to the other blocks that contain any.
One task verifies all candidates in a block pair (a tile) and emits only counts and a spanning forest of the links.

A very large group would still require comparing all of its block pairs. To avoid this, a linear pass first finds a
cluster (the `crowd` column) of texts proven to be connected, which are then compared only with texts outside it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.functions.numeric import min_connected_ids
from brokerbook.llm.arrays import (
    group_starts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_rows,
    run_starts,
    mix_hashes,
    rebatch_by_group,
    rolling_hashes,
)
from brokerbook.llm.corpus import (
    DOC,
    DOC_TYPE,
    filter_by_verdicts,
    document_key,
    valid_utf8_text,
)
from brokerbook.llm.words import Words, non_whitespace_mask
from brokerbook.operators.components import find_connected_components
from brokerbook.operators.joins import join_lookup, bloom_semi_join
from brokerbook.session import get_shuffle_partitions
from brokerbook.sources.workspace import materialize

# Block capacity is measured in slots (`places`). A text uses one slot per this many n-grams.
_GRAMS_PER_PLACE = 512
# N-grams shared by more than this many pairs in a tile are counted by matrix multiplication instead of pair by pair.
_FEW_PAIRS = 64
_COLUMNS_AT_ONCE = 2048
# Up to this many blocks per blocking key, comparing all block pairs is cheaper than another pass over the texts.
_FEW_BLOCKS = 8


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose sets of word `n`-grams have a Jaccard similarity of at least `threshold`.

    Texts are lowercased and split on whitespace, and n-grams are compared by 64-bit hashes. A text with fewer than
    `n` words, or none, is a single n-gram. `recall` is the probability of finding a pair exactly at the threshold,
    using at most `max_hashes` hash functions; it is higher for more similar pairs. `block_places` only bounds per-task
    memory.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_places: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return the LSH (bands, rows) that meet the target recall with the most rows, to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


# Takes the texts and the candidates with skewed blocking keys; returns a subset of those with a cluster ID (`crowd`).
_ClusterFinder = Callable[[DataFrame, DataFrame, JoinSettings], DataFrame]


def similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for every row.

    A class is a connected component of the similarity graph, identified by its lowest `doc_id`. Duplicate texts and
    duplicate rows are linked to each other, as are all texts with no words.
    """
    classified = _assign_duplicate_classes(documents, settings, _find_cliques)
    return classified.select(
        F.col(DOC).doc_id.alias("doc_id"),
        F.col("root").doc_id.alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each similarity class, preserving all columns."""
    duplicates = _assign_duplicate_classes(
        documents, settings, _find_connected_clusters
    ).filter(F.col("n_links") > 0)
    keep_flags = duplicates.select(
        DOC, (F.col(DOC) == F.col("root")).alias("kept")
    ).distinct()
    return filter_by_verdicts(documents, materialize(keep_flags))


def _assign_duplicate_classes(
    documents: DataFrame, settings: JoinSettings, find_clusters: _ClusterFinder
) -> DataFrame:
    texts = documents.select(document_key(), valid_utf8_text().alias("text"))
    sketches = materialize(_compute_sketches(texts, settings))
    unique_sketches = materialize(
        sketches.groupBy("digest").agg(
            F.min(DOC).alias(DOC),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("places", "bands")),
        )
    )
    links = _find_links(texts, unique_sketches, settings, find_clusters)
    roots = find_connected_components(links.select(DOC, "lowest")).withColumnRenamed(
        "node", DOC
    )
    match_counts = links.groupBy(DOC).agg(F.sum("partners").alias("partners"))
    classes = join_lookup(
        join_lookup(unique_sketches.select("digest", DOC, "copies"), match_counts, DOC),
        roots,
        DOC,
    ).select(
        "digest",
        F.coalesce("root", DOC).alias("root"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )
    return join_lookup(sketches.select(DOC, "digest"), classes, "digest")


def _hash_ngrams(
    texts: pa.Array, alphabet: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-gram hashes of all texts, and each text's offset into it."""
    words = Words.of(texts, alphabet)
    starts, ends, counts = words.spans()
    padded_counts = np.maximum(counts, n)
    offsets = lengths_to_offsets(padded_counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], counts)] = words.hashes(starts, ends)
    return mix_hashes(
        rolling_hashes(hashes, n)[concat_ranges(offsets[:-1], padded_counts - n + 1)]
    ), lengths_to_offsets(padded_counts - n + 1)


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's word sequence `digest`, size in block slots (`places`) and LSH band hashes (`bands`)."""
    n_bands, n_rows = settings.banding()
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=n_bands * n_rows, dtype=np.uint32)
        | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = non_whitespace_mask()
        for batch in rebatch_rows(batches, "text"):
            ngrams, offsets = _hash_ngrams(batch["text"], alphabet, settings.n)
            hashes32 = ngrams.astype(np.uint32) | 1
            signatures = np.array(
                [
                    np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                    for multiplier in multipliers
                ]
            )
            bands = rolling_hashes(signatures, n_rows)[::n_rows].T + np.arange(
                n_bands, dtype=np.uint64
            )
            columns = [
                pa.array(
                    [
                        xxhash.xxh3_128_digest(ngrams[start:end])
                        for start, end in pairwise(offsets)
                    ]
                ),
                -(-np.diff(offsets) // _GRAMS_PER_PLACE),
                to_list_array(
                    bands.ravel().view(np.int64), np.full(len(batch), n_bands)
                ),
            ]
            yield pa.record_batch(
                [batch[DOC], *columns], [DOC, "digest", "places", "bands"]
            )

    return texts.mapInArrow(
        sketch_batches,
        f"{DOC} {DOC_TYPE}, digest binary, places long, bands array<long>",
    )


def _find_links(
    texts: DataFrame,
    unique_sketches: DataFrame,
    settings: JoinSettings,
    find_clusters: _ClusterFinder,
) -> DataFrame:
    """Return the verified links from all tiles, plus the links within clusters that are larger than one block.

    Each member of such a cluster counts all other members as matches (`partners`).
    """
    candidates = _find_candidates(
        unique_sketches.withColumn("crowd", F.lit(None).cast("bigint")), settings
    )
    skewed_candidates = candidates.filter(F.col("n_blocks") > _FEW_BLOCKS).drop("crowd")
    if skewed_candidates.isEmpty():
        return _verified(texts, _assign_block_pairs(candidates), settings)
    members = find_clusters(texts, materialize(skewed_candidates), settings)
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("rows"),
        F.sum("places").alias("size"),
        F.min(DOC).alias("lowest"),
    )
    clustered = join_lookup(
        members,
        clusters.filter(F.col("size") > settings.block_places),
        "crowd",
        "inner",
    )
    clustered = materialize(
        clustered.select(
            DOC, "crowd", (F.col("rows") - F.col("copies")).alias("partners"), "lowest"
        )
    )
    remaining = _find_candidates(
        join_lookup(candidates.drop("crowd"), clustered.select(DOC, "crowd"), DOC),
        settings,
    )
    return _verified(texts, _assign_block_pairs(remaining), settings).unionByName(
        clustered.drop("crowd")
    )


def _find_candidates(sketches: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the texts that share an LSH band with a text outside their own cluster.

    Each row has the shared `bands`, a blocking key (`home`) and that key's `n_blocks`. Block assignment does not affect
    which links are found. The key is the text's cluster ID, or else the lowest ID it shares a band with. This
    co-locates most candidates and limits replication. Large groups are hash-partitioned into several blocks.
    """
    passthrough_cols = DOC, "copies", "places", "crowd"
    band_entries = sketches.select(*passthrough_cols, F.explode("bands").alias("band"))
    text_id = F.coalesce(F.col(DOC).doc_id, F.col(DOC).text_hash)
    cluster_id = F.coalesce("crowd", F.xxhash64(DOC))
    buckets = band_entries.groupBy("band").agg(
        F.min(text_id).alias("home"),
        (F.min(cluster_id) < F.max(cluster_id)).alias("is_mixed"),
    )
    shared_bands = join_lookup(
        band_entries, buckets.filter("is_mixed").drop("is_mixed"), "band", "inner"
    )
    blocking_key = F.min(F.coalesce("crowd", "home")).alias("home")
    candidates = materialize(
        shared_bands.groupBy(*passthrough_cols).agg(
            blocking_key, F.collect_list("band").alias("bands")
        )
    )
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum("places") / settings.block_places).alias("n_blocks")
    )
    return join_lookup(candidates, block_counts, "home")


def _assign_block_pairs(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and target block (`meets`), with its own `block` and the shared `bands`."""
    band_targets = candidates.select(
        F.explode("bands").alias("band"), "home", "n_blocks"
    ).distinct()
    band_entries = candidates.select(
        DOC,
        "copies",
        "crowd",
        _block_id().alias("block"),
        F.explode("bands").alias("band"),
    )
    return (
        join_lookup(band_entries, band_targets, "band", "inner")
        .filter(~F.col("crowd").eqNullSafe(F.col("home")))
        .groupBy(DOC, "copies", "block", "home", "n_blocks")
        .agg(F.collect_list("band").alias("bands"))
        .transform(_replicate_to_blocks)
    )


def _block_id(*salt: str) -> Column:
    return F.xxhash64("home", F.pmod(F.xxhash64(DOC, *salt), "n_blocks"), *salt)


def _replicate_to_blocks(guests: DataFrame) -> DataFrame:
    replicated = guests.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return replicated.select(
        DOC, "copies", "bands", "block", F.xxhash64("home", "number").alias("meets")
    )


def _find_cliques(
    texts: DataFrame, crowded: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find clusters in which every pair of texts is linked, so links can be counted without pairwise comparison.

    Jaccard distance satisfies the triangle inequality: texts within half the maximum distance of a pivot are within
    the maximum distance of each other. The pivot for each blocking key is the text whose bands are the most frequent.
    """
    band_entries = crowded.select(DOC, "home", F.explode("bands").alias("band"))
    scores = (
        join_lookup(band_entries, band_entries.groupBy("band").count(), "band")
        .groupBy("home", DOC)
        .sum("count")
    )
    pivot_keys = scores.groupBy("home").agg(
        F.max(F.struct("sum(count)", DOC))[DOC].alias(DOC)
    )
    pivots = join_lookup(crowded, pivot_keys.select(DOC), DOC, "left_semi").withColumn(
        "block", F.xxhash64("home")
    )
    candidates = crowded.select(
        DOC,
        "copies",
        "bands",
        _block_id().alias("block"),
        F.xxhash64("home").alias("meets"),
    )
    pivot_settings = replace(settings, threshold=(1 + settings.threshold) / 2)
    pivot_matches = _verified(
        texts, candidates.unionByName(_replicate_to_blocks(pivots)), pivot_settings
    )
    return join_lookup(crowded, pivot_matches.select(DOC), DOC, "left_semi").withColumn(
        "crowd", F.xxhash64("home")
    )


def _find_connected_clusters(
    texts: DataFrame, crowded: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find transitively connected clusters. They are larger than cliques and give correct classes, but overcount links.

    The texts of each blocking key are partitioned into blocks twice, with different salts, and compared only within
    each block. The two partitionings overlap, which connects a large class across blocks.
    """
    salted = crowded.withColumn("deal", F.explode(F.lit([0, 1]))).withColumn(
        "block", _block_id("deal")
    )
    links = _verified(
        texts,
        salted.select(DOC, "copies", "bands", "block", F.col("block").alias("meets")),
        settings,
    )
    roots = find_connected_components(links.select(DOC, "lowest")).withColumnRenamed(
        "node", DOC
    )
    return join_lookup(crowded, roots, DOC).withColumn(
        "crowd", F.xxhash64(F.coalesce("root", DOC))
    )


def _verified(texts: DataFrame, visits: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify the candidates in the block pair assignments (`visits`) and return one row per tile and linked text.

    `partners` is the number of matching rows, and `lowest` is the minimum connected document key within the tile.
    """
    visits = materialize(visits)
    candidate_texts = bloom_semi_join(texts, visits.select(DOC)).dropDuplicates([DOC])
    tiles = join_lookup(visits, candidate_texts, DOC, "inner").withColumns(
        {"low": F.least("block", "meets"), "high": F.greatest("block", "meets")}
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = non_whitespace_mask()
        for batch in rebatch_by_group(rebatch_rows(batches, "text"), "low", "high"):
            yield _verify_tiles(
                batch,
                *_hash_ngrams(batch["text"], alphabet, settings.n),
                settings.threshold,
            )

    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(texts.sparkSession), "low", "high"
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions("low", "high", DOC)
    return materialize(
        sorted_tiles.mapInArrow(
            verify_batches, f"{DOC} {DOC_TYPE}, partners long, lowest {DOC_TYPE}"
        )
    )


def _verify_tiles(
    batch: pa.RecordBatch, ngrams: np.ndarray, offsets: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Compare each tile's `low` block with its `high` block. The two are equal for within-block comparisons."""
    block, low, high, copies = (
        batch[name].to_numpy() for name in ("block", "low", "high", "copies")
    )
    bands = batch["bands"].values.to_numpy()
    band_offsets = batch["bands"].offsets.to_numpy()
    similar_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, end in pairwise([*group_starts(batch, "low", "high"), len(batch)]):
        side_masks = block[start:end] == low[start], block[start:end] == high[start]
        left, right = (start + np.flatnonzero(mask) for mask in side_masks)
        shared_bands, _ = _compute_overlaps(
            bands, band_offsets[start : end + 1], *side_masks
        )
        overlaps, size_sums = _compute_overlaps(
            ngrams, offsets[start : end + 1], *side_masks
        )
        adjacency = (shared_bands > 0) & (
            overlaps / (size_sums - overlaps) >= threshold
        )
        similar_counts[left], similar_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        roots[np.append(left, right)] = min_connected_ids(adjacency, left, right)
    match_counts = similar_counts - copies * (low == high)
    links = pa.record_batch(
        [batch[DOC], match_counts, batch[DOC].take(roots)], [DOC, "partners", "lowest"]
    )
    return links.filter(match_counts > 0)


def _compute_overlaps(
    values: np.ndarray, offsets: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and summed set sizes for each left/right pair of lists delimited by `offsets`."""
    unique_values, codes = np.unique(
        values[offsets[0] : offsets[-1]], return_inverse=True
    )
    keys = np.sort(codes * len(is_left) + lengths_to_parent_indices(np.diff(offsets)))
    value_ids, set_ids = np.divmod(keys[run_starts(keys)], len(is_left))
    left, right = (
        _Sets.chosen(value_ids, set_ids, mask, len(unique_values))
        for mask in (is_left, is_right)
    )
    shape = (len(left.sizes), len(right.sizes))
    is_frequent = left.holders * right.holders > _FEW_PAIRS

    n_pairs = np.where(is_frequent, 0, right.holders)[left.value]
    right_ids = right.owner[
        concat_ranges(lengths_to_offsets(right.holders)[left.value], n_pairs)
    ]
    overlaps = np.bincount(
        np.repeat(left.owner, n_pairs) * shape[1] + right_ids,
        minlength=math.prod(shape),
    ).reshape(shape)
    frequent_values = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_values), _COLUMNS_AT_ONCE):
        columns = frequent_values[start : start + _COLUMNS_AT_ONCE]
        overlaps += (left.matrix(columns) @ right.matrix(columns).T).astype(int)
    return overlaps, left.sizes[:, None] + right.sizes


@dataclass(frozen=True)
class _Sets:
    """Inverted index of integer-encoded sets, stored as pairs of `value` and set index (`owner`), sorted by value."""

    value: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray

    @classmethod
    def chosen(
        cls, value: np.ndarray, owner: np.ndarray, mask: np.ndarray, n_values: int
    ) -> "_Sets":
        value = value[mask[owner]]
        owner = (np.cumsum(mask) - 1)[owner[mask[owner]]]
        return cls(
            value,
            owner,
            np.bincount(owner, minlength=mask.sum()),
            np.bincount(value, minlength=n_values),
        )

    def matrix(self, values: np.ndarray) -> np.ndarray:
        """Return a binary membership matrix with one row per set and one column per entry in `values`."""
        membership = np.zeros((len(self.sizes), len(values)), np.float32)
        set_counts = self.holders[values]
        membership[
            self.owner[concat_ranges(np.searchsorted(self.value, values), set_counts)],
            lengths_to_parent_indices(set_counts),
        ] = 1
        return membership
