"""Jaccard similarity self-join of documents on their word n-grams, using MinHash LSH.

No step materializes candidate pairs, which avoids a quadratic blow-up on large groups of duplicates:

1. Documents with identical n-gram sets are collapsed into one node with a document count.
2. Nodes are shuffled by band hash. Each bucket with multiple nodes selects a leader, and buckets with the same
   leader form a group. A pair is assigned to the group of the first band in which it collides.
3. Nodes with the same lowest-ranked leader share a centre: the n-grams present in most of them. Nodes within half
   the maximum distance of the centre form a clique. By the triangle inequality for Jaccard distance they are all
   linked, so their links are counted without pairwise comparison.
4. For the remaining pairs, each group is split into blocks of bounded size, and each pair of blocks (a tile) is
   compared on the full n-gram sets. A tile returns a link count and one spanning edge per node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.llm.chunks import Columns, build_list_array, map_chunks
from loopledger.llm.corpus import KEY_TYPE, document_key, select_key_and_text, pack_row
from loopledger.llm.minhash import (
    LshBanding,
    pairwise_intersection_sizes,
    label_components,
    set_digest,
    shingle_sets,
)
from loopledger.operators.graph import connected_components
from loopledger.operators.skew import salted_join
from loopledger.workspace import materialize

# Minimum weight of a text in a block, in n-grams. This bounds the number of pairs per tile for short texts.
_MIN_WEIGHT = 512
# Approximate number of nodes sampled per centre. A poor centre shrinks the clique but never affects correctness.
_CENTRE_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    LSH bands and rows are chosen, within ``max_hashes``, so that a pair exactly at the threshold is found with
    probability ``recall``; recall is higher for more similar pairs. There are no false positives. ``block_size``
    is the number of texts on each side of a block comparison and does not affect the result.

    Words are lowercased alphanumeric runs, and a text with fewer than ``ngram`` words is a single n-gram. Texts
    without words, including null and empty texts, have no links. Each row is treated as a document, so duplicate
    rows are linked to each other. Null ids sort last. Texts are never truncated, and empty input produces
    empty output.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 200
    block_size: int = 1024

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` (links to other rows) and ``class_size`` for each row.

        A class is a connected component, identified by its lowest document id. Other input columns are ignored.
        """
        return self._classify(documents).select(
            "key.doc_id",
            F.col("class_key.doc_id").alias("class_id"),
            "n_links",
            "class_size",
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the lowest id per class, preserving all of its columns."""
        representative_keys = materialize(
            self._classify(documents).filter("key = class_key").select("key").distinct()
        )
        rows = documents.select(document_key().alias("key"), pack_row())
        return (
            rows.join(representative_keys, "key", "left_semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    def _classify(self, documents: DataFrame) -> DataFrame:
        texts = select_key_and_text(documents)
        sketches = materialize(self._sketch(texts))
        nodes = materialize(_collapse_exact_duplicates(sketches))
        collisions = materialize(_find_bucket_collisions(nodes))
        ngram_sets = materialize(
            self._full_sets(texts, nodes.join(collisions, "node", "left_semi"))
        )
        candidates = materialize(
            self._form_cliques(self._thin_crowds(collisions, ngram_sets), ngram_sets)
        )
        verified_links = materialize(
            self._verify(self._assign_blocks(candidates), ngram_sets)
        )
        classes = materialize(
            _summarise_links(
                nodes, _clique_links(candidates).unionByName(verified_links)
            )
        )
        return salted_join(
            sketches.select("key", "digest"),
            classes,
            "digest",
            ["key"],
            "left",
            "copies",
        ).select(
            "key",
            F.coalesce("class_key", "key").alias("class_key"),
            coalesce_zero("n_links").alias("n_links"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        banding = self.banding

        def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
            ngram_sets = shingle_sets(chunk["text"], self.ngram)
            nonempty_rows = np.flatnonzero([len(shingles) for shingles in ngram_sets])
            buckets = banding.buckets([ngram_sets[row] for row in nonempty_rows])
            return {
                "key": chunk["key"],
                "digest": [
                    set_digest(shingles) if len(shingles) else None
                    for shingles in ngram_sets
                ],
                "buckets": build_list_array(
                    buckets.ravel(),
                    np.repeat(nonempty_rows, banding.bands),
                    len(ngram_sets),
                ),
            }

        return map_chunks(
            texts, sketch_chunk, f"key {KEY_TYPE}, digest binary, buckets array<bigint>"
        )

    def _full_sets(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute full n-gram sets for candidate nodes only, since the sets are larger than the texts."""

        def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(chunk["text"], self.ngram)
            ]
            return {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "size": list(map(len, sets)),
                "shingles": sets,
            }

        node_texts = (
            texts.join(nodes.select("key", "node", "copies"), "key")
            .dropDuplicates(["key"])
            .drop("key")
        )
        return map_chunks(
            node_texts,
            shingle_chunk,
            "node bigint, copies bigint, size bigint, shingles array<bigint>",
        )

    def _thin_crowds(self, collisions: DataFrame, ngram_sets: DataFrame) -> DataFrame:
        """Prune nodes from oversized buckets when they collide only because of shared boilerplate.

        A node that shares too few n-grams with the union of the other nodes in these buckets cannot match any of them.
        """
        is_oversized = F.col("members") > self.block_size
        prunable_nodes = (
            ngram_sets.join(
                collisions.filter(is_oversized).select("node").distinct(), "node"
            )
            .select("node", "size", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                F.min("node").alias("loner"),
                F.min("size").alias("size"),
            )
            .filter("holders = 1")
            .groupBy("loner", "size")
            .count()
            .filter((F.col("size") - F.col("count")) / F.col("size") < self.threshold)
        )
        return collisions.join(
            prunable_nodes.select("loner"),
            (F.col("node") == F.col("loner")) & is_oversized,
            "left_anti",
        )

    def _form_cliques(self, collisions: DataFrame, ngram_sets: DataFrame) -> DataFrame:
        """Return each node's ``leaders`` by band and its ``clique``, using -1 for no leader or no clique."""
        band_leaders = [
            F.max(F.when(F.col("band") == band, F.col("leader")).otherwise(-1))
            for band in range(self.banding.bands)
        ]
        node_leaders = materialize(
            collisions.groupBy("node").agg(
                F.array(*band_leaders).alias("leaders"),
                F.min_by("leader", "rank").alias("anchor"),
            )
        )
        centres = materialize(
            _compute_centres(node_leaders.select("node", "anchor"), ngram_sets)
        )
        overlap = F.col("common")
        in_clique = (
            overlap / (F.col("size") + F.array_size("centre") - overlap)
            >= (1 + self.threshold) / 2
        )
        return (
            salted_join(
                node_leaders.join(ngram_sets, "node"),
                centres,
                "anchor",
                ["node"],
                counted_in="count",
            )
            .withColumn("common", F.array_size(F.array_intersect("shingles", "centre")))
            .select(
                "node",
                "copies",
                "size",
                "leaders",
                F.when(in_clique, F.col("anchor")).otherwise(-1).alias("clique"),
            )
        )

    def _assign_blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign each node a ``block`` in each of its groups, to be compared with blocks 0 to ``meets - 1``.

        The group's largest clique occupies the last blocks, which need not be compared with each other.
        """
        members = candidates.select(
            "node",
            "leaders",
            "clique",
            F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight"),
            F.explode(F.array_remove(F.array_distinct("leaders"), -1)).alias("leader"),
        )
        clique_weight = F.when(F.col("clique") >= 0, F.col("weight"))
        block_capacity = self.block_size * _MIN_WEIGHT
        groups = materialize(
            members.groupBy("leader", "clique")
            .agg(
                F.sum(F.least("weight", F.lit(block_capacity))).alias("weight"),
                F.count("*").alias("members"),
            )
            .groupBy("leader")
            .agg(
                F.sum("members").alias("members"),
                F.max_by("clique", clique_weight).alias("core"),
                F.ceil(coalesce_zero(F.max(clique_weight)) / block_capacity).alias(
                    "inner"
                ),
                F.ceil(
                    (F.sum("weight") - coalesce_zero(F.max(clique_weight)))
                    / block_capacity
                ).alias("outer"),
            )
            .filter((F.col("members") > 1) & (F.col("outer") > 0))
        )
        n_inner, n_outer = F.col("inner"), F.col("outer")
        in_core = F.col("clique") == F.col("core")
        node_hash = F.xxhash64("node")
        return salted_join(
            members, groups, "leader", ["node"], counted_in="members"
        ).select(
            "node",
            "leaders",
            "clique",
            "leader",
            F.when(in_core, n_outer + F.pmod(node_hash, n_inner))
            .otherwise(F.pmod(node_hash, n_outer))
            .alias("block"),
            F.when(in_core, n_outer).otherwise(n_outer + n_inner).alias("meets"),
        )

    def _verify(self, block_assignments: DataFrame, ngram_sets: DataFrame) -> DataFrame:
        tiles = (
            block_assignments.join(ngram_sets, "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
        )
        return tiles.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: _verify_tile(tile, self.threshold),
            "node bigint, links bigint, root bigint",
        )


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return one row per node and band with a collision, including the bucket's size, leader and leader rank."""
    entries = nodes.select(
        "node",
        F.xxhash64("digest").alias("rank"),
        F.posexplode("buckets").alias("band", "bucket"),
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            F.min_by("node", "rank").alias("leader"),
            F.min("rank").alias("rank"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return salted_join(
        entries.drop("rank"), buckets, "bucket", ["node"], counted_in="members"
    ).drop("bucket")


def _compute_centres(node_anchors: DataFrame, ngram_sets: DataFrame) -> DataFrame:
    """Return each ``anchor``'s node ``count`` and ``centre``: the n-grams in more than half of its sampled nodes."""
    anchor_counts = node_anchors.groupBy("anchor").count()
    sorted_shingles = F.col("votes")
    half_sample = F.expr("voters div 2").cast("int")
    majority_shingles = F.array_distinct(
        F.filter(
            sorted_shingles, lambda x, i: F.get(sorted_shingles, i + half_sample) == x
        )
    )
    centres = (
        salted_join(node_anchors, anchor_counts, "anchor", ["node"], counted_in="count")
        .join(ngram_sets, "node")
        .filter(F.pmod(F.xxhash64("shingles"), "count") < _CENTRE_SAMPLE_SIZE)
        .groupBy("anchor")
        .agg(
            F.sort_array(F.flatten(F.collect_list("shingles"))).alias("votes"),
            F.count("*").alias("voters"),
        )
        .select("anchor", majority_shingles.alias("centre"))
    )
    return anchor_counts.join(centres, "anchor", "left")


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the number of matching documents (``links``) and the component ``root`` for each linked node in a tile."""
    node, copies, size, clique, block = map(
        np.asarray, tile.select(["node", "copies", "size", "clique", "block"])
    )
    shingles, leaders = (
        tile[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "leaders")
    )
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    unassigned = (clique[left, None] != clique[right]) | (clique[right] < 0)
    if low == high:
        unassigned = np.triu(unassigned, 1)
    pair_mask = np.zeros_like(unassigned)
    for band_leaders in leaders.reshape(len(node), -1).T:
        assigned = (
            unassigned
            & (band_leaders[left, None] == band_leaders[right])
            & (band_leaders[right] >= 0)
        )
        pair_mask |= assigned & (band_leaders[right] == leader)
        unassigned ^= assigned
    if pair_mask.any():
        overlap = pairwise_intersection_sizes(shingles, size)[np.ix_(left, right)]
        pair_mask &= overlap / (size[left, None] + size[right] - overlap) >= threshold

    link_counts = np.zeros(len(node), np.int64)
    link_counts[left] += pair_mask @ copies[right]
    link_counts[right] += copies[left] @ pair_mask
    rows, columns = np.nonzero(pair_mask)
    roots = node[label_components(len(node), left[rows], right[columns])]
    return pa.table({"node": node, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _clique_links(candidates: DataFrame) -> DataFrame:
    members = candidates.filter("clique >= 0").select("node", "copies", "clique")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("documents"),
        F.count("*").alias("members"),
        F.min("node").alias("root"),
    )
    return salted_join(
        members, cliques, "clique", ["node"], counted_in="members"
    ).select("node", (F.col("documents") - F.col("copies")).alias("links"), "root")


def _summarise_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``copies``, ``n_links``, ``class_key`` and ``class_size`` for each ``digest`` with at least one link."""
    links = materialize(links)
    edges = links.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )
    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(edges).withColumnRenamed("id", "node"), "node", "left"
        )
        .select(
            "digest",
            "key",
            "copies",
            (F.col("copies") - 1 + coalesce_zero("links")).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    classes = linked_nodes.groupBy("component").agg(
        F.min("key").alias("class_key"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("members"),
    )
    return salted_join(
        linked_nodes, classes, "component", ["digest"], counted_in="members"
    ).select("digest", "copies", "n_links", "class_key", "class_size")
