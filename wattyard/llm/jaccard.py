"""Exact Jaccard similarity join and near-duplicate clustering on word shingles, using parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Split each sketch into blocks according to its size band (see ``sketches``). Documents with an identical block
   share a *bucket*. Prefix filtering drops as many of each document's largest buckets as is safe, which removes
   boilerplate.
3. Compare the most central document in each bucket with the other members. This links a cluster of near
   duplicates in a linear number of comparisons.
4. In buckets that still span several components, compare growing samples of members with the rest, first by
   Hamming distance and then exactly, until none remain. Only pairs that are already connected are skipped.

:func:`near_duplicates` runs all four steps. :func:`similarity_join` needs every similar pair rather than just the
components, so after step 2 it compares all members of each bucket in a single pass.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.llm import sketches
from wattyard.llm.frames import (
    SkewJoiner,
    broadcast_if_small,
    map_text_batches,
    doc_id,
    deduplicate_by_id,
    sanitized_text,
    workspace,
)
from wattyard.operators.graph import connected_components
from wattyard.session import ScratchSpace, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Approximate number of documents per tile side. Large buckets are tiled to spread their comparisons across tasks.
TILE = 1024
#: Approximate number of probes (members compared with the rest of a bucket) in the first pass, and its growth factor.
PROBES = 64


def _candidate_buckets(scratch: ScratchSpace, profiles: DataFrame) -> DataFrame:
    """Prefix-filter each document's buckets, returning ``key``, ``doc_id`` and the prefix length (``reach``).

    All documents rank their keys in the same order, by bucket size, so a similar pair retains its rarest shared key.
    """
    postings = profiles.select("doc_id", "spares", F.explode("keys").alias("key"))
    bucket_sizes = (
        postings.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    bucket_sizes = scratch.table(bucket_sizes, "buckets")
    postings = postings.selectExpr("key", "doc_id", "spares[int(key & 1)] as spare")
    band_window = Window.partitionBy("doc_id", F.col("key").bitwiseAND(1))
    return (
        SkewJoiner(bucket_sizes, "key", "size")
        .join(postings, bucket_sizes, spread_by="doc_id")
        .withColumn("reach", F.count("*").over(band_window) - F.col("spare"))
        .withColumn("rank", F.row_number().over(band_window.orderBy("size", "key")))
        .filter("rank <= reach")
        .select("key", "doc_id", "reach")
    )


def _assign_bucket_centres(scratch: ScratchSpace, members: DataFrame) -> DataFrame:
    """Add each bucket's ``centre`` and ``size`` to its ``members``, dropping singleton buckets."""
    centre = F.max_by("doc_id", F.struct("reach", F.bitwise_not("doc_id"))).alias(
        "centre"
    )
    centres = scratch.table(
        members.groupBy("key")
        .agg(centre, F.count("*").alias("size"))
        .filter("size > 1"),
        "centres",
    )
    return SkewJoiner(centres, "key", "size").join(
        members.select("key", "doc_id"), centres, spread_by="doc_id"
    )


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    Each row has the bucket's ``key``, ``size``, largest component (``main``) and other member count (``outsiders``).
    """
    return (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("size", "component")).alias("main"),
        )
        .selectExpr(
            "key", "size", "main.component as main", "size - main.size as outsiders"
        )
        .filter("outsiders > 0")
    )


class _PairMatcher:
    """Finds similar pairs within buckets, given the ``shingle_sets`` of all their members."""

    def __init__(
        self, scratch: ScratchSpace, shingle_sets: DataFrame, threshold: Fraction
    ):
        self._scratch, self._sets = scratch, shingle_sets
        self._slack = Fraction(1 - threshold, 1 + threshold)

    def _within_reach(self, diff_expr: str) -> str:
        """Express the Jaccard threshold as a SQL predicate on the symmetric difference and sizes ``a_n``, ``b_n``."""
        return f"({diff_expr}) * {self._slack.denominator}L <= (a_n + b_n) * {self._slack.numerator}L"

    def _passing(self, pairs: DataFrame, column: str, diff_expr: str) -> DataFrame:
        """Keep the pairs whose ``diff_expr`` over ``column`` is within the threshold, and add their ``similarity``.

        The number of pairs per ``b`` is bounded by the probes in its buckets, so only ``a`` can be a hot key.
        """
        pairs = self._scratch.table(pairs.select("a", "b"), "pairs")
        if pairs.isEmpty():
            return pairs.selectExpr("a", "b", "double(null) as similarity")
        features = self._sets.select("doc_id", "n", column)
        left, right = (
            features.toDF(side, f"{side}_n", f"{side}_{column}") for side in "ab"
        )
        joined = SkewJoiner(pairs.groupBy("a").count(), "a", "count").join(
            pairs.join(right, "b"), left, spread_by="b"
        )
        matches = joined.withColumn("difference", F.expr(diff_expr)).filter(
            self._within_reach("difference")
        )
        return matches.selectExpr(
            "a",
            "b",
            "(a_n + b_n - difference) / (a_n + b_n + difference) as similarity",
        )

    def _by_sketch(self, pairs: DataFrame) -> DataFrame:
        width = "least(size(a_sketch), size(b_sketch))"
        upper_half = (
            f"coalesce(get(a_sketch, i + {width}), get(b_sketch, i + {width}), 0)"
        )
        differing_bits = f"bit_count(a_sketch[i] ^ b_sketch[i] ^ {upper_half})"
        hamming = f"aggregate(sequence(0, {width} - 1), 0, (bits, i) -> bits + {differing_bits})"
        return self._passing(pairs, "sketch", hamming)

    def _by_set(self, pairs: DataFrame) -> DataFrame:
        return self._passing(
            pairs,
            "shingles",
            "a_n + b_n - 2 * size(array_intersect(a_shingles, b_shingles))",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return self._scratch.table(self._by_set(pairs).select("a", "b"), "links")

    def _probed_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each ``probe`` with its bucket's members in other components, filtering by size and short sketch."""
        tiled = members.join(
            self._sets.select("doc_id", "n", "short"), "doc_id"
        ).withColumns(
            {
                "tile_rows": F.ceil(F.col("probes") / TILE),
                "tile_columns": F.ceil(F.col("size") / TILE),
            }
        )

        def assign_tiles(df: DataFrame, side: str, axis: str, other: str) -> DataFrame:
            aliased_columns = [
                f"{column} as {side}_{column}"
                for column in ("n", "short", "component", "probe")
            ]
            tiles = [
                f"pmod(hash(doc_id), {axis}s) as {axis}",
                f"explode(sequence(0, {other}s - 1)) as {other}",
            ]
            return df.selectExpr("key", f"doc_id as {side}", *aliased_columns, *tiles)

        hamming = " + ".join(
            f"bit_count(a_short[{i}] ^ b_short[{i}])"
            for i in range(sketches.SHORT_SKETCH_WORDS)
        )
        return (
            assign_tiles(tiled.filter("probe"), "a", "tile_row", "tile_column")
            .join(
                assign_tiles(tiled, "b", "tile_column", "tile_row"),
                ["key", "tile_row", "tile_column"],
            )
            .filter("a_component != b_component and (a < b or not b_probe)")
            .filter(
                f"{self._within_reach('abs(a_n - b_n)')} and {self._within_reach(hamming)}"
            )
            .select("a", "b")
            .distinct()
        )

    def links(self, bucket_members: DataFrame) -> DataFrame:
        """Return each similar pair once, as ``a``, ``b`` and ``similarity``, with ``a < b``."""
        members = bucket_members.selectExpr(
            "key",
            "doc_id",
            "size",
            "doc_id as component",
            "true as probe",
            "size as probes",
        )
        return self._by_set(self._by_sketch(self._probed_pairs(members)))

    def components(self, bucket_members: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its connected ``component``, omitting each component's minimum node."""
        pending = bucket_members.filter("doc_id != centre")
        labels = connected_components(
            self._verified(pending.selectExpr("centre as a", "doc_id as b").distinct())
        )
        num_probes = PROBES
        while True:
            labelled = pending.join(
                broadcast_if_small(labels), F.col("doc_id") == F.col("node"), "left"
            )
            labelled = labelled.selectExpr(
                "key", "doc_id", "coalesce(component, doc_id) as component"
            )
            buckets = self._scratch.table(_multi_component_buckets(labelled), "mixed")
            max_unmerged = buckets.agg(F.max("outsiders")).first()[0]
            if not max_unmerged:
                return labels
            is_probe = F.expr(
                f"component != main and pmod(xxhash64(doc_id, {num_probes}L), outsiders) < {num_probes}L"
            )
            members = SkewJoiner(buckets, "key", "size").join(
                labelled, buckets, spread_by="doc_id"
            )
            members = members.withColumns(
                {"probe": is_probe, "probes": F.least("outsiders", F.lit(num_probes))}
            )
            members = self._scratch.table(members, "probes")
            links = self._verified(self._by_sketch(self._probed_pairs(members)))
            if not links.isEmpty():
                labels = connected_components(links.union(labels))
            if max_unmerged <= num_probes:
                return labels
            # Probes have been checked against their whole bucket, so exclude them from later passes.
            pending = members.filter("not probe").select("key", "doc_id")
            num_probes = num_probes * PROBES


class _Corpus:
    """A corpus prepared for matching: equivalence ``classes``, bucket members (``stars``) and a matcher (``linker``).

    A class groups documents with identical shingle sets. It has a ``size`` and is keyed by its minimum id, ``node``.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
    ):
        cutoff = Fraction(threshold).limit_denominator(1_000_000)
        if not Fraction(1, 2) <= cutoff <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and a shingle needs a word"
            )
        texts = deduplicate_by_id(docs.select(doc_id(), "text")).select(
            "doc_id", sanitized_text()
        )
        profiles = map_text_batches(
            texts,
            lambda batch: sketches.compute_block_features(batch, shingle_words, cutoff),
            sketches.BLOCK_COLUMNS,
        )
        profiles = scratch.table(profiles, "profiles")
        classes = profiles.groupBy("set_digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size")
        )
        self.classes = scratch.table(classes, "equal")
        self._by_set = SkewJoiner(self.classes, "set_digest", "size")
        self._documents = profiles.select("doc_id", "n_shingles", "set_digest")
        duplicates = self._with(self.classes).filter("doc_id != node").select("doc_id")
        deduped = profiles.join(
            broadcast_if_small(scratch.table(duplicates, "copies")),
            "doc_id",
            "left_anti",
        )

        members = scratch.table(_candidate_buckets(scratch, deduped), "members")
        self.stars = scratch.table(_assign_bucket_centres(scratch, members), "stars")
        candidate_ids = broadcast_if_small(
            scratch.table(self.stars.select("doc_id").distinct(), "suspects")
        )
        shingle_sets = map_text_batches(
            texts.join(candidate_ids, "doc_id", "left_semi"),
            lambda batch: sketches.compute_set_features(batch, shingle_words),
            sketches.SET_COLUMNS,
        )
        self.linker = _PairMatcher(scratch, scratch.table(shingle_sets, "sets"), cutoff)

    def _with(self, classes: DataFrame) -> DataFrame:
        return self._by_set.join(self._documents, classes, spread_by="doc_id")

    def documents(self, node_attributes: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and class, left-joined to ``node_attributes`` on ``node``."""
        return self._with(self.classes.join(node_attributes, "node", "left"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id).

    Each text, regardless of length, becomes a set of shingles of ``shingle_words`` consecutive words, with ASCII
    letters lowercased. A text with fewer words is a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is greater than or equal to ``threshold``. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and no links. Rows with a null id are dropped, and duplicate
    ids keep the row with the lexicographically greatest text. Empty input produces empty output.
    """
    with workspace(docs.sparkSession) as scratch:
        corpus = _Corpus(scratch, docs, shingle_words, threshold)
        labelled = corpus.documents(corpus.linker.components(corpus.stars))
        component_expr = (
            "if(n_shingles = 0, doc_id, coalesce(component, node)) as component_id"
        )
        return materialize(
            labelled.selectExpr("doc_id", "n_shingles", component_expr), "components"
        )


class Similarities(NamedTuple):
    """The result of a similarity join. Documents with identical shingle sets form a class, keyed by its minimum id."""

    #: One row per ``doc_id``, with ``n_shingles``, ``class_id`` and the number of similar documents (``n_links``).
    members: DataFrame
    #: One row per pair of similar classes: ``a``, ``b`` and ``similarity``, with ``a < b``.
    links: DataFrame


def similarity_join(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> Similarities:
    """Find all similar document pairs. Shingling, the threshold and edge cases work as in :func:`near_duplicates`.

    Exact duplicates are never expanded into pairs. However, distinct texts that are all mutually similar produce a
    quadratic number of pairs, so prefer :func:`near_duplicates` when only the clusters are needed.
    """
    with workspace(docs.sparkSession) as scratch:
        corpus = _Corpus(scratch, docs, shingle_words, threshold)
        links = materialize(corpus.linker.links(corpus.stars), "links")
        edges = links.selectExpr("stack(2, a, b, b, a) as (node, partner)")
        sizes = corpus.classes.selectExpr("node as partner", "size")
        weighted = SkewJoiner(
            edges.groupBy("partner").count(), "partner", "count"
        ).join(edges, sizes, spread_by="node")
        members = corpus.documents(
            weighted.groupBy("node").agg(F.sum("size").alias("partners"))
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, node) as class_id",
            "if(n_shingles = 0, 0, size - 1 + coalesce(partners, 0)) as n_links",
        )
        return Similarities(materialize(members, "members"), links)
