"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

Each text is represented by its set of distinct shingles, after ASCII lowercasing. A text shorter
than the shingle width is a single shingle; a text with no words has an empty set and matches
nothing. Identical texts are deduplicated before the join. Candidate pairs share a signature (see
:mod:`shelfcast.llm.prefixes`), are pruned by filters with no false negatives, and are verified
against their full shingle sets, with each shingle stored as a 58-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import prefixes
from shelfcast.llm.batches import mark_run_starts, slice_by_bytes, text_udf
from shelfcast.llm.columns import hash_text, hash_columns
from shelfcast.llm.components import (
    contract_edges,
    connected_components,
    relabel_nodes,
    get_undirected_edges,
)
from shelfcast.llm.frames import (
    CheckpointScope,
    broadcast_if_small,
    to_keyed_rows,
    with_row_id,
    anti_join_keys,
)
from shelfcast.llm.prefixes import SimilarityConfig
from shelfcast.sources.folders import materialized

MAX_GRADED_SLOTS = prefixes.GRADE_SLOTS // 8
# Approximate maximum number of a bucket's postings on each side of a task's pairwise comparison.
TILE = 256


def jaccard_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Duplicate rows
    each produce an output row. A row with a null id is matched normally, but never supplies the
    component id. Empty input returns no rows, and extra columns are ignored.
    """
    members = _assign_duplicate_groups(docs, similarity)
    non_empty = members.filter(F.col("n_shingles") > 0)
    components = non_empty.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    empty = members.filter(F.col("n_shingles") == 0).withColumns(
        {"component_id": F.col("doc_id"), "component_size": F.lit(1)}
    )
    return (
        non_empty.join(materialized(components), "group")
        .unionByName(empty)
        .drop("key", "group")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`jaccard_groups` component, with all its columns.

    The row with the smallest id is kept (nulls last), with ties broken by a content hash. Rows with
    the same id and text are ordered by their remaining columns. Rows with no words are always kept.
    """
    members = _assign_duplicate_groups(docs, similarity).filter(F.col("n_shingles") > 0)
    records = members.groupBy("group", "doc_id", "key").count()
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    canonical = materialized(
        records.groupBy("group").agg(F.min(sort_key)["key"].alias("winner"))
    )
    flagged = records.join(canonical, "group").withColumn(
        "wins", F.col("key") == F.col("winner")
    )
    duplicate_keys = materialized(
        flagged.filter("NOT wins OR count > 1").select("key", "wins")
    )

    key = hash_columns("doc_id", "text")
    unique_docs = anti_join_keys(docs, key, duplicate_keys)
    repeated_keys = duplicate_keys.filter("wins")
    if repeated_keys.isEmpty():
        return unique_docs
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    deduped = (
        to_keyed_rows(docs, key)
        .join(broadcast_if_small(repeated_keys), "key")
        .groupBy("key")
        .agg(first_row)
    )
    return unique_docs.union(deduped.select("row.*"))


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to texts.

    The first DataFrame has ``left_text``, ``right_text`` and ``jaccard``; the second has ``doc_id``
    and ``text_id``. Texts are identified by digest. The number of pairs is quadratic in the size of
    a near-duplicate group, which :func:`jaccard_groups` avoids. Both handle edge cases the same way.
    """
    with CheckpointScope() as checkpoints:
        index = _InvertedIndex(docs, similarity, checkpoints)
        singleton_postings = index.postings.withColumns(
            {"group": F.col("node"), "outside": F.lit(True)}
        )
        matches = index.verified(index.pairs_across_groups(singleton_postings))
        matches = materialized(
            matches.select(
                F.hex(F.least("a_digest", "b_digest")).alias("left_text"),
                F.hex(F.greatest("a_digest", "b_digest")).alias("right_text"),
                "jaccard",
            )
        )
    return matches, docs.select("doc_id", F.hex(hash_text("text")).alias("text_id"))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles`` and the near-duplicate ``group`` for each row.

    The first pass compares each posting with its bucket's pivot, which connects a large cluster of
    near duplicates in linear time. The second pass only compares pairs still in different groups.
    """
    with CheckpointScope() as checkpoints:
        index = _InvertedIndex(docs, similarity, checkpoints)
        pivot_components = connected_components(
            index.verified(index.pivot_pairs()).select("a", "b"), checkpoints
        )

        remaining = index.postings.filter(
            (F.col("node") != F.col("pivot")) & (F.col("crowd") > 2)
        )
        remaining = relabel_nodes(
            remaining.withColumn("group", F.col("node")), "group", pivot_components
        )
        remaining = relabel_nodes(remaining, "pivot", pivot_components)
        remaining = remaining.withColumn("outside", F.col("group") != F.col("pivot"))
        cross_edges = index.verified(index.pairs_across_groups(remaining)).select(
            "a", "b"
        )
        merged_components = connected_components(
            contract_edges(cross_edges, pivot_components), checkpoints
        )

        texts = index.texts.select("digest", "size", F.col("node").alias("group"))
        texts = relabel_nodes(
            relabel_nodes(texts, "group", pivot_components), "group", merged_components
        )
        doc_keys = docs.select(
            "doc_id",
            hash_columns("doc_id", "text").alias("key"),
            hash_text("text").alias("digest"),
        )
        members = doc_keys.join(texts, "digest").withColumnRenamed("size", "n_shingles")
        return materialized(members.drop("digest"))


class _InvertedIndex:
    """Inverted index from shared signatures to a corpus's distinct texts, identified by node id."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        checkpoints: CheckpointScope,
    ) -> None:
        self.similarity = similarity
        self.scratch = checkpoints
        self.corpus = docs.select(hash_text("text").alias("digest"), "text")
        self.texts = checkpoints.table(self._profiled())
        self.postings = checkpoints.table(self._shared_postings())

    def _profiled(self) -> DataFrame:
        similarity = self.similarity
        sc = self.corpus.sparkSession.sparkContext
        grades = sc.broadcast(
            _build_frequency_grades(self.corpus, similarity.width, self.scratch)
        )
        profile_udf = text_udf(
            lambda texts: prefixes.build_profiles(texts, similarity, grades.value),
            prefixes.PROFILE_SCHEMA,
        )
        profiles = self.corpus.select("digest", profile_udf("text").alias("profile"))
        return with_row_id(
            profiles.dropDuplicates(["digest"]).select("digest", "profile.*"), "node"
        )

    def _shared_postings(self) -> DataFrame:
        """Return the postings that may have a match, with their bucket's size and pivot.

        ``reach`` is the size of the largest set that could match the node if this were their first
        shared signature. ``leads`` marks postings with ``reach >= size``, which must hold for the
        smaller set of a matching pair.
        """
        percent = self.similarity.percent
        size = F.col("size")
        max_match_size = (
            F.floor((size - F.col("missed")) * (100 + percent) / percent) - size
        )
        postings = self.texts.select("node", "size", F.inline("postings"))
        bucket_sizes = (
            postings.groupBy("signature")
            .agg(F.count("*").alias("crowd"))
            .filter("crowd > 1")
        )
        shared = self.scratch.join_back(postings, bucket_sizes, "signature").withColumn(
            "reach", max_match_size
        )
        shared = self.scratch.table(shared.withColumn("leads", F.col("reach") >= size))

        pivot = F.min(F.struct("missed", "size", "node", "reach")).alias("best")
        buckets = (
            shared.filter("leads")
            .groupBy("signature")
            .agg(pivot, F.min("size").alias("least"))
        )
        fits_pivot = (size <= F.col("best.reach")) & (
            F.col("best.size") <= F.col("reach")
        )
        candidates = self.scratch.join_back(shared, buckets, "signature").filter(
            "reach >= least"
        )
        candidates = candidates.withColumns(
            {"pivot": F.col("best.node"), "fits_pivot": fits_pivot}
        )
        return candidates.drop("missed", "best", "least")

    def pivot_pairs(self) -> DataFrame:
        """Return candidate pairs (``a``, ``b``) between postings and their bucket's pivot."""
        eligible = self.postings.filter(
            F.col("fits_pivot") & (F.col("node") != F.col("pivot"))
        )
        pairs = get_undirected_edges(eligible, "node", "pivot")
        for side in "ab":
            sketch = F.struct("size", "sketch").alias(f"{side}_set")
            pairs = pairs.join(
                self.texts.select(F.col("node").alias(side), sketch), side
            )
        return pairs.filter(
            self._sketches_agree(F.col("a_set"), F.col("b_set"))
        ).select("a", "b")

    def pairs_across_groups(self, postings: DataFrame) -> DataFrame:
        """Return same-bucket pairs that differ in ``group`` and have at least one ``outside`` posting.

        Large buckets are split into tiles. Pairs where neither posting has ``leads`` set are skipped.
        """
        bucket_stats = postings.groupBy("signature").agg(
            F.ceil(F.count_if("outside") / TILE).alias("rows"),
            F.ceil(F.count("*") / TILE).alias("columns"),
            ((F.min("group") < F.max("group")) & F.max("leads")).alias("open"),
        )
        entries = self.scratch.join_back(
            postings, bucket_stats.filter("open"), "signature"
        )
        entries = self.scratch.table(
            entries.join(self.texts.select("node", "sketch"), "node")
        )

        def assign_tiles(
            df: DataFrame, salt_col: str, replicate_col: str, alias: str
        ) -> DataFrame:
            return df.select(
                "signature",
                "leads",
                F.pmod(F.xxhash64("node"), F.col(salt_col)).alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)).alias(
                    replicate_col
                ),
                F.struct("node", "group", "outside", "size", "reach", "sketch").alias(
                    alias
                ),
            )

        leads_join_key = F.explode(
            F.array_distinct(F.array(F.lit(True), ~F.col("leads")))
        )
        probes = entries.filter("outside").withColumn("leads", leads_join_key)
        joined = assign_tiles(probes, "rows", "columns", "x").join(
            assign_tiles(entries, "columns", "rows", "y"),
            ["signature", "leads", "rows", "columns"],
        )
        x, y = F.col("x"), F.col("y")
        is_new_pair = (x["group"] != y["group"]) & (
            ~y["outside"] | (x["node"] < y["node"])
        )
        within_size_bounds = (x["size"] <= y["reach"]) & (y["size"] <= x["reach"])
        candidates = joined.filter(
            is_new_pair & within_size_bounds & self._sketches_agree(x, y)
        )
        return get_undirected_edges(candidates, "x.node", "y.node")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their ``jaccard`` and text digests."""
        pairs = self.scratch.table(pairs)
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        node_digests = self.scratch.table(
            self.texts.select("node", "digest").join(nodes, "node")
        )
        texts = self.corpus.join(
            broadcast_if_small(node_digests), "digest"
        ).dropDuplicates(["node"])
        texts = self.scratch.table(texts.select("node", "digest", "text"))
        for side in "ab":
            pairs = pairs.join(texts.toDF(side, f"{side}_digest", f"{side}_text"), side)

        width = self.similarity.width
        percent = self.similarity.percent
        overlap_udf = text_udf(
            partial(prefixes.overlaps, width=width), "shared long, all long"
        )
        intersection_size = F.col("overlap.shared")
        union_size = F.col("overlap.all")
        with_overlap = pairs.withColumn("overlap", overlap_udf("a_text", "b_text"))
        matches = with_overlap.filter(100 * intersection_size >= percent * union_size)
        return matches.select(
            "a",
            "b",
            "a_digest",
            "b_digest",
            (intersection_size / union_size).alias("jaccard"),
        )

    def _sketches_agree(self, x: Column, y: Column) -> Column:
        """Check that the sketches' Hamming distance allows a match, XOR-folding the longer in half."""
        length = F.least(F.size(x.sketch), F.size(y.sketch))
        percent = self.similarity.percent

        def xor_fold(sketch: Column, i: Column) -> Column:
            return sketch[i].bitwiseXOR(F.coalesce(F.get(sketch, i + length), F.lit(0)))

        def add_differing_bits(acc: Column, i: Column) -> Column:
            return acc + F.bit_count(
                xor_fold(x.sketch, i).bitwiseXOR(xor_fold(y.sketch, i))
            )

        hamming_distance = F.aggregate(
            F.sequence(F.lit(0), length - 1), F.lit(0), add_differing_bits
        )
        return hamming_distance * (100 + percent) <= (x["size"] + y["size"]) * (
            100 - percent
        )


def _build_frequency_grades(
    corpus: DataFrame, width: int, checkpoints: CheckpointScope
) -> np.ndarray:
    """Build a fixed-size lookup table of log2 shingle frequency grades, where 0 means rare.

    Frequencies are estimated from shingles that occur in multiple texts of the same batch. Grades
    only determine token order, so they affect the number of candidates but never the final matches.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, buffer = batch["text"], bytearray()
            for chunk in slice_by_bytes(texts):
                buffer += prefixes.build_shingle_sets(texts[chunk].unique(), width)[
                    1
                ].tobytes()
            tokens = np.frombuffer(buffer, np.uint64)
            tokens.sort()
            duplicates = tokens[~mark_run_starts(tokens)]
            run_starts = np.flatnonzero(mark_run_starts(duplicates))
            slots = prefixes.grade_slots(duplicates[run_starts])
            counts = np.diff(run_starts, append=len(duplicates))
            yield pa.record_batch({"slot": slots, "n": counts})

    counts = (
        corpus.select("text")
        .mapInArrow(count_repeated_shingles, "slot int, n long")
        .groupBy("slot")
    )
    log_counts = checkpoints.table(
        counts.agg(F.floor(F.log2(F.sum("n"))).cast("byte").alias("octave"))
    )
    grades = np.zeros(prefixes.GRADE_SLOTS, np.uint8)
    rare_cutoff = 1
    n_slots = 0
    for log_count, slot_count in sorted(
        log_counts.groupBy("octave").count().collect(), reverse=True
    ):
        n_slots += slot_count
        if n_slots > MAX_GRADED_SLOTS:
            rare_cutoff = max(rare_cutoff, log_count)
            break
    frequent = log_counts.filter(F.col("octave") > rare_cutoff).toArrow()
    grades[frequent["slot"].to_numpy()] = frequent["octave"].to_numpy() - rare_cutoff
    return grades
