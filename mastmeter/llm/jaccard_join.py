"""Exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

The n-gram hash space is range-partitioned into fragments, which splits each document's set into segments. A pair's
overlap is computed per fragment and then summed. Prefix filtering generates the candidates: every similar pair shares
one of its rarest n-grams. Identical sets are deduplicated first. N-grams are compared by their 64-bit hashes.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from mastmeter.llm.arrays import Ragged
from mastmeter.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    join_document_results,
)
from mastmeter.llm.tally import BlockKeys, KeyAggregation, KeyTotals, map_with_totals
from mastmeter.llm.words import WHITE_SPACE, Words, build_shingle_sets
from mastmeter.operators.graph import with_component
from mastmeter.operators.joins import SkewThreshold, find_hot_keys, lookup, salted_join
from mastmeter.operators.sequences import top_per_group
from mastmeter.schemas import BINARY, LONG, columns
from mastmeter.sources.scratch import Steps, materialize

# Approximate number of pivots per n-gram in the first pass, and its growth per pass. Each pivot is compared with
# all other sets that contain the n-gram.
_INITIAL_PIVOTS = 4
_PIVOT_GROWTH_FACTOR = 16

_SKETCH_WORDS = 4
_POSTINGS_PER_BUCKET = 200
_SALTING_THRESHOLD = SkewThreshold(tasks=0.5, rows=200)

_POSTING_COLUMNS = ["gram", "set_id", "size", "rest", "sketch"]
_ENDPOINT_COLUMNS = ["pivot", "member"]
_PAIR_COLUMNS = [*_ENDPOINT_COLUMNS, "sizes"]

# A set that may be similar to another. `prefix` holds its rarest n-grams, excluding those unique to it, and `shared`
# counts its n-grams that also occur elsewhere. Each `sketch` bit is the parity of the n-grams that hash to that bit.
_SHINGLE_SET_SCHEMA = columns(
    id=BINARY,
    shared=LONG,
    prefix=ArrayType(LONG),
    sketch=ArrayType(LONG),
    segments=ArrayType(ArrayType(LONG)),
)
_PROFILES_SCHEMA = columns(
    doc_id=LONG, key=DOC_KEY_TYPE, n_shingles=LONG, set=_SHINGLE_SET_SCHEMA
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `ngram`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `ngram` words forms a single n-gram.
    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. Every row
    is a document, even with a null or duplicate id, and empty input produces empty output. `fragments` and
    `block_bytes` only control how the work is partitioned. By default, the block size scales with the corpus.
    """

    ngram: int = 5
    threshold: float = 0.8
    fragments: int = 8
    block_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.ngram < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "ngram and fragments must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) for each row.

        component_id is the smallest id in the row's connected component. It is null only if all those ids are null.
        """
        return self._components(docs).select("doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns. Ties are broken arbitrarily."""
        canonical_keys = (
            self._components(docs).where("is_first").select("key").distinct()
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        return (
            join_document_results(docs, canonical_keys, "left_semi")
            .withColumn("nth", row_number)
            .where("nth = 1")
            .select("row.*")
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs as (doc_id, other_id, similarity), representing identical sets by their smallest id.

        Every other document with the same set is paired only with its representative, at similarity 1. Unlike
        `components`, this scales quadratically with the size of a near-duplicate cluster.
        """
        with Steps(docs.sparkSession, "jaccard") as steps:
            profiles, sets = self._index(docs, steps)
            members = profiles.where(isnotnull("set.id")).select(
                "doc_id", col("set.id").alias("set_id")
            )
            canonical_ids = steps.save(
                members.groupBy("set_id").agg(F.min("doc_id").alias("name"))
            )
            postings = steps.save(
                _find_cross_component_postings(
                    _build_prefix_postings(sets), 0, steps
                ).withColumn("is_pivot", lit(True))
            )
            edges = self._links(
                steps.save(self._candidates(postings).select(_PAIR_COLUMNS)),
                sets,
                steps,
            )
            for endpoint in _ENDPOINT_COLUMNS:
                edges = lookup(
                    edges, canonical_ids.toDF(endpoint, f"{endpoint}_name"), endpoint
                )
            id_cols = "pivot_name", "member_name"
            similar_pairs = edges.select(
                least(*id_cols), greatest(*id_cols), "similarity"
            )
            identical_pairs = (
                lookup(members, canonical_ids, "set_id")
                .where("name < doc_id")
                .select("name", "doc_id", lit(1.0))
            )
            return materialize(
                similar_pairs.union(identical_pairs)
                .toDF("doc_id", "other_id", "similarity")
                .distinct(),
                "jaccard",
            )

    def _index(self, docs: DataFrame, steps: Steps) -> tuple[DataFrame, DataFrame]:
        """Return each row's profile and the distinct sets with enough shared n-grams to reach the threshold."""
        aggregation = KeyAggregation(
            partial(_Shingles.of, ngram=self.ngram), {"count": np.add}, self.block_bytes
        )
        build_profiles = partial(_build_profiles, self._share, self.fragments)
        profiles = steps.save(
            map_with_totals(
                select_keyed_texts(docs), aggregation, build_profiles, _PROFILES_SCHEMA
            )
        )
        sets = profiles.where(isnotnull("set.id")).select(
            "set.*", col("n_shingles").alias("size")
        )
        return profiles, steps.save(
            sets.withColumnRenamed("id", "set_id").dropDuplicates(["set_id"])
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        with Steps(docs.sparkSession, "jaccard") as steps:
            profiles, sets = self._index(docs, steps)
            rows = profiles.select(
                "doc_id", "key", "n_shingles", col("set.id").alias("set_id")
            )
            edges = self._spanning_links(sets, steps)
            members = with_component(rows.where(isnotnull("set_id")), "set_id", edges)
            representatives = members.groupBy("component").agg(
                F.min("doc_id").alias("first_id"), F.min("key").alias("first")
            )
            doc_cols = "doc_id", "key", "n_shingles"
            clustered = lookup(members, representatives, "component").select(
                *doc_cols, "first_id", col("key") == col("first")
            )
            singletons = rows.where(isnull("set_id")).select(
                *doc_cols, "doc_id", lit(True)
            )
            return materialize(
                clustered.union(singletons).toDF(*doc_cols, "component_id", "is_first"),
                "jaccard",
            )

    def _spanning_links(self, sets: DataFrame, steps: Steps) -> DataFrame:
        """Return enough edges (pivot, member) to preserve the connected components of the similarity graph.

        Each pass samples pivots from each n-gram's posting list, pairs them with the rest of the list, removes them,
        and verifies each set's best candidates. Sets that are already connected need no pairing, so a large
        near-duplicate cluster requires few pivots. Iteration stops when the remaining sets in every posting list are
        connected. All candidates that still span two components are then verified, so no connection is missed.
        """
        postings = _build_prefix_postings(sets)
        num_pivots = _INITIAL_PIVOTS
        pairs = []
        edges = []
        while True:
            active_postings = steps.save(
                _find_cross_component_postings(postings, num_pivots, steps)
            )
            pairs.append(steps.save(self._candidates(active_postings)))
            edges.append(
                self._links(
                    steps.save(_select_top_candidate_pairs(pairs[-1])), sets, steps
                )
            )
            verified_edges = reduce(DataFrame.union, edges).select(_ENDPOINT_COLUMNS)
            labels = with_component(sets.select("set_id"), "set_id", verified_edges)
            if active_postings.where("is_outsider AND NOT is_pivot").isEmpty():
                break
            postings = (
                active_postings.where("NOT is_pivot")
                .select(_POSTING_COLUMNS)
                .join(labels, "set_id")
            )
            num_pivots *= _PIVOT_GROWTH_FACTOR

        remaining = reduce(DataFrame.union, pairs)
        for endpoint in _ENDPOINT_COLUMNS:
            remaining = lookup(
                remaining, labels.toDF(endpoint, f"{endpoint}_label"), endpoint
            )
        remaining = steps.save(
            remaining.where("pivot_label <> member_label")
            .select(_PAIR_COLUMNS)
            .distinct()
        )
        return (
            verified_edges
            if remaining.isEmpty()
            else verified_edges.union(
                self._links(remaining, sets, steps).select(_ENDPOINT_COLUMNS)
            )
        )

    def _links(self, pairs: DataFrame, sets: DataFrame, steps: Steps) -> DataFrame:
        """Sum the per-fragment overlaps and return (pivot, member, similarity) for pairs that meet the threshold."""
        endpoints = pairs.select("pivot").union(pairs.select("member")).toDF("set_id")
        hot_keys = find_hot_keys(endpoints, "set_id", _SALTING_THRESHOLD)
        candidate_sets = steps.save(
            sets.select("set_id", "segments").join(
                endpoints.distinct(), "set_id", "left_semi"
            )
        )
        segments = candidate_sets.select("set_id", posexplode("segments")).hint("merge")
        member_segments = salted_join(
            pairs,
            segments.toDF("member", "fragment", "member_grams"),
            "member",
            "inner",
            hot_keys,
        )
        segment_pairs = salted_join(
            member_segments,
            segments.toDF("pivot", "fragment", "grams"),
            "pivot",
            "inner",
            hot_keys,
            ["fragment"],
        )
        overlaps = segment_pairs.groupBy(_PAIR_COLUMNS).agg(
            F.sum(F.size(array_intersect("member_grams", "grams"))).alias("overlap")
        )
        overlap = col("overlap")
        total_size = col("sizes")
        similar_pairs = overlaps.where(self._is_enough(overlap, total_size))
        return steps.save(
            similar_pairs.select(
                *_ENDPOINT_COLUMNS,
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Pair each pivot with the other sets containing its n-gram, pruning by two upper bounds on their overlap.

        At a pair's first common n-gram, the smaller `rest` bounds the overlap. Each `differing` sketch bit implies an
        n-gram present in only one of the two sets. Long posting lists are bucketed, with pivots replicated per bucket.
        """
        set_info = struct("set_id", "component", "size", "rest", "sketch", "is_pivot")
        num_buckets = ceil(col("holders") / _POSTINGS_PER_BUCKET)
        members = postings.select(
            "gram",
            set_info.alias("a"),
            pmod(xxhash64("set_id"), num_buckets).alias("lot"),
        )
        all_buckets = explode(sequence(lit(0), num_buckets - 1)).alias("lot")
        pivots = postings.where("is_pivot").select(
            "gram", set_info.alias("b"), all_buckets
        )
        a, b = col("a"), col("b")
        total_size = a["size"] + b["size"]
        hamming_distance = sum(
            bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
            for i in range(_SKETCH_WORDS)
        )
        max_overlap = least(
            a["rest"], b["rest"], shiftright(total_size - hamming_distance, 1)
        )
        is_new_pair = (a["component"] != b["component"]) & (
            ~a["is_pivot"] | (a["set_id"] < b["set_id"])
        )
        # Force a sort-merge join: Spark's size estimate ignores pivot replication and could trigger a broadcast.
        candidates = members.join(pivots.hint("merge"), ["gram", "lot"]).where(
            is_new_pair & self._is_enough(max_overlap, total_size)
        )
        pairs = candidates.select(
            b["set_id"], a["set_id"], total_size, a["component"], hamming_distance
        )
        return pairs.toDF(*_PAIR_COLUMNS, "component", "differing").distinct()

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * self._share.denominator
            >= (total_size - overlap) * self._share.numerator
        )


@dataclass(frozen=True)
class _Shingles(BlockKeys):
    sets: Ragged

    @classmethod
    def of(cls, block: pa.Table, ngram: int) -> "_Shingles":
        sets = build_shingle_sets(Words.of(block["text"], WHITE_SPACE).hashed(), ngram)
        return cls(sets.values, {"count": np.ones(len(sets.values), np.int64)}, sets)


def _build_profiles(
    share: Fraction,
    fragments: int,
    block: pa.Table,
    shingles: _Shingles,
    totals: KeyTotals,
) -> pa.Table:
    sets = shingles.sets
    doc_frequencies = Ragged(totals["count"], sets.offsets)
    shared_counts = sets.count(doc_frequencies.values > 1)
    boundaries = np.array(
        [(fragment << 64) // fragments for fragment in range(1, fragments)], np.uint64
    )
    set_records = [None] * len(sets)
    for row in np.flatnonzero(
        (shared_counts > 0)
        & (shared_counts * share.denominator >= sets.lengths * share.numerator)
    ):
        hashes, size = sets[row], len(sets[row])
        signed_hashes = hashes.view(np.int64)
        rarest_first = doc_frequencies[row].argsort(kind="stable")
        parities = (
            np.bincount(
                signed_hashes % (64 * _SKETCH_WORDS), minlength=64 * _SKETCH_WORDS
            )
            & 1
        )
        set_records[row] = {
            "id": hashlib.blake2b(hashes, digest_size=16).digest(),
            "shared": shared_counts[row],
            "prefix": signed_hashes[
                rarest_first[
                    size - shared_counts[row] : size - math.ceil(share * size) + 1
                ]
            ],
            "sketch": np.packbits(parities).view(np.int64),
            "segments": np.split(signed_hashes, hashes.searchsorted(boundaries)),
        }
    values = [
        block["doc_id"],
        block["key"],
        sets.lengths,
        pa.array(set_records, to_arrow_type(_SHINGLE_SET_SCHEMA)),
    ]
    return pa.table(values, _PROFILES_SCHEMA.names)


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per `gram` in each set's prefix. `rest` counts that n-gram and the set's more frequent ones."""
    exploded = sets.select(
        "set_id",
        "size",
        "shared",
        "sketch",
        posexplode("prefix").alias("place", "gram"),
    )
    postings = exploded.withColumn("rest", col("shared") - col("place")).select(
        _POSTING_COLUMNS
    )
    return postings.withColumn("component", col("set_id"))


def _find_cross_component_postings(
    postings: DataFrame, num_pivots: int, steps: Steps
) -> DataFrame:
    """Return the postings of n-grams that span multiple components, adding `holders`, `is_outsider` and `is_pivot`.

    `holders` is the posting list length. `is_outsider` marks postings outside the n-gram's largest component, of which
    about `num_pivots` (or all, if there are fewer) are sampled as pivots. Sampling hashes only the set id, so the same
    pair tends to recur across n-grams and is verified once.
    """
    largest_component = F.max(struct("count", "component"))
    num_postings = F.sum("count")
    ngram_stats = (
        postings.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(
            num_postings,
            largest_component["component"],
            num_postings - largest_component["count"],
        )
        .toDF("gram", "holders", "largest", "outsiders")
    )
    cross_component_postings = lookup(
        postings, steps.save(ngram_stats.where("outsiders > 0")), "gram"
    )
    is_outside_largest = col("component") != col("largest")
    uniform_hash = shiftrightunsigned(xxhash64("set_id"), 11) / 2**53
    flags = {
        "is_outsider": is_outside_largest,
        "is_pivot": is_outside_largest
        & (uniform_hash * col("outsiders") < float(num_pivots)),
    }
    return cross_component_postings.withColumns(flags).drop("largest", "outsiders")


def _select_top_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Select the two pairs with the smallest sketch Hamming distance for each pivot and each member component."""
    keyed_pairs = pairs.withColumn("chooser", col("pivot")).union(
        pairs.withColumn("chooser", col("component"))
    )
    order_by = [col(name) for name in ("differing", *_ENDPOINT_COLUMNS)]
    return (
        top_per_group(keyed_pairs, ["chooser"], order_by, 2)
        .select(_PAIR_COLUMNS)
        .distinct()
    )
