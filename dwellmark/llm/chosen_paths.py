"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set has a MinHash signature of ``NUM_SLOTS`` slots, so two sets match in a slot with probability
equal to their Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples
``1 / threshold`` slots on average and splits by the value in each, so a similar pair is expected to
share one child bucket while other pairs are separated. Small buckets are compared by brute force and
large ones are split again. All runs are processed together, one level at a time.

Most sets in a corpus have no similar set. They are filtered out first, so that a passage common to
many of them does not keep them in large buckets along every path.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.llm.batches import add_columns, counts_to_offsets, spread, unpack
from dwellmark.llm.words import GOLDEN_GAMMA, random_uint64, mix64
from dwellmark.operators.components import local_component_roots
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.reshape import union_by_name
from dwellmark.storage.workspace import staged

NUM_SLOTS = 128
# Screening uses pairs of slots: 64 bits make collisions negligible even among billions of sets.
_SCREENED_PAIRS = 32
# Fraction of the false negative budget allowed for each of the two signature filters.
_SCREENING_MISS_RATE = 0.01
# Splitting barely shrinks a bucket whose mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.75
_DENSITY_PROBES = 8
_CHILD_BUCKETS_SCHEMA = "paths array<bigint>, bits bigint"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Search settings and the number of runs derived from them.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and stays in large
    buckets down to ``depth``. Recall is higher for pairs that are more similar or reach a small bucket earlier.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 256
    depth: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if _binomial_pmf(NUM_SLOTS, self.threshold)[0] > (1 - self.recall) / 2:
            raise ValueError(
                f"{NUM_SLOTS} slots cannot reach this recall at so low a threshold"
            )

    def least_shared(self, trials: int, slots_each: int = 1) -> int:
        """Return a high-probability lower bound on the number of trials where a similar pair matches in every slot."""
        pmf = _binomial_pmf(trials, self.threshold**slots_each)
        return int(
            np.searchsorted(np.cumsum(pmf), (1 - self.recall) * _SCREENING_MISS_RATE)
        )

    @property
    def runs(self) -> int:
        """Number of search repetitions needed to reach the target recall."""
        mismatch_prob = 1 - np.arange(NUM_SLOTS + 1) / NUM_SLOTS
        base_fanout, extra_child_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(NUM_SLOTS + 1)
        for _ in range(self.depth):
            child_miss_prob = mismatch_prob + (1 - mismatch_prob) * miss_prob
            miss_prob = child_miss_prob**base_fanout * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[: self.least_shared(NUM_SLOTS)] = 1
        pmf = _binomial_pmf(NUM_SLOTS, self.threshold)
        runs = 1
        while pmf @ miss_prob**runs > (1 - self.recall) * (1 - _SCREENING_MISS_RATE):
            runs += 1
        return runs


def minhash_signatures(
    tokens: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of 32-bit slots for each set of 64-bit hashes delimited by ``offsets``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, NUM_SLOTS), np.uint64)
    permuted = np.empty_like(tokens)
    for slot, multiplier in enumerate(random_uint64(seed, NUM_SLOTS) | np.uint64(1)):
        min_hashes[non_empty, slot] = np.minimum.reduceat(
            np.multiply(tokens, multiplier, out=permuted), offsets[non_empty]
        )
    return mix64(min_hashes).astype("<u4")


def find_unmatchable_sets(signatures: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return keys with too many unshared tokens to match another set, given rows of ``key`` and packed ``slots``."""
    token_expr = "xxhash64(pair, substr(slots, 8 * pair + 1, 8))"
    tokens = assign(
        signatures, pair=f"explode(sequence(0, {_SCREENED_PAIRS - 1}))"
    ).select("key", *named_columns(token=token_expr))
    token_stats = tokens.groupBy("token").agg(
        *named_columns(key="min(key)", is_alone="min(key) = max(key)")
    )
    max_unshared = _SCREENED_PAIRS - search.least_shared(_SCREENED_PAIRS, slots_each=2)
    return (
        token_stats.filter("is_alone")
        .groupBy("key")
        .count()
        .filter(f"count > {max_unshared}")
        .select("key")
    )


def find_candidate_groups(signatures: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return ``(group, id)`` rows in which similar sets share a group, given rows of ``id`` and packed ``slots``.

    A bucket that is still large when splitting stops becomes a single group, so no candidates are dropped.
    """
    root_paths = ", ".join(
        f"{root}L"
        for root in random_uint64(search.seed + 1, search.runs) >> np.uint64(1)
    )
    parents = signatures.selectExpr("id", "slots", f"array({root_paths}) AS paths")
    small_buckets, large_groups = [], []
    for level in range(1, search.depth + 1):
        children = add_columns(
            parents,
            struct("slots", "paths"),
            partial(_assign_child_buckets, search),
            _CHILD_BUCKETS_SCHEMA,
        )
        members = staged(children).selectExpr(
            "id", "slots", "bits", "explode(paths) AS path"
        )
        large_buckets = materialize_lookup(_find_large_buckets(members, search, level))
        small_buckets.append(
            members.join(large_buckets, "path", "left_anti").select("path", "id")
        )
        large_bucket_members = members.join(large_buckets, "path")
        large_groups.append(
            large_bucket_members.filter("final").selectExpr("path AS group", "id")
        )
        if large_buckets.filter("NOT final").isEmpty():
            break
        parents = large_bucket_members.filter("NOT final").selectExpr(
            "id", "slots", "array(path) AS paths"
        )
    return union_by_name(
        [
            _compare_within_buckets(union_by_name(small_buckets), signatures, search),
            *large_groups,
        ]
    )


def _binomial_pmf(trials: int, prob: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``trials``."""
    return np.array(
        [
            math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
            for k in range(trials + 1)
        ],
        float,
    )


def _assign_child_buckets(
    search: ChosenPathConfig, rows: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return each set's child buckets and a 1-bit MinHash sketch of its first 64 slots."""
    packed_slots, paths = rows.flatten()
    slots = unpack(packed_slots, "<u4")[0].reshape(-1, NUM_SLOTS)
    parents = paths.flatten().to_numpy().view(np.uint64)
    parents_per_set = paths.value_lengths().to_numpy()
    fanouts = (1 / search.threshold + mix64(parents) / 2.0**64).astype(np.int64)
    parent_indices, child_indices = spread(fanouts)
    branch_hashes = mix64(
        parents[parent_indices] + (child_indices + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    tokens = slots[
        spread(parents_per_set)[0][parent_indices], branch_hashes % np.uint64(NUM_SLOTS)
    ]
    children = mix64(branch_hashes ^ tokens).view(np.int64)
    sketches = np.packbits(slots[:, :64] & 1, axis=1).view(np.int64).ravel()
    return (
        pa.LargeListArray.from_arrays(
            counts_to_offsets(fanouts)[counts_to_offsets(parents_per_set)], children
        ),
        sketches,
    )


def _find_large_buckets(
    members: DataFrame, search: ChosenPathConfig, level: int
) -> DataFrame:
    """Return each large bucket's ``path`` and a ``final`` flag, set if it is too deep or too dense to split.

    Density (mean pairwise similarity) is estimated from a small random sample of members.
    """
    probes = [
        f"min_by(bits, xxhash64(id, path, {probe}))" for probe in range(_DENSITY_PROBES)
    ]
    distances = [
        f"bit_count({left} ^ {right})" for left, right in combinations(probes, 2)
    ]
    # Unrelated sets still match in half of the 64 bits on average.
    is_dense = f"1 - ({' + '.join(distances)}) / {32 * len(distances)} >= {literal(_DENSITY_THRESHOLD * search.threshold)}"
    is_final = "true" if level == search.depth else is_dense
    buckets = members.groupBy("path").agg(
        *named_columns(size="count(*)", final=is_final)
    )
    return buckets.filter(f"size > {search.small_bucket}").drop("size")


def _compare_within_buckets(
    members: DataFrame, signatures: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Compare signatures pairwise in each small bucket and group candidate pairs into connected components.

    Many runs produce identical buckets, so buckets are deduplicated before comparison.
    """
    min_matches = search.least_shared(NUM_SLOTS)

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed_slots = batch["sets"].flatten().flatten()
            ids = ids.to_numpy()
            slots = (
                unpack(packed_slots, "<u4")[0].astype(np.uint8).reshape(-1, NUM_SLOTS)
            )
            offsets = counts_to_offsets(batch["sets"].value_lengths().to_numpy())
            roots = np.empty(len(ids), np.int64)
            for start, end in zip(offsets, offsets[1:], strict=False):
                match_counts = (slots[start:end, None] == slots[None, start:end]).sum(
                    axis=2, dtype=np.uint8
                )
                roots[start:end] = start + local_component_roots(
                    end - start, np.array(np.nonzero(match_counts >= min_matches))
                )
            # The group id is a hash of the member ids, so identical groups from different buckets merge.
            group_ids = np.zeros(len(ids), np.uint64)
            has_match = np.bincount(roots)[roots] > 1
            np.add.at(group_ids, roots, mix64(ids.view(np.uint64) + GOLDEN_GAMMA))
            yield pa.record_batch(
                {
                    "group": group_ids[roots][has_match].view(np.int64),
                    "id": ids[has_match],
                }
            )

    ids_by_path = (
        members.repartition("path")
        .groupBy("path")
        .agg(*named_columns(ids="sort_array(collect_list(id))"))
    )
    buckets = assign(
        ids_by_path.filter("size(ids) > 1").select("ids").distinct(),
        bucket="xxhash64(ids)",
    )
    member_signatures = buckets.selectExpr("bucket", "explode(ids) AS id").join(
        signatures, "id"
    )
    signatures_by_bucket = member_signatures.groupBy("bucket").agg(
        *named_columns(sets="collect_list(struct(id, slots))")
    )
    return (
        signatures_by_bucket.select("sets")
        .mapInArrow(compare_signatures, "group bigint, id bigint")
        .distinct()
    )
