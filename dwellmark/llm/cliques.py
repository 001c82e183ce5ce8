"""Clique detection in large groups of near-duplicates, without pairwise comparison.

A group's centre is the set of shingles present in a majority of its members. Two members containing ``a``
and ``b`` of the centre's ``c`` shingles share at least ``a + b - c``. A member is central if this bound
alone meets the similarity threshold against another member with the same size and overlap. The bound for
two different central members lies between their individual bounds, so a group's central members form a clique.

Any centre gives a valid clique. A poor one only leaves more members to compare.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from dwellmark.llm.batches import add_columns, unpack
from dwellmark.llm.words import hash_shingles
from dwellmark.operators.joins import materialize_lookup


def find_central_members(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each central member's ``id``, given rows of ``id``, ``text``, ``home`` (the group key) and ``part``.

    Every text must contain at least one word. Each group's centre is computed from part 0 in a single task,
    so that part must be bounded in size. Members of all parts are then checked against the centre.
    """

    def compute_centre(sample: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(sample["text"].combine_chunks(), width)
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "centre": [shingles[2 * doc_counts > len(shingle_sets)].tobytes()],
            }
        )

    centres = (
        members.filter("part = 0")
        .groupBy("home")
        .applyInArrow(compute_centre, "home bigint, centre binary")
    )
    with_centres = members.join(materialize_lookup(centres), "home")
    kernel = partial(_is_central_kernel, width, threshold)
    return (
        add_columns(with_centres, struct("text", "centre"), kernel, "central boolean")
        .filter("central")
        .select("id")
    )


def is_central(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether a non-empty set is guaranteed to be similar to every other central set."""
    min_overlap = 2 * len(np.intersect1d(shingles, centre, assume_unique=True)) - len(
        centre
    )
    return min_overlap / (2 * len(shingles) - min_overlap) >= threshold


def _is_central_kernel(width: int, threshold: float, rows: pa.Array) -> list[pa.Array]:
    texts, packed_centres = rows.flatten()
    centres, offsets = unpack(packed_centres, "u8")
    pairs = zip(
        _shingle_sets(texts, width), np.split(centres, offsets[1:-1]), strict=True
    )
    return [
        pa.array(
            [is_central(shingles, centre, threshold) for shingles, centre in pairs]
        )
    ]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, offsets = hash_shingles(texts, width)
    return [
        np.unique(doc_shingles) for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
