"""Jaccard similarity self-join on word shingles, and clustering of the linked documents into classes.

Exact duplicates are reduced to one representative. Chosen Path LSH groups the representatives into
candidates, which are verified on their full shingle sets. Pairs are never materialized as rows: a task
compares two bounded blocks and emits each document's link count and connected component. When near
duplicates exceed one block, the links of those that provably form a clique are counted without comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from dwellmark.functions.sql import assign, named_columns, quote
from dwellmark.llm.batches import (
    add_columns,
    columns_except,
    pack_rows,
    spread,
    text_or_empty,
)
from dwellmark.llm.chosen_paths import (
    ChosenPathConfig,
    find_candidate_groups,
    minhash_signatures,
    find_unmatchable_sets,
)
from dwellmark.llm.cliques import find_central_members
from dwellmark.llm.words import hash_shingles, count_pairs
from dwellmark.operators.components import connected_components, local_component_roots
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import top_n_per_group
from dwellmark.storage.workspace import staged

# Approximate block size limits in shingles and documents; whichever is reached first applies.
SHINGLES_PER_BLOCK = 2**18
BLOCK_DOCUMENTS = 512
_MATRIX_CELLS = 2**22


def find_similarity_classes(
    docs: DataFrame,
    search: ChosenPathConfig | None = None,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``class_id``, ``n_links`` and the row count ``n_rows`` for each integer ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets (``width`` consecutive
    lower-case words) is at or above the search threshold, 0.8 by default. Shingles are compared by
    64-bit hashes. A class is a connected component, identified by its lowest id. ``n_links``
    counts the other directly linked documents, including exact duplicates.

    A text with fewer than ``width`` words is one shingle. Texts that are null or have no words get
    no links. Rows that share an id count as one document, using the text with the lowest hash. Rows
    with a null id are excluded. Other columns are ignored, and empty input returns no rows.
    """
    search = search or ChosenPathConfig()
    texts = _keyed_texts(docs, doc_id, text).drop("row").filter("id IS NOT NULL")
    kernel = partial(_signature_kernel, width, search.seed)
    signature_schema = "size bigint, digest binary, slots binary"
    sketches = staged(
        add_columns(texts, col("text"), kernel, signature_schema).drop("text")
    )
    deduplicated = sketches.groupBy("id").agg(
        *named_columns(n_rows="count(*)", chosen="min(struct(variant, digest, size))")
    )
    documents = staged(deduplicated.select("id", "n_rows", "chosen.*"))
    by_digest = documents.filter("size > 0").groupBy("digest", "size")
    sets = staged(
        by_digest.agg(
            *named_columns(
                id="min(id)", variant="min_by(variant, id)", copies="count(*)"
            )
        )
    )

    unmatchable = find_unmatchable_sets(
        assign(sketches, key="xxhash64(digest)"), search
    )
    matchable = (
        assign(sets, key="xxhash64(digest)")
        .join(unmatchable, "key", "left_anti")
        .select("id", "variant")
    )
    signatures = sketches.join(
        materialize_lookup(matchable), ["id", "variant"], "left_semi"
    ).dropDuplicates(["id", "variant"])
    groups = staged(
        find_candidate_groups(staged(signatures.select("id", "slots")), search)
    )
    links = staged(_verify_candidates(groups, sets, texts, width, search.threshold))
    roots = connected_components(
        links.filter("id != root").selectExpr("id AS node", "root")
    )
    link_counts = links.groupBy(*named_columns(node="id")).agg(
        *named_columns(links="sum(links)")
    )

    nodes = sets.selectExpr("digest", "id AS node", "copies")
    clustered = nodes.join(roots, "node", "left").join(link_counts, "node", "left")
    return documents.join(clustered, "digest", "left").select(
        *named_columns(
            doc_id="id",
            class_id="coalesce(root, node, id)",
            n_links="nvl(copies - 1, 0) + nvl(links, 0)",
        ),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathConfig | None = None,
    width: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each similarity class, unchanged.

    If several rows share that id, one is kept. Rows with a null id or no words are never clustered with others and are kept.
    """
    classes = find_similarity_classes(docs, search, width, doc_id, text)
    duplicates = classes.filter("doc_id != class_id OR n_rows > 1")
    keep_flags = materialize_lookup(
        duplicates.selectExpr("doc_id AS id", "doc_id = class_id AS stays")
    )
    keyed = _keyed_texts(docs, doc_id, text).drop("text")
    duplicate_id_rows = keyed.join(keep_flags.filter("stays"), "id", "left_semi")
    deduplicated = top_n_per_group(
        duplicate_id_rows, ["id"], ["variant", xxhash64(to_json("row"))], 1
    )
    return (
        keyed.join(keep_flags, "id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def intersection_sizes(
    set_indices: np.ndarray, tokens: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, where ``tokens[i]`` belongs to set ``set_indices[i]``."""
    set_indices, codes, _ = count_pairs(
        set_indices, np.unique(tokens, return_inverse=True)[1]
    )
    is_shared = np.bincount(codes) > 1
    rows = set_indices[is_shared[codes]]
    columns = np.cumsum(is_shared)[codes[is_shared[codes]]] - 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = _MATRIX_CELLS // n_sets
    n_shared = is_shared.sum()
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, np.bincount(set_indices, minlength=n_sets))
    return intersections


def _keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return each ``row`` as a struct with its ``id``, ``text`` and ``variant``, a hash that distinguishes an id's texts."""
    row = struct(*columns_except(docs, [])).alias("row")
    keyed = docs.select(
        row,
        col(quote(doc_id)).cast("bigint").alias("id"),
        text_or_empty(text).alias("text"),
    )
    return assign(keyed, variant="xxhash64(text)")


def _signature_kernel(
    width: int, seed: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    shingles, offsets = hash_shingles(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    return (
        np.diff(offsets),
        pa.array(digests),
        pack_rows(minhash_signatures(shingles, offsets, seed)),
    )


def _verify_candidates(
    groups: DataFrame, sets: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Verify all pairs that share a candidate group, returning ``id``, ``links`` and a connected ``root``.

    Sets are co-located by ``home``, the lowest id in any of their groups. Each set belongs to one block
    and each clique has dedicated blocks, so a pair is counted once even if several groups contain it.
    """
    anchors = staged(groups.groupBy("group").agg(*named_columns(anchor="min(id)")))
    anchored_sets = staged(
        groups.join(anchors, "group")
        .groupBy("id")
        .agg(*named_columns(home="min(anchor)"))
        .join(sets, "id")
    )
    candidate_keys = materialize_lookup(
        _salt_hot_keys(anchored_sets, "home").select(
            "id", "variant", "home", "part", "crowded"
        )
    )
    candidates = staged(
        texts.join(candidate_keys, ["id", "variant"]).dropDuplicates(["id"])
    )
    central = assign(
        find_central_members(candidates.filter("crowded"), width, threshold),
        central="true",
    )
    tagged = assign(
        anchored_sets.join(central, "id", "left"),
        clique="if(central, home, NULL)",
        side="xxhash64(home, central)",
    )
    salted = _salt_hot_keys(
        staged(tagged.select("id", "size", "copies", "clique", "side")), "side"
    )
    assignments = salted.selectExpr(
        "id", "copies", "clique", "xxhash64(side, part) AS block"
    )

    replicated = candidates.select("id", "text").join(
        materialize_lookup(
            assignments.join(_candidate_block_pairs(groups, assignments), "block")
        ),
        "id",
    )
    tiles = replicated.selectExpr(
        "id",
        "text",
        "copies",
        "block",
        "least(block, other) low",
        "greatest(block, other) high",
    )
    return _compared_links(tiles, width, threshold).unionByName(
        _clique_links(assignments)
    )


def _salt_hot_keys(sets: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``part``. Keys whose sets exceed one block are flagged ``crowded`` and split into several parts."""
    load_expr = f"sum(greatest(size, {SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS}))"
    hot_keys = (
        sets.groupBy(key)
        .agg(*named_columns(parts=f"ceil({load_expr} / {SHINGLES_PER_BLOCK})"))
        .filter("parts > 1")
    )
    with_part_counts = sets.join(materialize_lookup(hot_keys), key, "left")
    return assign(
        with_part_counts,
        part="pmod(xxhash64(id), nvl(parts, 1))",
        crowded="parts IS NOT NULL",
    )


def _candidate_block_pairs(groups: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair each ``block`` with every ``other`` that shares a group, including itself, unless both are in the same clique.

    Blocks are joined to cliques first (null represents non-clique blocks), so intra-clique pairs are never generated.
    """
    group_blocks = staged(
        groups.join(assignments, "id").select("group", "clique", "block").distinct()
    )
    other_blocks = group_blocks.selectExpr(
        "group", "struct(clique) AS host", "block AS other"
    )
    block_clique_pairs = group_blocks.join(
        other_blocks.drop("other").distinct(), "group"
    ).filter("(clique = host.clique) IS NOT TRUE")
    return (
        block_clique_pairs.join(other_blocks, ["group", "host"])
        .select("block", "other")
        .distinct()
    )


def _clique_links(assignments: DataFrame) -> DataFrame:
    """Return the link count and root of each clique member, which is linked to all the other members."""
    members = assignments.filter("clique IS NOT NULL")
    cliques = materialize_lookup(
        members.groupBy("clique").agg(
            *named_columns(total="sum(copies)", root="min(id)")
        )
    )
    return members.join(cliques, "clique").selectExpr(
        "id", "total - copies AS links", "root"
    )


def _compared_links(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    """Find links between each tile's ``low`` and ``high`` blocks by comparing their full shingle sets."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, blocks, copies = (
            tile[name].to_numpy() for name in ("id", "block", "copies")
        )
        shingles, offsets = hash_shingles(tile["text"].combine_chunks(), width)
        intersections = intersection_sizes(
            spread(np.diff(offsets))[0], shingles, len(ids)
        )
        sizes = intersections.diagonal()
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        join_sides = ids if tile["low"][0] == tile["high"][0] else blocks
        adjacency &= join_sides[:, None] != join_sides
        roots = ids[local_component_roots(len(ids), np.array(np.nonzero(adjacency)))]
        return pa.table({"id": ids, "links": adjacency @ copies, "root": roots}).filter(
            adjacency.any(axis=1)
        )

    return tiles.groupBy("low", "high").applyInArrow(
        compare_tile, "id bigint, links bigint, root bigint"
    )
