"""Approximate nearest neighbour search using windows on multiple space-filling curves.

All vectors are ranked along each Hilbert curve using range partitioning. Each query is ranked among them
and compared with the rows in a window around its position. Candidates from all curves are merged and
ranked by exact distance. Nearby vectors can be far apart on one curve, but rarely on all of them.

The required window size depends on the data, so it is calibrated: exact neighbours of a bounded
sample are computed by brute force, and the window is sized to reach the target recall on that sample.
Clustered vectors get narrow windows, while unstructured vectors require scanning much of the table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from dwellmark.functions.sql import assign, is_in, literal, named_columns, quote
from dwellmark.llm.batches import add_columns, iter_chunks
from dwellmark.llm.hilbert import Curve
from dwellmark.llm.sampling import bounded_sample
from dwellmark.operators.ordering import with_running_totals, top_n_per_group
from dwellmark.operators.reshape import union_by_name
from dwellmark.storage.workspace import staged

# Maximum number of rows and queries that a task compares at a time.
RANGE_ROWS = 4096
BLOCK_QUERIES = 256

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double, window bigint"


@dataclass(frozen=True)
class HilbertSearchConfig:
    """Configuration for the Hilbert curve search.

    Curves are fitted on at most ``sample_rows`` vectors, ``probes`` of which are used to calibrate the
    window for the target ``recall``. Setting ``window`` (rows on each side) skips calibration.
    """

    curves: int = 6
    axes: int = 10
    recall: float = 0.98
    window: int | None = None
    sample_rows: int = 2048
    probes: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: HilbertSearchConfig | None = None,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, or all rows if there are fewer.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id``, the double-precision Euclidean distance
    ``score``, and the ``window`` used. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or non-finite
    component, or differ from the table's most common dimension. Duplicate ids keep the smallest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    search = search or HilbertSearchConfig()
    rows, queries = _filter_valid_vectors(
        vectors, vec_id, vector
    ), _filter_valid_vectors(queries, vec_id, vector)
    dimension = rows.selectExpr("mode() WITHIN GROUP (ORDER BY size(vector))").first()[
        0
    ]
    if dimension is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    rows, queries = (
        _dedup_by_id(table.filter(f"size(vector) = {dimension}"))
        for table in (rows, queries)
    )
    sample = (
        bounded_sample(rows, "id", search.sample_rows)
        .toArrow()
        .to_struct_array()
        .combine_chunks()
    )
    rng = np.random.default_rng(search.seed)
    curves = [
        Curve.fit(_to_matrix(sample.field("vector")), search.axes, rng)
        for _ in range(search.curves)
    ]
    probes = sample[: search.probes]
    probes_df = rows.filter(is_in("id", probes.field("id").to_pylist()))
    ranked = _rank_along_curves(
        {"row": rows, "query": queries, "probe": probes_df}, curves
    )
    window = search.window or _calibrate_window(rows, ranked, probes, k, search.recall)
    window = max(window, k + 1)
    candidates = _search_windows(rows, queries, ranked, k, window)
    return assign(_top_k_per_query(candidates, k), window=f"{window}L")


def exact_neighbours(rows: DataFrame, queries: pa.StructArray, k: int) -> DataFrame:
    """Run brute-force k-NN for a bounded array of queries in one scan. Both inputs need ``id`` and ``vector``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.to_struct_array()):
                yield _batch_nearest_neighbours(queries, chunk, k, True)

    return _top_k_per_query(rows.mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k)


def _filter_valid_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    rows = table.select(
        *named_columns(id=f"bigint({quote(vec_id)})", vector=quote(vector))
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _dedup_by_id(rows: DataFrame) -> DataFrame:
    return staged(rows.groupBy("id").agg(*named_columns(vector="min(vector)")))


def _rank_along_curves(tables: dict[str, DataFrame], curves: list[Curve]) -> DataFrame:
    """Compute per-curve running counts of rows (``place``) and queries (``number``) for vectors of every ``role``.

    Ids break ties, so identical vectors are spread across ranges. A query sorts before the rows with the
    same key, next to the smallest of their ids. Only keys and ids are sorted; the vectors are dropped first.
    """

    def compute_keys(vectors: pa.Array) -> list[pa.Array]:
        matrix = _to_matrix(vectors)
        curve_keys = np.column_stack([curve.keys(matrix) for curve in curves])
        return [pa.FixedSizeListArray.from_arrays(curve_keys.ravel(), len(curves))]

    all_vectors = union_by_name(
        assign(table, role=literal(role)) for role, table in tables.items()
    )
    keyed = staged(
        add_columns(
            all_vectors, col("vector"), compute_keys, "keys array<bigint>"
        ).drop("vector")
    )
    entries = keyed.selectExpr("id", "role", "posexplode(keys) AS (curve, key)")
    counters = {"place": "int(role = 'row')", "number": "int(role = 'query')"}
    return with_running_totals(entries, ["curve"], ["key", "role", "id"], counters)


def _calibrate_window(
    rows: DataFrame, ranked: DataFrame, probes: pa.StructArray, k: int, recall: float
) -> int:
    """Return the smallest window that reaches the target ``recall`` on the probe queries."""
    ground_truth = rows.sparkSession.createDataFrame(
        exact_neighbours(rows, probes, k).toArrow()
    )
    probe_positions = ranked.filter("role = 'probe'").selectExpr(
        "id AS query_id", "curve", "place AS origin"
    )
    # Small enough to broadcast: at most probes * k * curves rows.
    probe_pairs = broadcast(
        probe_positions.join(ground_truth, "query_id").withColumnRenamed("vec_id", "id")
    )
    pair_positions = ranked.filter("role = 'row'").join(probe_pairs, ["id", "curve"])
    min_gaps = pair_positions.groupBy("query_id", "id").agg(
        *named_columns(gap="min(greatest(place - origin, origin - place + 1))")
    )
    return min_gaps.selectExpr(f"coalesce(ceil(percentile(gap, {recall})), 0)").first()[
        0
    ]


def _search_windows(
    rows: DataFrame, queries: DataFrame, ranked: DataFrame, k: int, window: int
) -> DataFrame:
    """Return each query's nearest candidates from every curve range that overlaps its window."""
    collect_expr = "collect_list(struct(id, vector, place))"
    ranked_rows = ranked.filter("role = 'row'").join(rows, "id")
    ranges = ranked_rows.groupBy(
        "curve", *named_columns(range=f"(place - 1) DIV {RANGE_ROWS}")
    ).agg(*named_columns(rows=collect_expr))
    overlap_expr = f"sequence(greatest(place - {window}, 0) DIV {RANGE_ROWS}, (place + {window} - 1) DIV {RANGE_ROWS})"
    query_ranges = assign(
        ranked.filter("role = 'query'").join(queries, "id"),
        range=f"explode({overlap_expr})",
    )
    blocks = query_ranges.groupBy(
        "curve", "range", *named_columns(block=f"number DIV {BLOCK_QUERIES}")
    ).agg(*named_columns(queries=collect_expr))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row_range in zip(batch["queries"], batch["rows"], strict=True):
                offsets = (
                    row_range.values.field("place").to_numpy()
                    - block.values.field("place").to_numpy()[:, None]
                )
                yield _batch_nearest_neighbours(
                    block.values,
                    row_range.values,
                    k,
                    (offsets > -window) & (offsets <= window),
                )

    candidates = (
        blocks.join(ranges, ["curve", "range"])
        .select("queries", "rows")
        .mapInArrow(search_partition, _CANDIDATE_SCHEMA)
    )
    return candidates.groupBy("query_id", "vec_id").agg(
        *named_columns(score="min(score)")
    )


def _batch_nearest_neighbours(
    queries: pa.StructArray, rows: pa.StructArray, k: int, pair_mask: np.ndarray | bool
) -> pa.RecordBatch:
    """Find each query's nearest rows within ``pair_mask``: shortlist by matrix product, then rerank by exact distance."""
    query_ids = queries.field("id").to_numpy()
    row_ids = rows.field("id").to_numpy()
    query_matrix = _to_matrix(queries.field("vector"))
    row_matrix = _to_matrix(rows.field("vector"))
    pair_mask = pair_mask & (query_ids[:, None] != row_ids)
    sq_norms = (query_matrix**2).sum(axis=1)[:, None] + (row_matrix**2).sum(axis=1)
    approx_sq_dists = np.where(
        pair_mask, sq_norms - 2 * query_matrix @ row_matrix.T, np.inf
    )
    tolerance = sq_norms * (query_matrix.shape[1] + 4) * 2.0**-50
    kth = min(k, len(row_ids)) - 1
    cutoffs = np.partition(approx_sq_dists + tolerance, kth, axis=1)[:, kth]
    neighbour_ids, scores = [], []
    for query, is_candidate in zip(
        query_matrix,
        pair_mask & (approx_sq_dists - tolerance <= cutoffs[:, None]),
        strict=True,
    ):
        distances = np.sqrt(((row_matrix[is_candidate] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((row_ids[is_candidate], distances))[:k]
        neighbour_ids.append(row_ids[is_candidate][top_k])
        scores.append(distances[top_k])
    result_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.record_batch(
        {
            "query_id": result_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
