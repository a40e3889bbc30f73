"""Approximate nearest neighbour search by cosine similarity, over a sharded index with one HNSW graph per shard.

Each vector is assigned to the cell of its nearest centroid, and a cell too large for one shard is hash-partitioned
into several. The index is an ordinary table with one row per shard, so it can be written and read as Parquet. A
search routes each query only to the shards of its nearest cells and merges the results. The number of cells to probe
is tuned against brute-force search: a few if the vectors are clustered, most of them if they are not.

Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are dropped.
Vectors of different dimensions are never neighbours. Rows are deduplicated, and an id with several
vectors is scored by the nearest one. Other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kinoptic.llm.cells import Centroids
from kinoptic.llm.frames import column
from kinoptic.llm.hnsw import HnswGraph
from kinoptic.llm.text import RaggedArray, lengths_to_offsets
from kinoptic.operators.joins import lookup_join
from kinoptic.session import checkpoint, get_shuffle_partitions
from kinoptic.tasks import from_ndarray, split_batches, ship_package

INDEX_SCHEMA = """
    dimension int, cell int, shard long, degree int, n_ids long, centre array<double>,
    vectors array<double>, neighbours array<int>, id_offsets array<long>, ids array<long>"""
# Ties go to the smaller id, so duplicates of a vector beyond the first COPIES_IN_CELL only matter when k is at
# least that large. They are stored in an overflow cell, SPARE_CELL, which searches with a smaller k skip.
COPIES_IN_CELL, SPARE_CELL = 128, -1
_RESULT_SCHEMA = "query_id long, id long, score double"
_MAX_VALUES_PER_PART = 1 << 22
_QUERIES_PER_BLOCK = 1 << 14
_CHUNK_ROWS = 1024
_MIN_SAMPLES_PER_CELL = 8
_TARGET_FILL_RATIO = 0.7


@dataclass(frozen=True)
class ProbeConfig:
    """The number of cells to probe per query: ``n_cells`` if set, otherwise tuned automatically.

    Tuning finds the exact neighbours of ``n_trials`` hash-sampled queries by brute force, and picks the
    smallest number of cells that reaches the target ``recall``.
    """

    n_cells: int | None = None
    recall: float = 0.99
    n_trials: int = 256


@dataclass(frozen=True)
class _Shard:
    """A deserialised index row: its ``graph`` and, for each point, the ids that can rank in the top ``k``."""

    graph: HnswGraph
    members: RaggedArray
    k: int

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch, k: int) -> _Shard:
        vectors, neighbours, id_offsets, ids = (
            row[name][0].values.to_numpy()
            for name in ("vectors", "neighbours", "id_offsets", "ids")
        )
        points = _l2_normalize(vectors.reshape(len(id_offsets) - 1, -1))
        members = RaggedArray(ids, id_offsets)
        members = members.where(np.arange(len(ids)) - id_offsets[members.owners] <= k)
        return cls(
            HnswGraph.over(points, row["degree"][0].as_py(), neighbours), members, k
        )

    def best(
        self, query: np.ndarray, candidates: np.ndarray, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and their scores among the candidate points, excluding ``exclude_id``."""
        ids = (
            RaggedArray(candidates, np.array([0, len(candidates)]))
            .expand(self.members)
            .values
        )
        scores = np.repeat(
            (self.graph.points[candidates] * query).sum(axis=1),
            self.members.lengths[candidates],
        )
        order = np.lexsort([ids, -scores])
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        top_k = order[ids[order] != exclude_id][: self.k]
        return ids[top_k], scores[top_k]


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 80,
    sample_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Index every valid row, in shards of up to about ``shard_rows`` rows, or fewer for high-dimensional vectors.

    A point has up to ``degree`` edges in the upper layers and twice as many in the base layer, selected from
    ``beam`` candidates. Identical vectors within a shard are stored as one point with all their ids.

    Only the centroids are fitted on a sample, of about ``sample_values`` vector components. There is at most one
    centroid per eight sampled vectors, so increase ``sample_values`` once most cells need several shards.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    ship_package(vectors.sparkSession)
    valid_df = _select_valid_vectors(vectors, id_col, vector_col)
    centroids_bc = valid_df.sparkSession.sparkContext.broadcast(
        _fit_centroids(valid_df, shard_rows, sample_values, seed)
    )

    def get_centroids(dimension: int) -> Centroids:
        return centroids_bc.value.get(dimension) or Centroids.whole(dimension)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches):
            yield batch.append_column(
                "cell",
                pa.array(
                    get_centroids(dimension).nearest(_l2_normalize(_values(batch)), 1)[
                        :, 0
                    ]
                ),
            )

    def build_shard(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        cell = group["cell"][0].as_py()
        unique_vectors, point_indices = np.unique(
            _values(group), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(seed).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[np.argsort(permutation)]
        point_indices = permutation[point_indices]
        arrays = {
            "centre": get_centroids(unique_vectors.shape[1]).centres[cell]
            * (cell != SPARE_CELL),
            "vectors": unique_vectors.ravel(),
            "neighbours": HnswGraph.build(
                _l2_normalize(unique_vectors), degree, beam
            ).flat_neighbours(),
            "id_offsets": lengths_to_offsets(np.bincount(point_indices)),
            "ids": ids[np.lexsort([ids, point_indices])],
        }
        metadata = {name: group[name][:1] for name in ("dimension", "cell", "shard")}
        metadata |= {"degree": np.int32([degree]), "n_ids": [len(np.unique(ids))]}
        return pa.table(
            metadata
            | {name: from_ndarray(array[None]) for name, array in arrays.items()}
        )

    flagged_df = _mark_excess_duplicates(valid_df)
    assigned_df = flagged_df.mapInArrow(
        assign_cells, f"{flagged_df.schema.toDDL()}, cell int"
    )
    assigned_df = checkpoint(
        assigned_df.withColumn("cell", F.expr(f"if(spare, {SPARE_CELL}, cell)")).drop(
            "spare"
        )
    )
    shards = _repartition_and_group(
        _salt_by_cell(assigned_df, "shard", shard_rows)[0], "dimension", "cell", "shard"
    )
    return checkpoint(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 160,
    exclude_own_id: bool = True,
    probing: ProbeConfig = ProbeConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, the neighbour's id and ``score`` for each query's approximate top ``k``.

    ``score`` is the cosine similarity of the original vectors in double precision, and ties go to the smaller id.
    A wider ``beam`` improves recall. The queries routed to a cell are split into blocks of bounded size, and
    the cell's shards are replicated for each block, so a hot cell is searched by many tasks.
    """
    beam = max(beam, 2 * k + 2)

    def search_shard(row: pa.Table, block: pa.Table) -> pa.Table:
        shard = _Shard.read(row, k)
        vectors = _l2_normalize(_values(block))
        results = []
        for query_id, query, candidates in zip(
            block["id"].to_numpy(), vectors, shard.graph.search(vectors, beam)
        ):
            ids, scores = shard.best(
                query, candidates[candidates >= 0], query_id if exclude_own_id else None
            )
            results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )

    routed_df = route_queries(
        index, queries, k, id_col=id_col, vector_col=vector_col, probing=probing
    )
    blocks_df, block_counts_df = _salt_by_cell(routed_df, "block", _QUERIES_PER_BLOCK)
    cell_blocks_df = block_counts_df.selectExpr(
        "dimension", "cell", "sequence(0L, n_parts - 1) as block"
    )
    cell_shards_df = index.groupBy("dimension", "cell").agg(
        F.collect_list("shard").alias("shard")
    )
    keys = "dimension", "cell", "shard", "block"
    shards_by_block = _repartition_and_group(
        _replicate_across_parts(index, cell_blocks_df, "block", spread_by="shard"),
        *keys,
    )
    blocks_by_shard = _repartition_and_group(
        _replicate_across_parts(blocks_df, cell_shards_df, "shard", spread_by="id"),
        *keys,
    )
    candidates_df = shards_by_block.cogroup(blocks_by_shard).applyInArrow(
        search_shard, _RESULT_SCHEMA
    )

    merged_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    return _top_k(merged_df, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def route_queries(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probing: ProbeConfig = ProbeConfig(),
) -> DataFrame:
    """Return ``id``, ``vector``, ``dimension`` and ``cell`` for every cell that :func:`search` probes for a query.

    Regardless of ``probing``, the probed cells contain more than ``k`` ids, provided the index has that many.
    """
    ship_package(index.sparkSession)
    valid_df = _select_valid_vectors(queries, id_col, vector_col)
    centroids_by_dim, min_probes = _load_centroids(index, k)
    tuned_probes = (
        {}
        if probing.n_cells
        else _tune_probe_counts(index, centroids_by_dim, valid_df, k, probing)
    )
    routes = {
        dimension: (
            centroids,
            max(
                min_probes[dimension],
                probing.n_cells or tuned_probes.get(dimension, len(centroids.numbers)),
            ),
        )
        for dimension, centroids in centroids_by_dim.items()
    }
    routes_bc = index.sparkSession.sparkContext.broadcast(routes)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches):
            if dimension in routes_bc.value:
                centroids, n_cells = routes_bc.value[dimension]
                yield batch.append_column(
                    "cell",
                    from_ndarray(
                        centroids.nearest(_l2_normalize(_values(batch)), n_cells)
                    ),
                )

    routed_df = checkpoint(
        valid_df.mapInArrow(
            route_batches, f"{valid_df.schema.toDDL()}, cell array<int>"
        )
    )
    probed_cells = (
        F.array_append("cell", SPARE_CELL) if k >= COPIES_IN_CELL else F.col("cell")
    )
    return routed_df.withColumn("cell", F.explode(probed_cells))


def _fit_centroids(
    df: DataFrame, shard_rows: int, sample_values: int, seed: int
) -> dict[int, Centroids]:
    """Fit centroids per dimension on a hash-based sample, using enough cells that most fit in one shard."""
    fraction = min(1.0, sample_values / (df.agg(F.sum("dimension")).first()[0] or 1))
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "vector"), 11) / 2.0**53
    )
    sample = (
        df.withColumn("draw", uniform_hash)
        .where(F.col("draw") < fraction)
        .toArrow()
        .sort_by("draw")
    )
    centroids_by_dim = {}
    for dimension in sample["dimension"].unique().to_pylist():
        points = _l2_normalize(
            _values(sample.filter(sample["dimension"].to_numpy() == dimension))
        )
        rows_per_cell = _TARGET_FILL_RATIO * min(
            shard_rows, math.ceil(_MAX_VALUES_PER_PART / dimension)
        )
        n_cells = math.ceil(
            len(points) / max(fraction * rows_per_cell, _MIN_SAMPLES_PER_CELL)
        )
        centroids_by_dim[dimension] = Centroids.fit(points, n_cells, seed)
    return centroids_by_dim


def _load_centroids(
    index: DataFrame, k: int
) -> tuple[dict[int, Centroids], dict[int, int]]:
    """Return, per dimension, the index's centroids and the probe count that guarantees more than ``k`` ids."""
    by_cell = index.where(F.col("cell") != SPARE_CELL).groupBy("dimension", "cell")
    cell_stats = sorted(by_cell.agg(F.first("centre"), F.sum("n_ids")).collect())
    centroids_by_dim, min_probes = {}, {}
    for dimension, group in groupby(cell_stats, lambda row: row.dimension):
        _, cell_ids, centres, sizes = zip(*group)
        centroids_by_dim[dimension] = Centroids(np.int32(cell_ids), np.array(centres))
        min_probes[dimension] = int((np.cumsum(sorted(sizes)) <= k).sum()) + 1
    return centroids_by_dim, min_probes


def _tune_probe_counts(
    index: DataFrame,
    centroids_by_dim: dict[int, Centroids],
    queries: DataFrame,
    k: int,
    probing: ProbeConfig,
) -> dict[int, int]:
    """Return the probe count per dimension that reaches ``probing.recall``, using one scan of the index."""
    multi_cell_dims = [
        dimension
        for dimension, centroids in centroids_by_dim.items()
        if len(centroids.numbers) > 1
    ]
    shuffled_df = queries.where(F.col("dimension").isin(multi_cell_dims)).orderBy(
        F.xxhash64("id", "vector")
    )
    trials = [
        (row.id, _l2_normalize(np.array([row.vector]))[0])
        for row in shuffled_df.take(probing.n_trials)
    ]
    if not trials:
        return {}

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in split_batches(batches, 1):
            shard, results = _Shard.read(row, k), []
            for trial, (query_id, query) in enumerate(trials):
                if len(query) == shard.graph.points.shape[1]:
                    distances = -(shard.graph.points @ query)
                    candidates = np.argpartition(distances, min(k, len(distances) - 1))[
                        : k + 1
                    ]
                    ids, scores = shard.best(query, candidates, query_id)
                    results.append(
                        (
                            np.full(len(ids), trial),
                            ids,
                            scores,
                            row["cell"].to_numpy().repeat(len(ids)),
                        )
                    )
            if results:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*results))),
                    ["query_id", "id", "score", "cell"],
                )

    candidates_df = index.where(F.col("cell") != SPARE_CELL).mapInArrow(
        search_brute_force, f"{_RESULT_SCHEMA}, cell int"
    )
    ranks_by_dim: dict[int, list[int]] = {}
    for trial, neighbour_cells in (
        _top_k(candidates_df, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    ):
        query = trials[trial][1]
        ranks_by_dim.setdefault(len(query), []).extend(
            centroids_by_dim[len(query)].ranks(query, neighbour_cells)
        )
    return {
        dimension: int(np.quantile(ranks, probing.recall, method="higher"))
        for dimension, ranks in ranks_by_dim.items()
    }


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the distinct valid rows as (``id``, ``vector``, ``dimension``). Float vectors are not cast to double."""
    df = df.select(column(id_col).cast("long"), column(vector_col)).toDF("id", "vector")
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_df = df.where(
        f"id is not null and {is_finite} and exists(vector, x -> x != 0)"
    )
    return checkpoint(valid_df.distinct().withColumn("dimension", F.size("vector")))


def _mark_excess_duplicates(df: DataFrame) -> DataFrame:
    """Flag excess duplicates as ``spare``. Each task shuffles only a vector's lowest ids, which avoids skew."""
    keyed_df = df.withColumn("key", F.xxhash64("vector"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    cutoffs_df = (
        keyed_df.select("key", "id")
        .withColumn("place", row_number)
        .where(F.col("place") == COPIES_IN_CELL)
    )
    cutoffs_df = checkpoint(cutoffs_df.selectExpr("key", "id as last_id"))
    joined_df = lookup_join(keyed_df, cutoffs_df, ["key"], spread_by=["id"], how="left")
    return joined_df.selectExpr(*df.columns, "coalesce(id > last_id, false) as spare")


def _salt_by_cell(
    df: DataFrame, salt_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col``, which hash-partitions each cell into parts of bounded size; also return the part counts."""
    rows_per_part = F.least(
        F.lit(max_rows), F.ceil(_MAX_VALUES_PER_PART / F.col("dimension"))
    )
    counts_df = checkpoint(
        df.groupBy("dimension", "cell").agg(
            F.ceil(F.count("*") / rows_per_part).alias("n_parts")
        )
    )
    joined_df = lookup_join(df, counts_df, ["dimension", "cell"], spread_by=["id"])
    return (
        joined_df.withColumn(
            salt_col, F.pmod(F.xxhash64("id", "vector"), "n_parts")
        ).drop("n_parts"),
        counts_df,
    )


def _replicate_across_parts(
    df: DataFrame, parts_df: DataFrame, salt_col: str, spread_by: str
) -> DataFrame:
    """Replicate each row once per element of its cell's ``salt_col`` array in ``parts_df``."""
    joined_df = lookup_join(
        df, checkpoint(parts_df), ["dimension", "cell"], spread_by=[spread_by]
    )
    # Re-alias the columns so that Spark can distinguish them from those on the other side of the cogroup.
    return joined_df.withColumn(salt_col, F.explode(salt_col)).toDF(*joined_df.columns)


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in split_batches(batches, _CHUNK_ROWS):
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            yield dimension, batch.filter(dimensions == dimension)


def _values(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = pa.table(batch)["vector"].combine_chunks().flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(batch), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length, rescaling by a power of two first so that the squares do not overflow or underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
