"""Exact top-k inner product search over sharded ball trees that share each query's current kth score.

Vectors are sharded by region, so that each shard lies in a ball of its own. A query first searches the region with the
nearest centre. Its kth score there is a floor: the query goes on only to the regions whose bound reaches that floor,
and their trees start pruning from it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from gaugeloom.llm.ball_tree import NO_SCORE_THRESHOLD, ROUNDING_TOLERANCE, BallTree
from gaugeloom.llm.frames import hash_sample, to_list_array
from gaugeloom.llm.ragged import offsets_from_sizes
from gaugeloom.operators.keyed import distribute, top_n_per_key
from gaugeloom.session import checkpoint, local_table, ship_package

# The centres of at most this many regions are fitted on this many sampled vectors each. All vectors are then placed.
_MAX_REGIONS = 1024
_SAMPLE_PER_REGION = 16
_KMEANS_PASSES = 3
_QUERY_BATCH_SIZE = 4096


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x of `embedding` as the integer floor(scale * x).

    Embeddings that are null or hold a null or non-finite component are left out.
    """
    is_sound = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_sound).select("vec_id", vector.alias("vector"))


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 65_536,
) -> DataFrame:
    """Each query's `k` best candidates, or all if there are fewer: query_id, rank (from 1), vec_id and score.

    Both frames have vec_id and `vector`, an array of integers. A candidate with the query's own id is passed over,
    and ties go to the smaller vec_id. A task holds about `shard_rows` candidates and `block_rows` queries.

    Rows with a null id, vector or component take no part. A shorter or empty vector counts as padded with zeros, and
    a score beyond 64 bits is held at the limit. A repeated candidate is found as often as it occurs. A repeated query
    counts once, and different vectors under one query id share one list. Other columns are ignored, and an empty
    table on either side gives no rows.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    ship_package(candidates.sparkSession)
    regions, placed = _partition_into_regions(
        _filter_valid_vectors(candidates), shard_rows
    )
    queries = (
        _filter_valid_vectors(queries)
        .withColumnRenamed("vec_id", "query_id")
        .distinct()
    )
    queries = checkpoint(
        _assign_regions(queries, regions.centres).select("query_id", "vector", "region")
    )

    def best_of(found: DataFrame) -> DataFrame:
        return top_n_per_key(found, ["query_id"], "score DESC, vec_id", k, "rank")

    def search(visits: DataFrame) -> DataFrame:
        busy = visits.groupBy("region").count().collect()
        sizes = (
            (at, math.ceil(regions.sizes[at] / shard_rows), math.ceil(n / block_rows))
            for at, n in busy
        )
        sizes = local_table(
            placed.sparkSession, sizes, "region int, n_shards int, n_blocks int"
        )
        return _search(placed, visits, sizes, k)

    best = best_of(search(queries.withColumn("floor", lit(NO_SCORE_THRESHOLD))))
    if len(regions.sizes) > 1:
        best = checkpoint(best)
        floors = best.filter(col("rank") == k).selectExpr("query_id", "score AS floor")
        informed = queries.join(floors, "query_id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE_THRESHOLD))
        )
        best = best_of(
            best.drop("rank").unionByName(
                search(_find_regions_to_probe(informed, regions))
            )
        )
    return best.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Regions:
    """Per region: its centre, its number of vectors, their largest distance from the centre, and their largest norm."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray

    def can_reach(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """By query and region, whether a vector there might score as much as the floor."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        room = ROUNDING_TOLERANCE * lengths * (self.norms + self.radii)
        bounds = (
            np.minimum(
                queries @ self.centres.T + lengths * self.radii, lengths * self.norms
            )
            + room
        )
        return (np.maximum(bounds, NO_SCORE_THRESHOLD) >= floors[:, None]) & (
            self.sizes > 0
        )


def _partition_into_regions(
    candidates: DataFrame, shard_rows: int
) -> tuple[_Regions, DataFrame]:
    """Regions of about half a shard each, as far as their number allows, and the stored candidates with theirs."""
    n_rows, width = candidates.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    n_regions = min(2 * n_rows // shard_rows + 1, _MAX_REGIONS)
    centres = np.zeros((1, width))
    if n_regions > 1:
        sample = hash_sample(
            candidates, "vec_id", n_regions * _SAMPLE_PER_REGION
        ).toArrow()
        centres = _kmeans(
            _to_padded_matrix(sample["vector"], width).astype(float), n_regions
        )
    # Dealing by position spreads even identical rows. It is stored, so that a retried task deals the same way.
    lot = xxhash64(monotonically_increasing_id())
    placed = checkpoint(_assign_regions(candidates, centres).withColumn("lot", lot))
    extents = np.zeros((len(centres), 3))
    for region, *extent in (
        placed.groupBy("region")
        .agg(count("*"), F.max("distance"), F.max("norm"))
        .collect()
    ):
        extents[region] = extent
    return _Regions(centres, *extents.T), placed


def _kmeans(x: np.ndarray, n_centres: int) -> np.ndarray:
    """Each start is the vector farthest from those before it, so that no outlying cluster blows up another's ball."""
    starts, distances = [], np.full(len(x), np.inf)
    for _ in range(n_centres):
        starts.append(distances.argmax())
        distances = np.minimum(distances, np.linalg.norm(x - x[starts[-1]], axis=1))
    centres = x[starts]
    for _ in range(_KMEANS_PASSES):
        nearest = _nearest_centroids(x, centres)
        centres = np.array(
            [x[nearest == centre].mean(axis=0) for centre in np.unique(nearest)]
        )
    return centres


def _nearest_centroids(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (x @ centres.T - np.vecdot(centres, centres) / 2)
        .argmax(axis=1)
        .astype(np.int32)
    )


def _assign_regions(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    @arrow_udf("region int, distance double, norm double")
    def place(batch: pa.Array) -> pa.Array:
        x = _to_padded_matrix(batch, centres.shape[1]).astype(float)
        region = _nearest_centroids(x, centres)
        lengths = (np.linalg.norm(each, axis=1) for each in (x - centres[region], x))
        return pa.StructArray.from_arrays(
            [region, *lengths], ["region", "distance", "norm"]
        )

    return vectors.select("*", inline(array(place("vector"))))


def _find_regions_to_probe(queries: DataFrame, regions: _Regions) -> DataFrame:
    """Each query once for every `region`, but the one it has, that might hold a vector as good as its floor."""

    @arrow_udf("array<int>")
    def promising(batch: pa.Array, floors: pa.Array, searched: pa.Array) -> pa.Array:
        wanted = regions.can_reach(
            _to_padded_matrix(batch, regions.centres.shape[1]).astype(float),
            floors.to_numpy(),
        )
        wanted[np.arange(len(batch)), searched.to_numpy()] = False
        return to_list_array(
            offsets_from_sizes(wanted.sum(axis=1)),
            np.nonzero(wanted)[1].astype(np.int32),
        )

    routed = checkpoint(
        queries.withColumn("region", promising("vector", "floor", "region"))
    )
    return routed.withColumn("region", explode("region"))


def _filter_valid_vectors(frame: DataFrame) -> DataFrame:
    is_whole = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return frame.filter(is_whole).selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _search(
    placed: DataFrame, visits: DataFrame, sizes: DataFrame, k: int
) -> DataFrame:
    """Search each region's `n_shards` with its `n_blocks` of visitors: at most `k` rows per query and shard."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(shard) and len(block):
            width = max(
                pc.max(pc.list_value_length(side["vector"])).as_py()
                for side in (shard, block)
            )
            tree = BallTree(
                _to_padded_matrix(shard["vector"], width), shard["vec_id"].to_numpy()
            )
            for part in block.to_batches(_QUERY_BATCH_SIZE):
                own_ids = part["query_id"].to_numpy()
                places, ids, scores = tree.search(
                    _to_padded_matrix(part["vector"], width),
                    own_ids,
                    part["floor"].to_numpy(),
                    k,
                )
                found.append(np.stack([own_ids[places], ids, scores]))
        return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "score"])

    sizes = broadcast(sizes.filter("n_shards > 0"))
    tile = ["region", "shard", "block"]
    shards = placed.join(sizes, "region").selectExpr(
        "region",
        "vec_id",
        "vector",
        "int(pmod(lot, n_shards)) AS shard",
        "explode(sequence(0, n_blocks - 1)) AS block",
    )
    blocks = visits.join(sizes, "region").selectExpr(
        *visits.columns,
        "pmod(hash(query_id, vector), n_blocks) AS block",
        "explode(sequence(0, n_shards - 1)) AS shard",
    )
    shards, blocks = (
        distribute(side, *tile).groupBy(*tile) for side in (shards, blocks)
    )
    return shards.cogroup(blocks).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors filled up with zeros, or cut where the other side has nothing but zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
