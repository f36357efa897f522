"""Lists of similar products, by the users they share and by their factors.

Both compare blocks of bounded size with matrix products inside Spark tasks, so
neither a very active user nor a crowded group of products ever becomes one
task's work or a row per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Products or groups of them compared with each other at once; a comparison holds at most two such blocks.
BLOCK_PRODUCTS = 1_000
#: Users who rated more products than this are compared by groups of products instead of by pairs of their products.
MANY_PRODUCTS = 200
_USERS_AT_ONCE, _PAIRS_AT_ONCE = 4_096, 1_000_000


def _block_of(product: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(product), blocks)


def _facing_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Repeat rows with their number of ``blocks`` for every pair ``low``, ``high`` of blocks that they take part in."""
    rows = rows.withColumn("block", _block_of(F.col(key), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")


def _ranked(rows: DataFrame, other: str, k: int, key: str = "product_id") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _shared(groups: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of very active users that each group at ``a`` shares with each group at ``b``."""
    lists = groups["active"].combine_chunks()
    row = np.repeat(np.arange(len(groups)), np.diff(lists.offsets.to_numpy()))
    users, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    common = np.zeros((len(a), len(b)))
    for start in range(0, len(users), _USERS_AT_ONCE):
        own = (column >= start) & (column < start + _USERS_AT_ONCE)
        rated = np.zeros((len(groups), min(_USERS_AT_ONCE, len(users) - start)), dtype=np.float32)
        rated[row[own], column[own] - start] = 1
        common += rated[a] @ rated[b].T
    return common


def _nearest_groups(k: int):
    """For each group of a pair of blocks, the k groups of the other block that are most similar by very active users."""

    def work(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("group")
        ids, n_users, block = (groups[c].to_numpy() for c in ("group", "n_users", "block"))
        low, high = (np.flatnonzero(block == groups[c][0].as_py()) for c in ("low", "high"))
        found = [(ids[:0], ids[:0], np.zeros(0, np.int64), np.zeros(0))]
        for a, b in [(low, high), (high, low)][: 1 + (groups["low"][0] != groups["high"][0])]:
            if not len(a) or not len(b):
                continue
            common = _shared(groups, a, b)
            similarity = common / (n_users[a][:, None] + n_users[b] - common)
            wanted = min(k, len(b))
            least = np.partition(similarity, -wanted, axis=1)[:, -wanted]
            i, j = np.nonzero((similarity >= least[:, None]) & (common > 0))
            # The first of equals.
            order = np.lexsort((j, -similarity[i, j], i))
            order = order[np.arange(len(i)) - np.searchsorted(i, i) < wanted]
            i, j = i[order], j[order]
            found.append((ids[a[i]], ids[b[j]], common[i, j].astype(np.int64), similarity[i, j]))
        return pa.table(dict(zip(("group", "other_group", "common_users", "similarity"), map(np.concatenate, zip(*found)))))

    return work


def _add_active(groups: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add the very active users that two products share to those counted for the pair."""
    groups = groups.sort_by("group")
    every = np.arange(len(groups))
    a, b = (np.searchsorted(groups["group"].to_numpy(), pairs[c].to_numpy()) for c in ("group", "other_group"))
    common = pairs["common_users"].to_numpy()
    if len(pairs):
        common = common + _shared(groups, every, every)[a, b].astype(np.int64)
    n_users = groups["n_users"].to_numpy()
    return pa.table({"product_id": pairs["product_id"], "other_product_id": pairs["other_product_id"], "common_users": common,
                     "similarity": common / (n_users[a] + n_users[b] - common)})


def co_reviewed(ratings: DataFrame, k: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """For each product, the k products that share most of their users with it.

    ``similarity`` is the number of users who rated both products over the
    number who rated either; ties go to the smaller id. Exact for all users:
    those with up to ``many`` products add a row per pair of their products,
    which Spark counts. Products with the same users among the others, and as
    many users in all, are one group: to products that share only such users
    with them they are equally similar. So groups are compared, block by block,
    and only the first k + 1 products of a group can be in the list of another.
    """
    rated = materialize(ratings.select("user_id", "product_id").distinct(), name="rated")
    per_user = materialize(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), name="rated-per-user")
    marked = rated.join(per_user, "user_id")
    products = marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list(F.when(F.col("n") > many, F.col("user_id")))).alias("active")
    )
    products = materialize(products, name="products")
    groups = products.where(F.size("active") > 0).groupBy("active", "n_users").agg(F.min("product_id").alias("group"))
    groups = materialize(groups, name="product-groups")
    sizes = products.join(groups, ["active", "n_users"], "left").select("product_id", "n_users", "group")
    sizes = materialize(sizes, name="product-sizes")

    own = marked.where((F.col("n") > 1) & (F.col("n") <= many)).groupBy("user_id").agg(F.collect_list("product_id").alias("ps"))
    pairs = own.select("ps", F.explode("ps").alias("product_id")).select("product_id", F.explode("ps").alias("other_product_id"))
    pairs = pairs.where("product_id <> other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("common_users"))
    others = sizes.select(*(F.col(c).alias(f"other_{c}") for c in sizes.columns))
    pairs = materialize(pairs.join(sizes, "product_id").join(others, "other_product_id"), name="product-pairs")
    in_groups = F.col("group").isNotNull() & F.col("other_group").isNotNull()

    union = F.col("n_users") + F.col("other_n_users") - F.col("common_users")
    columns = ["product_id", "other_product_id", "common_users", "similarity"]
    direct = pairs.where(~in_groups).withColumn("similarity", F.col("common_users") / union).select(columns)

    blocks = F.lit(max(1, -(-groups.count() // BLOCK_PRODUCTS))).cast("long")
    facing = _facing_blocks(groups.withColumn("blocks", blocks), "group")
    at = [_block_of(F.col(c), blocks) for c in ("group", "other_group")]
    counted = pairs.where(in_groups).select(*columns[:3], "group", "other_group", F.least(*at).alias("low"), F.greatest(*at).alias("high"))
    parts = counted.groupBy("low", "high").agg(F.ceil(F.count(F.lit(1)) / _PAIRS_AT_ONCE).alias("parts"))
    parts = materialize(parts, name="pair-parts")
    counted = counted.join(F.broadcast(parts), ["low", "high"]).withColumn("part", F.pmod(F.xxhash64("product_id", "other_product_id"), "parts")).drop("parts")
    beside = facing.join(F.broadcast(parts), ["low", "high"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    added = beside.groupBy("low", "high", "part").cogroup(counted.groupBy("low", "high", "part")).applyInArrow(
        _add_active, "product_id int, other_product_id int, common_users long, similarity double"
    )
    light = _ranked(direct.unionByName(added), "other_product_id", k).select(columns)

    near = facing.groupBy("low", "high").applyInArrow(_nearest_groups(k + 1), "group int, other_group int, common_users long, similarity double")
    near = _ranked(near, "other_group", k + 1, "group").drop("rank")
    first = Window.partitionBy("group").orderBy("product_id")
    members = sizes.where("group IS NOT NULL").select("group", "product_id")
    few = members.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    near = near.join(few.select(F.col("group").alias("other_group"), F.col("product_id").alias("other_product_id")), "other_group")
    near = materialize(_ranked(near, "other_product_id", k + 1, "group").drop("rank", "other_group"), name="near-groups")
    by_group = members.join(near, "group").where("product_id <> other_product_id").select(columns)

    # A pair in both has all its users only among the counted ones, where it is more similar.
    best = light.unionByName(by_group).groupBy("product_id", "other_product_id").agg(F.max(F.struct("similarity", "common_users")).alias("m"))
    best = best.select("product_id", "other_product_id", "m.common_users", "m.similarity")
    return _ranked(best, "other_product_id", k).select("product_id", "rank", *columns[1:])


#: Trees of the factor index, products per cell aimed at, and vectors that the cuts are fitted on.
TABLES, BUCKET_PRODUCTS, FIT_ROWS = 12, 2_000, 50_000
_ROWS_AT_ONCE = 512


def _unit_vectors(features: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_by_factors(products: DataFrame, k: int = 10, tables: int = TABLES, bucket_products: int = BUCKET_PRODUCTS) -> DataFrame:
    """For each product, the k products with the most similar factors by cosine.

    ``products`` has ``id`` and ``features``. Each of ``tables`` trees halves
    the products again and again by their side of a random plane, and those
    that end in the same cell are compared. The planes are moved to the middle
    of what a cell holds of at most about FIT_ROWS sampled vectors, so cells
    stay about equal however the factors crowd. A cell can only be much larger
    if planes do not part its products, as they point the same way; it is cut
    into pieces that are compared each on its own. So the work grows with the
    number of products. Every product is indexed. Products without any
    non-zero factor are left out.
    """
    spark = products.sparkSession
    products = products.where(F.exists("features", lambda x: x != 0)).select(F.col("id").alias("product_id"), "features")
    total = products.count()
    empty = spark.createDataFrame([], "product_id int, rank int, similar_product_id int, similarity double")
    if total < 2:
        return empty
    sample = products.where(F.pmod(F.xxhash64("product_id"), F.lit(1 << 20)) < F.lit(int(FIT_ROWS / total * (1 << 20)) + 1))
    fitted = sample.select("features").limit(2 * FIT_ROWS).toArrow()
    fitted = _unit_vectors((fitted if len(fitted) else products.select("features").limit(1).toArrow())["features"])
    bits = max(0, int(np.ceil(np.log2(total / bucket_products))))
    tables = tables if bits else 1
    planes = np.random.default_rng(7).normal(size=(tables, bits, fitted.shape[1]))
    # By table, and by cell in the order in which they are cut.
    middle = np.zeros((tables, 1 << bits))
    for table in range(tables):
        cell = np.ones(len(fitted), dtype=np.int64)
        for plane in planes[table]:
            side = fitted @ plane
            order = np.lexsort((side, cell))
            cells, start, size = np.unique(cell[order], return_index=True, return_counts=True)
            middle[table, cells] = side[order][start + (size - 1) // 2]
            cell = 2 * cell + (side > middle[table, cell])

    def place(batches):
        for batch in batches:
            vectors = _unit_vectors(batch.column("features"))
            cell = np.ones((batch.num_rows, tables), dtype=np.int64)
            for table in range(tables):
                for plane in planes[table]:
                    cell[:, table] = 2 * cell[:, table] + (vectors @ plane > middle[table, cell[:, table]])
            bucket = cell * tables + np.arange(tables)
            at = pa.array(np.repeat(np.arange(batch.num_rows), tables))
            columns = [batch.column("product_id").take(at), batch.column("features").take(at), pa.array(bucket.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["product_id", "features", "bucket"])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("product_id")
        ids, vectors = rows["product_id"].to_numpy(), _unit_vectors(rows["features"])
        wanted, found = min(k, len(ids) - 1), []
        for start in range(0, len(ids) if wanted else 0, _ROWS_AT_ONCE):
            cosine = vectors[start : start + _ROWS_AT_ONCE] @ vectors.T
            own = np.arange(len(cosine))
            cosine[own, start + own] = -np.inf
            least = np.partition(cosine, -wanted, axis=1)[:, -wanted]
            i, j = np.divmod(np.flatnonzero(cosine >= least[:, None]), len(ids))
            # The first of equals.
            order = np.lexsort((j, -cosine[i, j], i))
            order = order[np.arange(len(i)) - np.searchsorted(i, i) < wanted]
            i, j = i[order], j[order]
            found.append((ids[start + i], ids[j], np.clip(cosine[i, j], -1, 1)))
        columns = [np.concatenate(c) for c in zip(*found)] or [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("product_id", "similar_product_id", "similarity"), columns)))

    placed = materialize(products.mapInArrow(place, "product_id int, features array<float>, bucket long"), name="buckets")
    pieces = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / (3 * BLOCK_PRODUCTS)).alias("pieces"))
    pieces = placed.join(materialize(pieces, name="bucket-pieces"), "bucket").withColumn("piece", _block_of(F.col("product_id"), F.col("pieces")))
    found = pieces.groupBy("bucket", "piece").applyInArrow(compare, "product_id int, similar_product_id int, similarity double")
    found = found.groupBy("product_id", "similar_product_id").agg(F.max("similarity").alias("similarity"))
    return _ranked(found, "similar_product_id", k).select("product_id", "rank", "similar_product_id", "similarity")
