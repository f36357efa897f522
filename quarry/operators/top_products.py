"""Each user's best unrated products by factor dot product, exact and without scoring every pair.

A dot product is at most the product of both lengths. So products stand on
shelves by the length of their factors, the longest first. All users are scored
against the first shelf. After that, a user only goes on to the shelves whose
longest factors could still reach the user's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Products on a shelf, and users who are scored against one in the same task.
SHELF_PRODUCTS, SHELF_USERS = 50_000, 20_000
_USERS_AT_ONCE, _PRODUCTS_AT_ONCE = 512, 4_096
#: Part of both lengths' product by which single-precision scores may be off.
_SLACK = 1e-5


def placed(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, the position of each row in ``order``, from 1.

    Rows are spread by range and numbered inside each partition; a table with
    one row per partition carries the numbers on.
    """
    ranged = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name="ranged")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("part").orderBy(*order)
    return ranged.join(offsets, "part").withColumn("place", F.row_number().over(own) + F.col("offset")).drop("part", "offset")


def _matrix(features: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    lists = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(rows, -1)


class _Shelf:
    """Products of one shelf, the longest factors first."""

    def __init__(self, products: pa.Table):
        products = products.sort_by("slot")
        self.ids = products["product_id"].to_numpy()
        self.vectors = _matrix(products["features"], len(self.ids))
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def best(self, users: np.ndarray, floor: np.ndarray, rated: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Up to k products of each user that score at least the user's ``floor``: rows, ids and scores, and the new floors.

        ``rated`` lists the slots that a user leaves out.
        """
        reach, floor = np.linalg.norm(users, axis=1), floor.copy()
        left_out = np.repeat(np.arange(len(users)), rated.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        slots = rated.flatten().to_numpy(zero_copy_only=False)
        row, product, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        for start in range(0, len(self.ids), _PRODUCTS_AT_ONCE):
            # Lengths fall, so a user who is done here is done with the rest of the shelf.
            open_ = np.flatnonzero(reach * self.lengths[start] * (1 + _SLACK) >= floor)
            if not len(open_):
                break
            block = self.vectors[start : start + _PRODUCTS_AT_ONCE]
            scores = users[open_] @ block.T
            at = np.full(len(users), -1)
            at[open_] = np.arange(len(open_))
            here = (slots >= start) & (slots < start + len(block)) & (at[left_out] >= 0)
            scores[at[left_out[here]], slots[here] - start] = -np.inf
            least = floor[open_]
            if len(block) > k and (new := np.isneginf(least)).any():
                least[new] = np.partition(scores[new], -k, axis=1)[:, -k]
            slack = _SLACK * reach[open_] * self.lengths[start]
            i, j = np.divmod(np.flatnonzero(scores >= (least - slack)[:, None]), len(block))
            real = scores[i, j] > -np.inf
            i, j = i[real], j[real]
            if not len(i):
                continue
            exact = np.einsum("ij,ij->i", users[open_[i]], block[j], dtype=np.float64).astype(np.float32)
            row, product, score = (np.concatenate(x) for x in ((row, open_[i]), (product, self.ids[start + j]), (score, exact)))
            order = np.lexsort((product, -score, row))
            row, product, score = row[order], product[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            floor[row[rank == k - 1]] = np.maximum(floor[row[rank == k - 1]], score[rank == k - 1])
            row, product, score = row[rank < k], product[rank < k], score[rank < k]
        return row, product, score, floor


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values))


def best_products(users: DataFrame, products: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, product_id, score)``: the k best-scoring products that each user has not rated.

    ``users`` and ``products`` have ``id`` and ``features``, ``rated`` has
    ``user_id`` and ``product_id``; users without a rated product get no list.
    Equal scores are listed by product id.
    """
    spark = users.sparkSession
    length = F.aggregate("features", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    shelved = placed(products.select(F.col("id").alias("product_id"), "features", length.alias("length")), F.desc("length"), F.asc("product_id"))
    shelved = materialize(shelved.select(
        "product_id", "features", F.sqrt("length").alias("length"),
        F.floor((F.col("place") - 1) / SHELF_PRODUCTS).cast("int").alias("shelf"), ((F.col("place") - 1) % SHELF_PRODUCTS).cast("int").alias("slot"),
    ), name="shelves")
    longest = np.array([r[1] for r in shelved.groupBy("shelf").agg(F.max("length")).orderBy("shelf").collect()])
    if not len(longest):
        return spark.createDataFrame([], "user_id int, rank int, product_id int, score float")
    first = shelved.where("shelf = 0").select("product_id", "features", "slot").toArrow()

    left_out = rated.select("user_id", "product_id").distinct().join(shelved.select("product_id", "shelf", "slot"), "product_id", "left")
    left_out = materialize(left_out.groupBy("user_id", F.coalesce("shelf", F.lit(0)).alias("shelf")).agg(F.collect_list("slot").alias("rated")), name="rated")
    own = left_out.groupBy("user_id").agg(F.max(F.when(F.col("shelf") == 0, F.col("rated"))).alias("rated"))
    asking = users.select(F.col("id").alias("user_id"), "features").join(own, "user_id")
    # A fixed number of partitions: the rows are few bytes but much work.
    asking = asking.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = _Shelf(first)
        for whole in batches:
            for start in range(0, len(whole), _USERS_AT_ONCE):
                batch = whole.slice(start, _USERS_AT_ONCE)
                vectors = _matrix(batch.column("features"), len(batch))
                row, product, score, floor = shelf.best(vectors, np.full(len(batch), -np.inf, np.float32), batch.column("rated"), k)
                reach = np.linalg.norm(vectors, axis=1)[:, None] * longest * (1 + _SLACK)
                last = (reach >= floor[:, None]).sum(axis=1) - 1
                columns = [batch.column("user_id"), batch.column("features"), pa.array(floor), pa.array(last, pa.int32()),
                           _lists(row, product.astype(np.int32), len(batch)), _lists(row, score, len(batch))]
                yield pa.RecordBatch.from_arrays(columns, ["user_id", "features", "floor", "last", "products", "scores"])

    def go_on(asking: pa.Table, products: pa.Table) -> pa.Table:
        shelf, found = _Shelf(products), []
        for start in range(0, len(asking), _USERS_AT_ONCE):
            part = asking.slice(start, _USERS_AT_ONCE).combine_chunks()
            row, product, score, _ = shelf.best(_matrix(part["features"], len(part)), part["floor"].to_numpy(), part["rated"].combine_chunks(), k)
            found.append(pa.table({"user_id": part["user_id"].to_numpy()[row], "product_id": product.astype(np.int32), "score": score}))
        return pa.concat_tables(found) if found else pa.table({"user_id": pa.array([], pa.int32()), "product_id": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})

    schema = "user_id int, features array<float>, floor float, last int, products array<int>, scores array<float>"
    begun = materialize(asking.mapInArrow(begin, schema), name="first-shelf")
    lists = begun.select("user_id", F.explode(F.arrays_zip("products", "scores")).alias("p")).select(
        "user_id", F.col("p.products").alias("product_id"), F.col("p.scores").alias("score"))
    if len(longest) > 1:
        further = begun.where("last > 0").select("user_id", "features", "floor", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("shelf"))
        parts = further.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / SHELF_USERS).cast("int").alias("parts"))
        parts = materialize(parts, name="shelf-parts")
        further = further.join(left_out, ["user_id", "shelf"], "left").join(F.broadcast(parts), "shelf")
        further = further.withColumn("part", F.pmod(F.xxhash64("user_id"), F.col("parts")).cast("int")).drop("parts")
        facing = shelved.join(F.broadcast(parts), "shelf").select(
            "product_id", "features", "slot", "shelf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        more = further.groupBy("shelf", "part").cogroup(facing.groupBy("shelf", "part")).applyInArrow(go_on, "user_id int, product_id int, score float")
        lists = lists.unionByName(more)
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")
