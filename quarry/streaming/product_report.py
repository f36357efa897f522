"""A report on every product that follows review dumps as their files arrive.

Builds on the incremental review ETL. Each batch leaves one row of counts and
sums per product it holds. They add up to the report, so a batch costs what
its own reviews and the number of products cost, not what came before. The
report is written anew after every batch, as ``report/batch=<id>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists
from quarry.streaming.review_etl import run_incremental_etl

REPORT = "product_code string, product_id int, review_count bigint, rating_count bigint, mean_rating double"


def _summarise(spark: SparkSession, state: str):
    def after_batch(batch_id: int) -> None:
        reviews = spark.read.parquet(f"{state}/reviews/batch={batch_id}").where(F.col("product_id").isNotNull())
        rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
        counts = reviews.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("review_count"), F.count(rating).alias("rating_count"), F.sum(rating).alias("rating_sum")
        )
        counts.write.mode("overwrite").parquet(f"{state}/products/batch={batch_id}")
        so_far = spark.read.parquet(f"{state}/products").where(F.col("batch") <= batch_id)
        totals = so_far.groupBy("product_id").agg(*(F.sum(c).alias(c) for c in ("review_count", "rating_count", "rating_sum")))
        names = spark.read.parquet(f"{state}/dictionary").where((F.col("batch") <= batch_id) & (F.col("kind") == "product"))
        report = totals.join(names.select(F.col("id").alias("product_id"), F.col("value").alias("product_code")), "product_id")
        mean = F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count"))
        report = report.select("product_code", "product_id", "review_count", "rating_count", mean.alias("mean_rating"))
        report.write.mode("overwrite").parquet(f"{state}/report/batch={batch_id}")

    return after_batch


def run_product_report(spark: SparkSession, root: str, state: str, layout: Sequence[tuple[str, str, str]],
                       files_per_batch: int | None = None) -> DataFrame:
    """Take in the dump files under ``root`` that earlier runs have not seen; return the report as it stands.

    One row per product code with its id, reviews, ratings from 1 to 5 and
    their mean. All state lies under ``state``, so a stopped run goes on where
    it was, and the report equals that of one run over all files.
    """
    run_incremental_etl(spark, root, state, layout, files_per_batch, _summarise(spark, state))
    if not path_exists(spark, f"{state}/report"):
        return spark.createDataFrame([], REPORT)
    reports = spark.read.parquet(f"{state}/report")
    latest = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == latest).drop("batch")
