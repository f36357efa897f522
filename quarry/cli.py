"""Command-line entry point: run one job over text input files.

Examples::

    python -m quarry.cli sequences stats /data/proteins /out/stats
    python -m quarry.cli sequences repeats /data/proteins /out/repeats
    python -m quarry.cli wordcount whitespace /data/text /out/counts
    python -m quarry.cli means /data/reviews /out/means
    python -m quarry.cli global-mean /data/reviews /out/global
    python -m quarry.cli etl /data/dump /out/etl [--plain-ids]
    python -m quarry.cli als-holdout /data/reviews /out/als [--in-sample]
    python -m quarry.cli als-tuned /data/reviews /out/als
    python -m quarry.cli recommendation-report /data/reviews /out/hits
    python -m quarry.cli dump-recommendations /data/dump /out/lists
    python -m quarry.cli new-user-recommendations /data/reviews /out/lists
    python -m quarry.cli closest-sequences /data/unknown /data/proteins /out/closest [--percent 3]
    python -m quarry.cli stream product-report /data/dump /state/report
    python -m quarry.cli fasta-flatten /data/fasta /out/flat
    python -m quarry.cli fasta-composition /data/fasta /out/composition
    python -m quarry.cli fasta-organisms /data/fasta /out/organisms
    python -m quarry.cli bias-baseline /data/reviews /out/baseline
    python -m quarry.cli column-profile /data/reviews /out/profile

The jobs that fit a recommender take ``--blocks``, into which they divide users
and products (10 by default). At most that many tasks work at once, each with a
block's ratings in memory: use about one block for every 10 million ratings.
Models fitted with different numbers differ slightly.

``stream`` takes in the files that have arrived since its last run with the
same state folder and prints the table as it stands: ``review-etl``,
``product-report``, ``word-counts``, ``residue-counts`` or ``product-means``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set with ``spark-submit`` options;
``--master local[8]`` (before the job name) runs without spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.operators.recommend import DEFAULT_BLOCKS
from quarry.plans import fasta_jobs, jobs
from quarry.plans.review_etl import review_etl_job
from quarry.sources.reviews import read_review_files
from quarry.sources.sequences import read_sequence_files
from quarry.sources.text import read_lines
from quarry.streaming import aggregates
from quarry.streaming.product_report import run_product_report
from quarry.streaming.review_etl import run_incremental_etl

# Layout of the review dump: (review_key, column_name, column_type) by position.
REVIEW_LAYOUT = [
    ("product/productId", "product_id", "STRING"),
    ("product/title", "title", "STRING"),
    ("product/price", "price", "STRING"),
    ("review/userId", "user_id", "STRING"),
    ("review/profileName", "profile_name", "STRING"),
    ("review/helpfulness", "helpfulness", "STRING"),
    ("review/score", "rating", "DOUBLE"),
    ("review/time", "time", "STRING"),
    ("review/summary", "summary", "STRING"),
    ("review/text", "text", "STRING"),
]

# Jobs over arriving files: functions of session, input folder and state folder.
STREAMS = {
    "review-etl": lambda *at: run_incremental_etl(*at, REVIEW_LAYOUT),
    "product-report": lambda *at: run_product_report(*at, REVIEW_LAYOUT),
    "word-counts": aggregates.stream_word_counts,
    "residue-counts": aggregates.stream_residue_counts,
    "product-means": lambda *at: aggregates.stream_product_means(*at, fmt="text"),
}

# Jobs over flat review files and over FASTA files that take no settings.
REVIEW_JOBS = {
    "means": jobs.product_means_job,
    "global-mean": jobs.global_mean_job,
    "bias-baseline": jobs.bias_baseline_job,
    "column-profile": jobs.column_profile_job,
}
FASTA_JOBS = {
    "fasta-flatten": fasta_jobs.flatten_job,
    "fasta-composition": fasta_jobs.composition_job,
    "fasta-organisms": fasta_jobs.organism_job,
}

# Jobs that fit a recommender with a given number of blocks.
RECOMMENDER_JOBS = {
    "als-tuned": jobs.tuned_job,
    "recommendation-report": jobs.recommendation_report_job,
    "new-user-recommendations": jobs.new_user_recommendations_job,
    "dump-recommendations": jobs.dump_recommendations_job,
}

# Word-count variants: tokenizer -> the text layout its counts are written in.
WORD_COUNT_LAYOUTS = {"space": "spark", "space_trimmed": "spark", "whitespace": "hadoop", "tsv_punctuation": "pig"}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    p.add_argument("--master", help="Spark master URL when not launched by spark-submit, e.g. local[8]")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("sequences", help="composition (stats) or longest runs (repeats) of flattened sequences")
    s.add_argument("method")
    s.add_argument("input")
    s.add_argument("output")
    w = sub.add_parser("wordcount", help="count words under one tokenizer")
    w.add_argument("tokenizer", choices=sorted(WORD_COUNT_LAYOUTS))
    w.add_argument("input")
    w.add_argument("output")
    for name in (*REVIEW_JOBS, *FASTA_JOBS, *RECOMMENDER_JOBS):
        x = sub.add_parser(name)
        x.add_argument("input")
        x.add_argument("output")
        if name in RECOMMENDER_JOBS:
            x.add_argument("--blocks", type=int, default=DEFAULT_BLOCKS, help="blocks of users and of products in a fit")
    c = sub.add_parser("closest-sequences", help="nearest sequence of each query")
    c.add_argument("queries")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--percent", type=int, default=3, help="edits allowed, as a share of the query's length")
    h = sub.add_parser("als-holdout")
    h.add_argument("input")
    h.add_argument("output")
    h.add_argument("--blocks", type=int, default=DEFAULT_BLOCKS, help="blocks of users and of products in the fit")
    h.add_argument("--in-sample", action="store_true", help="fit on validation and score the same rows")
    t = sub.add_parser("stream", help="start or resume a job over files as they arrive")
    t.add_argument("name", choices=sorted(STREAMS))
    t.add_argument("input")
    t.add_argument("output", help="folder with the job's state and results")
    e = sub.add_parser("etl")
    e.add_argument("input")
    e.add_argument("output")
    e.add_argument("--plain-ids", action="store_true", help="keep product and user strings")
    return p


def run(argv: list[str], spark: SparkSession | None = None):
    args = parser().parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"quarry-{args.job}")
        if args.master:
            builder = builder.master(args.master)
        spark = builder.getOrCreate()
    if args.job == "sequences":
        return jobs.run_sequence_method(spark, args.method, read_sequence_files(spark, args.input), args.output)
    if args.job == "wordcount":
        tsv = args.tokenizer == "tsv_punctuation"
        tokenizer = "punctuation" if tsv else args.tokenizer
        return jobs.word_count_job(read_lines(spark, args.input, strip_cr=False), args.output, tokenizer,
                                   WORD_COUNT_LAYOUTS[args.tokenizer], tsv_first_field=tsv)
    if args.job in REVIEW_JOBS:
        return REVIEW_JOBS[args.job](read_review_files(spark, args.input), args.output)
    if args.job == "als-holdout":
        return jobs.holdout_job(read_review_files(spark, args.input), args.output, in_sample=args.in_sample, blocks=args.blocks)
    if args.job == "dump-recommendations":
        lines = read_lines(spark, args.input, strip_cr=False)
        return jobs.dump_recommendations_job(lines, REVIEW_LAYOUT, args.output, blocks=args.blocks)
    if args.job in RECOMMENDER_JOBS:
        return RECOMMENDER_JOBS[args.job](read_review_files(spark, args.input), args.output, blocks=args.blocks)
    if args.job == "closest-sequences":
        queries, known = (read_sequence_files(spark, path) for path in (args.queries, args.input))
        return jobs.closest_sequences_job(queries, known, args.output, args.percent)
    if args.job == "stream":
        return STREAMS[args.name](spark, args.input, args.output)
    if args.job == "etl":
        # The dump parser drops a line's trailing CR itself.
        lines = read_lines(spark, args.input, strip_cr=False)
        return review_etl_job(lines, REVIEW_LAYOUT, args.output, encode=not args.plain_ids)
    if args.job in FASTA_JOBS:
        return FASTA_JOBS[args.job](read_lines(spark, args.input), args.output)
    raise SystemExit(f"unknown job {args.job}")


def main() -> None:
    result = run(sys.argv[1:])
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
