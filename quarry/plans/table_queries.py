"""Every job as a function of (spark, folder) over the project's Parquet tables.

The folder holds ``review_flat``, ``review_dump``, ``review_keys``,
``corpus_lines``, ``fasta_lines`` and ``protein_lines`` (see the README).
Jobs that write output put it in a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import TOKENIZERS, strip_one_cr
from quarry.operators import etl, evaluation, recommend, reviews, sequences, similar, splits, words
from quarry.plans import jobs
from quarry.session import materialize, scratch_path
from quarry.sources import dump, fasta
from quarry.sources.reviews import render_review_lines, write_review_lines
from quarry.sources.sequences import sequence_records
from quarry.sources.tables import read_table


# --- inputs ------------------------------------------------------------------------


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_flat")


def _flat_in_range(spark: SparkSession, folder: str, cell: str) -> DataFrame:
    """Flat reviews, after lines whose ``cell`` is too large to be counted went to a quarantine."""
    flat = _flat(spark, folder)
    reviews.out_of_range(flat, cell).write.parquet(scratch_path(spark, f"quarantine-{cell}"))
    return flat


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.rating_triples(_flat(spark, folder))


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def _corpus_text(spark: SparkSession, folder: str) -> DataFrame:
    return _corpus(spark, folder).withColumn("line", strip_one_cr("line"))


def _sequences(spark: SparkSession, folder: str) -> DataFrame:
    return sequence_records(read_table(spark, folder, "protein_lines"))[0]


def _three_way(spark: SparkSession, folder: str) -> DataFrame:
    return splits.three_way(splits.number_ratings(_ratings(spark, folder)))


def _holdout(spark: SparkSession, folder: str, validation_from: int = 6) -> DataFrame:
    return splits.holdout(splits.number_ratings(_ratings(spark, folder)), validation_from)


def review_layout(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """(review_key, column_name, column_type) by position; a ten-row table."""
    rows = read_table(spark, folder, "review_keys").orderBy("position").collect()
    return [(r["review_key"], r["column_name"], r["column_type"]) for r in rows]


def _dump_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return dump.dump_lines_with_records(read_table(spark, folder, "review_dump"))


# --- text --------------------------------------------------------------------------


def tsv_first_field(spark, folder):
    return words.tsv_first_fields(_corpus_text(spark, folder))


def tokens_space(spark, folder):
    return words.token_rows(_corpus_text(spark, folder), "space")


def tokens_space_trimmed(spark, folder):
    return words.token_rows(_corpus_text(spark, folder), "space_trimmed")


def tokens_whitespace(spark, folder):
    return words.token_rows(_corpus(spark, folder), "whitespace")


def tokens_punctuation(spark, folder):
    return words.token_rows(_corpus_text(spark, folder), "punctuation")


def word_count(spark, folder):
    return words.word_counts_by_tokenizer(_corpus_text(spark, folder), tokenizers=TOKENIZERS)


def word_count_space_job(spark, folder):
    return jobs.word_count_job(_corpus(spark, folder), scratch_path(spark, "word-count-space"), "space", "spark")


def word_count_trimmed_job(spark, folder):
    return jobs.word_count_job(_corpus(spark, folder), scratch_path(spark, "word-count-trimmed"), "space_trimmed", "spark")


def word_count_whitespace_job(spark, folder):
    return jobs.word_count_job(_corpus(spark, folder), scratch_path(spark, "word-count-whitespace"), "whitespace", "hadoop")


def word_count_tsv_punctuation_job(spark, folder):
    return jobs.word_count_job(
        _corpus(spark, folder), scratch_path(spark, "word-count-tsv"), "punctuation", "pig", tsv_first_field=True
    )


def word_counts_sink(spark, folder):
    counts = words.word_counts(_corpus(spark, folder), "whitespace")
    return jobs.word_counts_in_layouts(counts, scratch_path(spark, "word-counts-sink"))


def word_bigram_counts(spark, folder):
    return words.bigram_counts(_corpus(spark, folder))


def word_tfidf(spark, folder):
    return words.word_weights(_corpus(spark, folder))


def approx_distinct_words(spark, folder):
    return words.distinct_words_per_file(_corpus(spark, folder))


def approx_frequent_words(spark, folder):
    return words.frequent_words(_corpus(spark, folder))


# --- flat reviews ----------------------------------------------------------------------


def review_quarantine(spark, folder):
    return jobs.review_quarantine_job(_flat(spark, folder), scratch_path(spark, "review-quarantine"))


def review_column_profile(spark, folder):
    return jobs.column_profile_job(_flat(spark, folder), scratch_path(spark, "column-profile"))


def rating_triples(spark, folder):
    return jobs.rating_triples_job(_flat(spark, folder), scratch_path(spark, "rating-triples"))


def product_mean_rating(spark, folder):
    return reviews.product_means(_ratings(spark, folder))


def mean_of_product_means(spark, folder):
    return reviews.mean_of_means(reviews.product_means(_ratings(spark, folder)))


def global_mean_rating(spark, folder):
    return reviews.global_mean(_ratings(spark, folder))


def formatted_means(spark, folder):
    return reviews.formatted_product_means(_ratings(spark, folder))


def product_means_report(spark, folder):
    return jobs.product_means_job(_flat(spark, folder), scratch_path(spark, "product-means"))


def global_mean_report(spark, folder):
    return jobs.global_mean_job(_flat(spark, folder), scratch_path(spark, "global-mean"))


def user_mean_rating(spark, folder):
    return reviews.user_means(_ratings(spark, folder))


def rating_histogram(spark, folder):
    return reviews.rating_histogram(_ratings(spark, folder))


def product_helpfulness(spark, folder):
    return reviews.helpfulness_by_product(_flat_in_range(spark, folder, "helpfulness"))


def repeated_user_product(spark, folder):
    return reviews.repeated_pairs(_ratings(spark, folder))


def duplicate_reviews(spark, folder):
    return reviews.duplicate_groups(_flat(spark, folder))


def co_reviewed_products(spark, folder):
    return similar.co_reviewed(_ratings(spark, folder))


def monthly_review_counts(spark, folder):
    return reviews.monthly_counts(_flat_in_range(spark, folder, "date"))


def review_bursts(spark, folder):
    return reviews.busiest_windows(_flat(spark, folder))


def late_reviews(spark, folder):
    return reviews.late_rows(_flat_in_range(spark, folder, "time"))


def review_text_word_count(spark, folder):
    return words.word_counts(_flat(spark, folder).select(F.col("text").alias("line")), "whitespace")


def product_top_words(spark, folder):
    return reviews.top_words_per_key(reviews.product_words(_flat(spark, folder)), "product_id", k=10)


def approx_distinct_reviewers(spark, folder):
    return reviews.approx_distinct_users(_ratings(spark, folder))


def approx_product_median_rating(spark, folder):
    return reviews.approx_median_rating(_ratings(spark, folder))


def product_rating_trend(spark, folder):
    return reviews.yearly_trend(_flat_in_range(spark, folder, "date"))


def user_rating_bias(spark, folder):
    return reviews.user_bias(_ratings(spark, folder))


def helpfulness_weighted_means(spark, folder):
    return reviews.helpfulness_weighted_means(_flat_in_range(spark, folder, "helpfulness"))


def review_length_by_rating(spark, folder):
    return reviews.length_by_rating(_flat(spark, folder))


def delimited_records_sink(spark, folder):
    lines, rejected = render_review_lines(_flat(spark, folder))
    out = scratch_path(spark, "flat-reviews")
    write_review_lines(lines, f"{out}/lines")
    rejected.write.parquet(f"{out}/rejected")
    return lines


# --- splits and evaluation --------------------------------------------------------------


def unique_row_ids(spark, folder):
    return splits.number_ratings(_ratings(spark, folder)).select("line_id", "row_id")


def split_three_way(spark, folder):
    return _three_way(spark, folder).select("line_id", "row_id", "split")


def split_three_way_legacy(spark, folder):
    return splits.three_way_legacy(splits.number_ratings(_ratings(spark, folder))).select("line_id", "row_id", "split")


def split_holdout(spark, folder):
    return _holdout(spark, folder).select("line_id", "row_id", "split")


def split_sizes(spark, folder):
    return splits.split_sizes(_three_way(spark, folder))


def union_splits(spark, folder):
    return splits.union_splits(_three_way(spark, folder)).select(
        "line_id", "user_id", "product_id", "rating", "split"
    )


def predictions_with_actuals(spark, folder):
    return evaluation.stand_in_predictions(_three_way(spark, folder), "validation")


def predictions_with_actuals_legacy(spark, folder):
    scored = evaluation.stand_in_predictions(_three_way(spark, folder), "validation")
    return evaluation.legacy_pair_join(materialize(scored, name="scored"))


def prediction_errors(spark, folder):
    return evaluation.stand_in_errors(_three_way(spark, folder), "validation")


def prediction_errors_split_denominator(spark, folder):
    return evaluation.legacy_errors_over_split(_three_way(spark, folder), "validation")


def baseline_rmse(spark, folder):
    return evaluation.baseline_rmse(_three_way(spark, folder))


def baseline_improvement(spark, folder):
    labelled = _three_way(spark, folder)
    errs = evaluation.stand_in_errors(labelled, "test").select("n_scored", "rmse")
    base = evaluation.baseline_rmse(labelled).first()["baseline_rmse"]
    return errs.select(
        "n_scored", "rmse", F.lit(base).cast("double").alias("baseline_rmse"),
        evaluation.improvement_pct(F.col("rmse"), F.lit(base).cast("double")).alias("improvement_pct"),
    )


def best_candidate(spark, folder):
    metrics = evaluation.blended_candidates(_three_way(spark, folder))
    return evaluation.best_candidate(metrics).select("candidate", "weight", "n_scored", "mae", "rmse")


# --- recommender -----------------------------------------------------------------------


def _fit_holdout_model(spark, folder):
    # The ratings are written once; fitting and every later step read that table.
    labelled = materialize(_holdout(spark, folder), name="ratings")
    train = labelled.where(F.col("split") == "train")
    model = recommend.fit_als(train)
    model.write().save(scratch_path(spark, "als-model"))
    return labelled, train, model


def als_fit(spark, folder):
    _, _, model = _fit_holdout_model(spark, folder)
    return recommend.factors(model)


def als_predict(spark, folder):
    labelled, _, model = _fit_holdout_model(spark, folder)
    validation = labelled.where(F.col("split") == "validation").select("line_id", "user_id", "product_id", "rating")
    return recommend.predict(model, validation).select("line_id", "user_id", "product_id", "rating", "prediction")


def als_top_products_per_user(spark, folder):
    _, train, model = _fit_holdout_model(spark, folder)
    return recommend.top_products_per_user(model, train, k=10)


def als_similar_products(spark, folder):
    _, _, model = _fit_holdout_model(spark, folder)
    return similar.similar_by_factors(model.itemFactors)


def recommendation_report(spark, folder):
    return jobs.recommendation_report_job(_flat(spark, folder), scratch_path(spark, "recommendation-report"))


def new_user_recommendations(spark, folder):
    return jobs.new_user_recommendations_job(_flat(spark, folder), scratch_path(spark, "new-user-recommendations"))


def als_grid_search(spark, folder):
    # The ratings are persisted once for all eight fits and released afterwards.
    labelled = _three_way(spark, folder).select("user_id", "product_id", "rating", "split").persist()
    train, validation = (labelled.where(F.col("split") == s) for s in ("train", "validation"))
    metrics, best, _ = recommend.grid_search(train, validation, recommend.grid())
    if best is not None:
        best.write().save(scratch_path(spark, "als-best-model"))
    labelled.unpersist()
    return metrics


def bias_baseline_report(spark, folder):
    return jobs.bias_baseline_job(_flat(spark, folder), scratch_path(spark, "bias-baseline"))


def als_holdout_report(spark, folder):
    return jobs.holdout_job(_flat(spark, folder), scratch_path(spark, "als-holdout"))


def als_holdout_in_sample(spark, folder):
    return jobs.holdout_job(_flat(spark, folder), scratch_path(spark, "als-in-sample"), in_sample=True)


def als_tuned_report(spark, folder):
    return jobs.tuned_job(_flat(spark, folder), scratch_path(spark, "als-tuned"))


# --- review dump ETL -------------------------------------------------------------------


def review_blocks_ingest(spark, folder):
    return dump.review_records(_dump_labelled(spark, folder))


def review_dump_quarantine(spark, folder):
    return dump.dump_bad_lines(_dump_labelled(spark, folder))


def first_seen_ids(spark, folder):
    # The first-seen table is read twice (block windows and block totals), so write it once.
    seen = materialize(etl.first_seen_values(dump.review_records(_dump_labelled(spark, folder))), name="first-seen")
    return etl.number_first_seen(seen)


def review_etl(spark, folder):
    from quarry.plans.review_etl import review_etl_job

    return review_etl_job(read_table(spark, folder, "review_dump"), review_layout(spark, folder),
                          scratch_path(spark, "review-etl"))


def review_etl_plain_ids(spark, folder):
    from quarry.plans.review_etl import review_etl_job

    return review_etl_job(read_table(spark, folder, "review_dump"), review_layout(spark, folder),
                          scratch_path(spark, "review-etl-plain"), encode=False)


# --- sequences -----------------------------------------------------------------------


def sequence_records_scan(spark, folder):
    return _sequences(spark, folder)


def sequence_accessions(spark, folder):
    return sequences.with_accessions(_sequences(spark, folder)).select("line_id", "accession")


def sequence_motif_matches(spark, folder):
    return sequences.motif_matches(_sequences(spark, folder))


def tryptic_peptides(spark, folder):
    return sequences.tryptic_peptides(_sequences(spark, folder))


def residue_positions(spark, folder):
    return sequences.residue_positions(_sequences(spark, folder))


def residue_counts(spark, folder):
    return sequences.residue_counts(_sequences(spark, folder))


def residue_pair_counts(spark, folder):
    return sequences.residue_pair_counts(_sequences(spark, folder))


def residue_kmer_counts(spark, folder):
    return sequences.residue_kmer_counts(_sequences(spark, folder))


def residue_frequencies(spark, folder):
    return sequences.residue_frequencies(sequences.residue_counts(_sequences(spark, folder)))


def residues_ranked(spark, folder):
    return sequences.ranked_composition(sequences.residue_frequencies(sequences.residue_counts(_sequences(spark, folder))))


def longest_runs(spark, folder):
    return sequences.longest_runs(_sequences(spark, folder))


def longest_runs_legacy(spark, folder):
    return sequences.legacy_runs(_sequences(spark, folder))


def top_repeats(spark, folder):
    return sequences.top_by(sequences.longest_runs(_sequences(spark, folder)), "longest_run", 6)


def top_repeats_legacy(spark, folder):
    return sequences.top_by(sequences.legacy_runs(_sequences(spark, folder)), "legacy_run", 6)


def sequence_stats_report(spark, folder):
    return jobs.sequence_stats_job(read_table(spark, folder, "protein_lines"), scratch_path(spark, "sequence-stats"))


def longest_repeat_report(spark, folder):
    return jobs.longest_repeat_job(read_table(spark, folder, "protein_lines"), scratch_path(spark, "longest-repeats"))


def per_protein_composition(spark, folder):
    return sequences.per_sequence_composition(_sequences(spark, folder))


def duplicate_accessions(spark, folder):
    return sequences.duplicate_accessions(_sequences(spark, folder))


def sequence_length_summary(spark, folder):
    return sequences.length_summary(_sequences(spark, folder))


def approx_sequence_length_quantiles(spark, folder):
    return sequences.length_quantiles(_sequences(spark, folder))


# --- FASTA ---------------------------------------------------------------------------


def fasta_ingest(spark, folder):
    return fasta.fasta_entries(read_table(spark, folder, "fasta_lines"))


def fasta_flatten(spark, folder):
    from quarry.plans.fasta_jobs import flatten_job

    return flatten_job(read_table(spark, folder, "fasta_lines"), scratch_path(spark, "fasta-flatten"))


def fasta_organism_report(spark, folder):
    from quarry.plans.fasta_jobs import organism_job

    return organism_job(read_table(spark, folder, "fasta_lines"), scratch_path(spark, "fasta-organisms"))


def fasta_composition_job(spark, folder):
    from quarry.plans.fasta_jobs import composition_job

    return composition_job(read_table(spark, folder, "fasta_lines"), scratch_path(spark, "fasta-composition"))


# --- streaming -----------------------------------------------------------------------
# The given tables are single Parquet files; each stream reads its table's
# file from the folder as a file stream (a glob filter picks the file).

_CORPUS_SCHEMA = "file string, line_no bigint, line string"
_PROTEIN_SCHEMA = "line_id bigint, line string"
_FLAT_SCHEMA = "line_id bigint, " + ", ".join(
    f"{c} string" for c in ("product", "title", "price", "user", "profile_name", "helpfulness", "score", "time", "summary", "text")
)


def _stream_of(folder: str, table: str) -> str:
    """A pattern that a file stream accepts for a table that is one file as well as for a folder of part files."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def streaming_word_count(spark, folder):
    from quarry.streaming.aggregates import stream_word_counts

    return stream_word_counts(spark, _stream_of(folder, "corpus_lines"), scratch_path(spark, "stream-words"), fmt="parquet",
                              schema=_CORPUS_SCHEMA, text="line")


def streaming_residue_counts(spark, folder):
    from quarry.streaming.aggregates import stream_residue_counts

    return stream_residue_counts(spark, _stream_of(folder, "protein_lines"), scratch_path(spark, "stream-residues"), fmt="parquet",
                                 schema=_PROTEIN_SCHEMA, text="line")


def streaming_product_means(spark, folder):
    from quarry.streaming.aggregates import stream_product_means

    return stream_product_means(spark, _stream_of(folder, "review_flat"), scratch_path(spark, "stream-means"), fmt="parquet",
                                schema=_FLAT_SCHEMA)
