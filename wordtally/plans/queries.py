"""Ready-made queries over a folder of corpus tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.  The work itself lives in the
operators; these functions only wire tables to operators.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.time import utc_date
from wordtally.operators import bursts, classify, counts, feeds, joblogs, misspellings, phrases, quality, recurring, reports, search, sketches, targets, tokens, vocabularies
from wordtally.plans import daily_reports, jobs, versions
from wordtally.plans.tables import load
from wordtally.session import run_folder
from wordtally.sources import history, jsonl, parquet

log = logging.getLogger(__name__)


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "articles")


# -- word counts over the article descriptions ------------------------------

def word_count_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word of the article descriptions: the content of the all-word report."""
    return counts.word_counts(_articles(spark, base_dir), "description")


def word_count_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of the default targets, the content of the target-word report; absent targets have no row."""
    return counts.target_counts(_articles(spark, base_dir), "description")


def word_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each default target's count, 0 when absent, for dashboards that need every target listed."""
    return counts.lookup(counts.target_counts(_articles(spark, base_dir), "description"))


def corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, word occurrences, distinct words and default-target occurrences: the totals a report run is checked by."""
    return counts.corpus_stats(_articles(spark, base_dir), "description")


def corpus_stats_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus totals per delivering feed, to see which feeds drive the counts."""
    return counts.corpus_stats_by(_articles(spark, base_dir), ("feed",), "description")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words in a repeatable order, as a stable preview of a report."""
    return counts.top_words(_articles(spark, base_dir), "description", 20)


def report_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any twenty true rows of the all-word counts: the cheapest look at a report."""
    return counts.preview(counts.word_counts(_articles(spark, base_dir), "description"), 20)


def word_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word's count and share of all occurrences, to compare corpora of different sizes."""
    return counts.word_share(_articles(spark, base_dir), "description")


def word_count_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-word counts per topic label (null and out-of-range labels kept)."""
    return counts.word_counts(_articles(spark, base_dir), "description", by=("label",))


def word_count_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-word counts per delivering feed, to compare the vocabularies of feeds."""
    return counts.word_counts(_articles(spark, base_dir), "description", by=("feed",))


def title_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-word counts of the titles: the text column is a parameter of the count."""
    return counts.word_counts(_articles(spark, base_dir), "title")


def word_count_latest_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-word counts over each article's latest delivery, free of repeated deliveries."""
    articles = _articles(spark, base_dir).select("article_id", "ingested_at", "description")
    return counts.word_counts(counts.latest_deliveries(articles), "description")


def delivery_inflation_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows and words as delivered against each article's latest delivery."""
    return counts.delivery_inflation(_articles(spark, base_dir))


def documents_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-word counts of the shared multilingual documents table, a larger stand-in corpus."""
    return counts.word_counts(load(spark, base_dir, "documents"), "text")


def target_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-target occurrences per UTC publication day, to follow the targets over time."""
    return counts.target_counts_by_day(_articles(spark, base_dir))


def vocabulary_growth_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """New distinct words per publication day and the running total, to see when the vocabulary saturates."""
    return counts.vocabulary_growth_by_day(_articles(spark, base_dir))


# -- token-level views --------------------------------------------------------

def split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pieces of each description, one row per occurrence, before the tokenizer rewrites them."""
    return tokens.split_tokens(_articles(spark, base_dir))


def normalize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw piece with its normalized word, showing exactly how the tokenizer rewrites text."""
    return tokens.normalize_tokens(_articles(spark, base_dir))


def clean_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized non-empty words of each description, one row per occurrence, ready for counting."""
    return tokens.clean_tokens(_articles(spark, base_dir))


def target_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of the default targets, one row each."""
    return tokens.target_tokens(_articles(spark, base_dir))


def non_ascii_token_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces with non-ASCII characters, how they normalize and how often they occur: what the ASCII-only word rule drops."""
    return tokens.non_ascii_token_audit(_articles(spark, base_dir))


def tokens_per_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records have each number of words, to spot empty and outsized records."""
    return tokens.tokens_per_record(_articles(spark, base_dir))


# -- caller-supplied targets, topics ------------------------------------------

def custom_target_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every normalized target of every caller-supplied target list, typed in any case or spacing."""
    return targets.custom_target_counts(_articles(spark, base_dir), load(spark, base_dir, "target_words"))


def missing_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized targets of every list that never occur, which a report would silently leave out."""
    return targets.missing_targets(_articles(spark, base_dir), load(spark, base_dir, "target_words"))


def top_words_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words within each known topic, named from categories."""
    return counts.top_words_by_group(_articles(spark, base_dir), load(spark, base_dir, "categories"),
                                     key="label", k=20)


def two_word_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring words of the descriptions, and how much more often than chance they meet."""
    return phrases.two_word_phrases(_articles(spark, base_dir))


def recurring_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wording of any length that five or more articles share, such as boilerplate that inflates the counts."""
    return recurring.recurring_phrases(_articles(spark, base_dir))


def distinctive_words_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that are significantly more frequent in one topic than in the others."""
    return phrases.distinctive_words(_articles(spark, base_dir), load(spark, base_dir, "categories"))


def word_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word, the periods in which unusually many articles mention it."""
    return bursts.word_bursts(_articles(spark, base_dir))


def misspelled_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words within two edits of a caller's target, with their counts: hits that a report misses."""
    return misspellings.misspelled_targets(_articles(spark, base_dir), load(spark, base_dir, "target_words"))


def article_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index the latest descriptions, then answer every target list from the index with its ten best articles."""
    index = run_folder(spark, "search-index")
    search.build_index(_articles(spark, base_dir), index)
    return search.search(spark, index, load(spark, base_dir, "target_words"))


def distinct_words_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a small vocabulary summary per feed and day, then read off the distinct words of the last 7 and 28 days."""
    path = run_folder(spark, "vocabularies")
    parquet.write_parquet(vocabularies.daily_vocabularies(_articles(spark, base_dir)), path)
    return vocabularies.trailing_distinct_words(parquet.read_parquet(spark, path))


# -- input checks --------------------------------------------------------------

def input_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: missing and blank text, no-word records, bad labels, missing times and repeats, before they skew counts."""
    return quality.input_quality_profile(_articles(spark, base_dir))


def late_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: how late records arrive after publication (threshold one hour), to size streaming lateness allowances."""
    return quality.late_row_audit(_articles(spark, base_dir), threshold_seconds=3600.0)


def feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which a feed delivered nothing for ten times its usual gap, ongoing ones included."""
    return feeds.feed_outages(_articles(spark, base_dir))


# -- approximate answers ---------------------------------------------------------

def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++)."""
    return sketches.approx_distinct_words(_articles(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent words with count estimates."""
    return sketches.approx_top_words(_articles(spark, base_dir))


def approx_words_per_record_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of words per record."""
    return sketches.words_per_record_quantiles(_articles(spark, base_dir))


def approx_word_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default-target counts from a count-min sketch (never below the truth)."""
    return sketches.approx_word_lookup(_articles(spark, base_dir))


# -- published reports -------------------------------------------------------------

def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "published_reports")


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per corpus and date: do the target and all-word reports agree on each default target?"""
    return reports.reconcile_counts(_reports(spark, base_dir))


def missing_targets_per_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default targets without a row in each latest target-word report."""
    return reports.missing_targets_per_report(_reports(spark, base_dir))


def targets_from_full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-word reports derived from the latest all-word reports, to rebuild or cross-check them."""
    return reports.targets_from_full_report(_reports(spark, base_dir))


def published_report_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, repeated and conflicting words, total and superseded flag of every report."""
    return reports.published_report_validation(_reports(spark, base_dir))


def report_day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each all-word report against the corpus's previous run date, word by word."""
    return reports.day_over_day_change(_reports(spark, base_dir))


def article_first_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first all-word report that contains each delivered article, or none yet."""
    return reports.first_reports(_articles(spark, base_dir), _reports(spark, base_dir))


def report_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every published report into a new history table, twice, and read it back.

    The second merge shows the upsert is safe to rerun: it rewrites nothing.
    """
    path = run_folder(spark, "report-history")
    rows = _reports(spark, base_dir)
    history.merge_reports(rows, path)
    history.merge_reports(rows, path)
    return history.history_view(spark, path)


def daily_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """One all-word report per publication day, refreshed as late articles arrive.

    Three refreshes follow the arrivals: up to a month before the last one, up to a day
    before it, and to the end.  Each republishes only the days with new arrivals.
    """
    path, articles = run_folder(spark, "daily-reports"), _articles(spark, base_dir)
    last = articles.agg(F.max(utc_date(F.col("ingested_at")))).first()[0]
    for days_before in (30, 1, 0) if last else ():
        n_days = daily_reports.refresh_daily_reports(articles, path, last - datetime.timedelta(days=days_before))
        log.info("daily_report_refresh: %d days with new arrivals", n_days)
    return daily_reports.read_daily_reports(spark, path)


def article_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each article with the time it was current, to restore the corpus as of any past time.

    Two updates follow the arrivals: up to a month before the last one, and to the end.
    """
    history, articles = versions.ArticleHistory(run_folder(spark, "versions")), _articles(spark, base_dir)
    last = articles.agg(F.max(utc_date(F.col("ingested_at")))).first()[0]
    early = utc_date(F.col("ingested_at")) <= F.date_sub(F.lit(last), 30)
    for arrivals in (articles.where(early), articles.where(~early)) if last else ():
        log.info("article_version_history: %d new versions", history.update(arrivals))
    return history.versions(spark)


# -- job logs -------------------------------------------------------------------------

def job_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per logged run: job, input, start, duration, outcome, records."""
    return joblogs.run_summary(load(spark, base_dir, "job_logs"))


def job_input_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file and input: runs, successes, failures, last outcome."""
    return joblogs.input_status(load(spark, base_dir, "job_logs"))


def job_stage_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds spent per job and stage, from gaps between log lines, to see where runs spend their time."""
    return joblogs.stage_seconds(load(spark, base_dir, "job_logs"))


# -- landed JSON Lines ------------------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "raw_lines")


def jsonl_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per non-blank landed line, malformed lines flagged, as the jobs read them."""
    return jsonl.scan(_lines(spark, base_dir))


def jsonl_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write good records and the quarantine apart; return the quarantine as stored.

    The per-reason counts of the run are logged as its metrics.
    """
    folder = run_folder(spark, "quarantine")
    metrics = jsonl.ingest(_lines(spark, base_dir), f"{folder}/records", f"{folder}/quarantine")
    log.info("jsonl_quarantine metrics: %s", metrics)
    return parquet.read_parquet(spark, f"{folder}/quarantine")


def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top-level field: presence, nulls and JSON types, to see how the landed records drift."""
    return jsonl.input_profile(_lines(spark, base_dir))


def input_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types of every landed file against the file before, to notice a changed field."""
    return jsonl.schema_changes(_lines(spark, base_dir))


def landing_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, records, malformed, no-word records and word occurrences, to monitor ingestion."""
    return jsonl.landing_file_stats(_lines(spark, base_dir))


# -- Parquet output ----------------------------------------------------------------------

def parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the all-word counts to a new folder (overwrite mode) and read them back from storage."""
    path = run_folder(spark, "roundtrip")
    parquet.write_parquet(counts.word_counts(_articles(spark, base_dir)), path)
    return parquet.read_parquet(spark, path)


def publish_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the default-target counts as one dated Parquet file; return its rows read back."""
    out = run_folder(spark, "publish")
    _, rows = parquet.publish(counts.target_counts(_articles(spark, base_dir)), out, "word_count",
                              datetime.date.today())
    return rows


def report_readback_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the all-word counts, reopen the file and compare schema, rows and content."""
    return jobs.readback_check(counts.word_counts(_articles(spark, base_dir)), run_folder(spark, "readback"))


# -- topic model -------------------------------------------------------------------------

def topic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on known topics (article_id % 5 != 0), save the model, predict every article.

    The held-out accuracy is logged and kept on the returned frame's
    ``held_out_accuracy`` attribute.
    """
    folder = run_folder(spark, "topic-model")
    fitted, rows = classify.train(_articles(spark, base_dir), load(spark, base_dir, "categories"),
                                  model_path=f"{folder}/model")
    result = classify.predict(fitted.model, rows)
    result.held_out_accuracy = fitted.held_out_accuracy
    log.info("topic_classifier: held-out accuracy %s on %d rows", fitted.held_out_accuracy, fitted.held_out_rows)
    return result
