"""Registered jobs: each takes (spark, data_dir) and returns the DataFrame of one report.

``data_dir`` holds the raw tables (``genre_lines``, ``index_lines``, ``panel_lines``,
``chart_pages``, ``track_lookups``) as Parquet.  Reports and vocabularies are published at
``out``, by default a fixed place for the job and ``data_dir`` under the session's shared
checkpoint folder, where each run replaces the one before.  Tables go to a fresh folder there.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartscope.config import BUCKETS, EXCLUDED_TERMS, EXTRA_TERMS, MATRIX_TOP, PANEL_PERIOD
from chartscope.operators import (
    acquisition, analysis, catalog, charts, graph, history, indicators, levels, models, names, quality, spelling, tags,
    tiers, trends)
from chartscope.operators.ranking import assign_buckets, bucket_entities, bucket_ranges, rank_entities
from chartscope.operators.vocabulary import (
    clean_genre_vocabulary as _clean_vocabulary, curated_vocabulary as _curated_vocabulary,
    fill_vocabulary as _fill_vocabulary,
    keep_vocabulary_terms as _keep_vocabulary_terms, vocabulary_order)
from chartscope.plans.profile import genre_profile, recovered_profile
from chartscope.session import materialize, new_output_dir, store_table
from chartscope.sources import published, reports
from chartscope.sources.chart_log import parse_chart_pages
from chartscope.sources.lookup_log import parse_track_lookups
from chartscope.sources.tables import read_table, stream_table
from chartscope.streaming import live_profile, monitors, snapshots, upserts

log = logging.getLogger("chartscope")


class Study:
    """The inputs of one run and the intermediate results that several jobs share."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def vocab(self) -> DataFrame:
        return _clean_vocabulary(self.table("genre_lines"))

    @cached_property
    def wide_values(self) -> DataFrame:
        return indicators.wide_indicator_values(self.table("index_lines"))

    @cached_property
    def panel_values(self) -> DataFrame:
        return indicators.panel_indicator_values(self.table("panel_lines"), PANEL_PERIOD)

    @cached_property
    def chart_rows(self) -> DataFrame:
        return charts.chart_rows(self.table("chart_pages"))

    @cached_property
    def limited_rows(self) -> DataFrame:
        return charts.limit_chart_pages(self.chart_rows)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.item_tags(self.table("track_lookups"))

    @cached_property
    def enriched(self) -> DataFrame:
        return catalog.enrich_with_tags(self.chart_rows.drop("fetch_id"), self.catalog)

    @cached_property
    def occurrences(self) -> DataFrame:
        """Tag occurrences of the first nine pages of every charted area."""
        first_pages = charts.limit_chart_pages(self.chart_rows).drop("fetch_id")
        return tags.tag_occurrences(catalog.enrich_with_tags(first_pages, self.catalog))

    @cached_property
    def wide_buckets(self) -> DataFrame:
        return bucket_entities(self.wide_values)

    # A profile holds at most buckets x vocabulary rows but costs a pass over both logs;
    # it is checkpointed once and every later step reads the small stored copy.
    @cached_property
    def wide_profile(self) -> DataFrame:
        return materialize(genre_profile(self.wide_values, self.chart_rows, self.catalog, self.vocab))

    @cached_property
    def panel_profile(self) -> DataFrame:
        return materialize(genre_profile(self.panel_values, self.chart_rows, self.catalog, self.vocab))

    @cached_property
    def latest_panel_profile(self) -> DataFrame:
        values = indicators.latest_panel_value(self.table("panel_lines"))
        return materialize(genre_profile(values, self.chart_rows, self.catalog, self.vocab))

    @cached_property
    def entity_genres(self) -> DataFrame:
        return tags.entity_genre_counts(self.occurrences, self.vocab)

    def ranked_genres(self, profile: DataFrame) -> DataFrame:
        return tiers.rank_genres(tiers.tier_shares(tiers.rollup_tiers(profile)))

    def bucketed_occurrences(self) -> DataFrame:
        return self.occurrences.join(self.wide_buckets.select("entity", "bucket"), "entity")


# Sources, parsing and ingestion.

def clean_genre_vocabulary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The distinct clean genre terms, also published as a text file with one term per line."""
    study = Study(spark, data_dir)
    path = published.publish_lines(study.vocab, out or published.job_place(spark, "clean_vocabulary", data_dir), "genre")
    log.warning("vocabulary written to %s", path)
    return spark.read.text(path).select(F.col("value").alias("genre"))


def curated_vocabulary(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = EXTRA_TERMS,
                       exclude: tuple[str, ...] = EXCLUDED_TERMS, out: str | None = None) -> DataFrame:
    """The vocabulary with terms added and taken out by hand, and how often each is heard.

    Also published as a text file with one term per line.
    """
    study = Study(spark, data_dir)
    vocab = materialize(_curated_vocabulary(study.table("genre_lines"), list(extra), list(exclude)))
    path = published.publish_lines(vocab, out or published.job_place(spark, "curated_vocabulary", data_dir), "genre")
    log.warning("curated vocabulary written to %s", path)
    heard = study.occurrences.groupBy(F.col("norm").alias("genre")).agg(F.count("*").alias("n"))
    return vocab.join(heard, "genre", "left").select("genre", "added", F.coalesce("n", F.lit(0)).alias("n"))


def wide_indicator_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area name, last field and field count of every wide-export line with two or more fields."""
    return indicators.wide_indicator_fields(Study(spark, data_dir).table("index_lines"))


def numeric_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-export lines whose last field, without dots, is a run of ASCII digits."""
    fields = indicators.wide_indicator_fields(Study(spark, data_dir).table("index_lines"))
    return indicators.numeric_value_filter(fields)


def wide_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest value per area of the wide export; logs the dropped lines by reason."""
    study = Study(spark, data_dir)
    drops = indicators.wide_indicator_drops(study.table("index_lines")).collect()
    log.warning("wide indicator export: dropped lines %s (total %d)",
             {row["reason"]: row["lines"] for row in drops}, sum(row["lines"] for row in drops))
    return study.wide_values


def indicator_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped lines of the wide export by reason: short_line, header, not_numeric, superseded."""
    return indicators.wide_indicator_drops(Study(spark, data_dir).table("index_lines"))


def panel_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long-export line with four or more fields as area, code, period and value."""
    return indicators.panel_indicator_rows(Study(spark, data_dir).table("panel_lines"))


def panel_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 2017 value per coded area of the long export; a later line replaces an earlier one."""
    return Study(spark, data_dir).panel_values


def latest_panel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coded area's most recent year with a value in the long export."""
    return indicators.latest_panel_value(Study(spark, data_dir).table("panel_lines"))


def chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened current chart rows, written as a table; failed fetches are quarantined.

    The log is parsed once: the parsed fetches (track arrays, no raw bodies) are stored by
    validity, and each output reads its own part.
    """
    study = Study(spark, data_dir)
    out = new_output_dir(spark, "chart_rows")
    parsed = store_table(parse_chart_pages(study.table("chart_pages"), reasons=True).drop("body"),
                         f"{out}/parsed", "valid")
    charts.quarantine_chart_pages(parsed.where(~F.col("valid")), parsed=True).write.parquet(f"{out}/quarantine")
    charts.chart_rows(parsed.where("valid"), parsed=True).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def quarantine_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart fetches whose body cannot be used, once per fetch, with the reason."""
    return charts.quarantine_chart_pages(Study(spark, data_dir).table("chart_pages"))


def chart_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart fetches and extra copies per HTTP status and outcome."""
    return charts.chart_fetch_outcomes(Study(spark, data_dir).table("chart_pages"))


def item_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered tag names of every lookup, or the placeholder when unusable."""
    return catalog.item_tag_lists(Study(spark, data_dir).table("track_lookups"))


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag catalog, written as a table; unusable responses are quarantined.

    The log is parsed once into stored rows without bodies; both outputs come from them.
    """
    study = Study(spark, data_dir)
    out = new_output_dir(spark, "item_tags")
    parsed = store_table(parse_track_lookups(study.table("track_lookups"), reasons=True).drop("body"), f"{out}/parsed")
    catalog.quarantine_track_lookups(parsed, parsed=True).write.parquet(f"{out}/quarantine")
    catalog.item_tags(parsed, parsed=True).write.parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def quarantine_track_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track lookups whose response gives no usable tags, once per lookup, with the reason."""
    return catalog.quarantine_track_lookups(Study(spark, data_dir).table("track_lookups"))


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups and distinct request keys per lookup outcome."""
    return catalog.lookup_outcomes(Study(spark, data_dir).table("track_lookups"))


# Enrichment and counting.

def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows with a track id, with the tags looked up by that id."""
    study = Study(spark, data_dir)
    return catalog.lookup_by_id(study.chart_rows, study.catalog)


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows without a track id, with the tags looked up by artist and title."""
    study = Study(spark, data_dir)
    return catalog.lookup_by_name(study.chart_rows, study.catalog)


def enriched_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart row with its tag list, by id or else by artist and title."""
    return Study(spark, data_dir).enriched


def limit_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows of the first nine pages of every area."""
    return Study(spark, data_dir).limited_rows


def tag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of the first nine chart pages, with its normalised form."""
    return Study(spark, data_dir).occurrences


def page_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tag occurrences per area and chart page."""
    return tags.page_tag_counts(Study(spark, data_dir).occurrences)


def attach_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows of the first nine pages with their area's wide-indicator bucket."""
    study = Study(spark, data_dir)
    first_pages = charts.limit_chart_pages(study.chart_rows).drop("fetch_id")
    return tags.attach_bucket(catalog.enrich_with_tags(first_pages, study.catalog), study.wide_buckets)


def bucket_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tag occurrences per wide-indicator bucket."""
    study = Study(spark, data_dir)
    return tags.bucket_tag_counts(tags.page_tag_counts(study.occurrences), study.wide_buckets)


def _merged_variants(study: Study) -> DataFrame:
    counts = tags.bucket_tag_counts(tags.page_tag_counts(study.occurrences), study.wide_buckets)
    return tags.merge_tag_variants(counts)


def merge_tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per bucket with spelling variants merged."""
    return _merged_variants(Study(spark, data_dir))


def keep_vocabulary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary genres per wide-indicator bucket with their occurrences."""
    study = Study(spark, data_dir)
    return _keep_vocabulary_terms(_merged_variants(study), study.vocab).select("bucket", "genre", "n")


def fill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vocabulary genre in every wide-indicator bucket, 0 where never seen."""
    study = Study(spark, data_dir)
    kept = _keep_vocabulary_terms(_merged_variants(study), study.vocab)
    return _fill_vocabulary(kept, study.vocab, study.wide_buckets)


def entity_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences per area over its first nine chart pages."""
    return Study(spark, data_dir).entity_genres


def unmatched_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tags outside the vocabulary, with occurrences and areas."""
    study = Study(spark, data_dir)
    return tags.unmatched_tag_frequency(study.occurrences, study.vocab)


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw spellings of every matched genre and their occurrences."""
    study = Study(spark, data_dir)
    return tags.tag_spelling_variants(study.occurrences, study.vocab)


def vocabulary_coverage_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wide-indicator bucket: occurrences, vocabulary matches, placeholders, coverage."""
    study = Study(spark, data_dir)
    return tags.vocabulary_coverage(study.occurrences, study.wide_buckets, study.vocab)


# Ranking and bucketing.

def rank_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by wide indicator value, ties by name."""
    return rank_entities(Study(spark, data_dir).wide_values)


def assign_buckets_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas cut into 15 runs of floor(n/15) by wide indicator value, the last taking the rest."""
    return assign_buckets(rank_entities(Study(spark, data_dir).wide_values), BUCKETS, "floor")


def assign_buckets_ceil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas cut into runs of ceil(n/15) by wide indicator value."""
    return assign_buckets(rank_entities(Study(spark, data_dir).wide_values), BUCKETS, "ceil")


def bucket_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, width and size of each wide-indicator bucket."""
    return bucket_ranges(Study(spark, data_dir).wide_buckets)


def panel_bucket_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, width and size of each bucket of the 2017 panel rate."""
    return bucket_ranges(bucket_entities(Study(spark, data_dir).panel_values))


# Profiles, tiers and comparisons.

def _publish_reports(study: Study, profile: DataFrame, job: str, out: str | None) -> tuple[DataFrame, str]:
    """Publish a profile's bucket reports; returns their lines and folder."""
    lines = reports.report_lines(profile, vocabulary_order(study.table("genre_lines")))
    path = reports.publish_bucket_reports(lines, out or published.job_place(study.spark, job, study.data_dir))
    log.warning("bucket reports written to %s", path)
    return lines, path


def wide_indicator_genre_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Genre counts per bucket of the wide indicator; one report file per bucket."""
    study = Study(spark, data_dir)
    _publish_reports(study, study.wide_profile, "wide_profile", out)
    return study.wide_profile


def panel_indicator_genre_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Genre counts per bucket of the 2017 panel rate; one report file per bucket."""
    study = Study(spark, data_dir)
    _publish_reports(study, study.panel_profile, "panel_profile", out)
    return study.panel_profile


def latest_panel_genre_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Genre counts per bucket of each area's most recent panel rate; one report file per bucket."""
    study = Study(spark, data_dir)
    _publish_reports(study, study.latest_panel_profile, "latest_panel_profile", out)
    return study.latest_panel_profile


def recovered_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent panel rate's profile with what differing spellings lose put back."""
    study = Study(spark, data_dir)
    rows, tagged = (store_table(table, new_output_dir(spark, name)) for name, table in
                    (("recovered_rows", study.chart_rows), ("recovered_tags", study.catalog)))
    return recovered_profile(indicators.latest_panel_value(study.table("panel_lines")), rows, tagged,
                             study.table("track_lookups"), study.vocab)


def latest_panel_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 genres by share in each of the five tiers of the most recent panel rate."""
    return tiers.tier_comparison(Study(spark, data_dir).latest_panel_profile)


def wide_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 genres by share in each of the five wide-indicator tiers."""
    return tiers.tier_comparison(Study(spark, data_dir).wide_profile)


def panel_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 genres by share in each of the five panel-rate tiers."""
    return tiers.tier_comparison(Study(spark, data_dir).panel_profile)


def wide_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-by-tier shares of the genres in any wide-indicator tier's top 10."""
    study = Study(spark, data_dir)
    return tiers.share_matrix(study.ranked_genres(study.wide_profile))


def panel_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-by-tier shares of the genres in any panel-rate tier's top 10."""
    study = Study(spark, data_dir)
    return tiers.share_matrix(study.ranked_genres(study.panel_profile))


def write_bucket_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Report lines of the wide profile, also published as one file per bucket."""
    study = Study(spark, data_dir)
    return _publish_reports(study, study.wide_profile, "bucket_reports", out)[0]


def read_bucket_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the wide profile's reports, then parse the files back into profile rows."""
    study = Study(spark, data_dir)
    return reports.read_bucket_reports(spark, _publish_reports(study, study.wide_profile, "bucket_reports", out)[1])


def rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences summed over three adjacent wide-indicator buckets."""
    return tiers.rollup_tiers(Study(spark, data_dir).wide_profile)


def tier_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value range of each wide-indicator tier."""
    return tiers.tier_ranges(bucket_ranges(Study(spark, data_dir).wide_buckets))


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences per wide-indicator tier, the denominator of shares."""
    return tiers.tier_totals(tiers.rollup_tiers(Study(spark, data_dir).wide_profile))


def tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every genre in every wide-indicator tier."""
    return tiers.tier_shares(tiers.rollup_tiers(Study(spark, data_dir).wide_profile))


def rank_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres ranked by count within each wide-indicator tier."""
    study = Study(spark, data_dir)
    return study.ranked_genres(study.wide_profile)


def top_genre_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres in the top 10 of any wide-indicator tier."""
    study = Study(spark, data_dir)
    return tiers.top_genre_union(study.ranked_genres(study.wide_profile), MATRIX_TOP)


def tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend labels naming each wide-indicator tier's value range."""
    ranges = tiers.tier_ranges(bucket_ranges(Study(spark, data_dir).wide_buckets))
    return tiers.tier_labels(ranges)


def panel_tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend labels of the panel-rate tiers."""
    ranges = tiers.tier_ranges(bucket_ranges(bucket_entities(Study(spark, data_dir).panel_values)))
    return tiers.tier_labels(ranges)


def tier_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres and occurrences per wide-indicator tier."""
    return tiers.tier_diversity(tiers.rollup_tiers(Study(spark, data_dir).wide_profile))


def tier_exclusive_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres heard in exactly one wide-indicator tier."""
    return tiers.tier_exclusive_genres(tiers.rollup_tiers(Study(spark, data_dir).wide_profile))


def genre_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and share of each genre in the lowest and highest wide-indicator tier."""
    study = Study(spark, data_dir)
    return tiers.genre_rank_shift(study.ranked_genres(study.wide_profile))


def bucket_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every genre in every wide-indicator bucket, with the bucket's bounds."""
    return tiers.bucket_shares(Study(spark, data_dir).wide_profile)


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each genre's share moves from the lowest to the highest wide-indicator tier."""
    study = Study(spark, data_dir)
    return tiers.genre_share_trend(tiers.tier_shares(tiers.rollup_tiers(study.wide_profile)))


def panel_tier_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genres and total occurrences per tier of the 2017 panel rate."""
    return tiers.tier_diversity(tiers.rollup_tiers(Study(spark, data_dir).panel_profile))


def panel_tier_exclusive_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres heard in exactly one panel-rate tier: subgenres the other tiers lack."""
    return tiers.tier_exclusive_genres(tiers.rollup_tiers(Study(spark, data_dir).panel_profile))


def panel_genre_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and share of each genre in the lowest and highest panel-rate tier."""
    study = Study(spark, data_dir)
    return tiers.genre_rank_shift(study.ranked_genres(study.panel_profile))


def panel_genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each genre's share moves from the lowest to the highest panel-rate tier."""
    study = Study(spark, data_dir)
    return tiers.genre_share_trend(tiers.tier_shares(tiers.rollup_tiers(study.panel_profile)))


# Acquisition plans and restarts.

def page_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart pages 1 to 9 to request for every area with a wide indicator value."""
    return acquisition.page_request_plan(Study(spark, data_dir).wide_values.select("entity"))


def pending_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned chart pages still without a valid fetch, with fetches tried."""
    study = Study(spark, data_dir)
    plan = acquisition.page_request_plan(study.wide_values.select("entity"))
    return acquisition.pending_page_requests(plan, study.table("chart_pages"))


def item_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track requests needed by the first nine chart pages."""
    return acquisition.item_request_plan(Study(spark, data_dir).chart_rows)


def pending_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned track requests still without a usable lookup, with lookups tried."""
    study = Study(spark, data_dir)
    plan = acquisition.item_request_plan(study.chart_rows)
    return acquisition.pending_item_requests(plan, study.table("track_lookups"))


# Validation.

def entity_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names found only among indicator areas or only among charted areas."""
    study = Study(spark, data_dir)
    return quality.entity_match_report(study.wide_values, study.limited_rows)


def linked_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart area that each panel area means, also when its words are in another order."""
    study = Study(spark, data_dir)
    return quality.linked_area_names(indicators.latest_panel_value(study.table("panel_lines")), study.chart_rows)


def track_reach_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track request key: chart rows, areas and buckets charting it."""
    study = Study(spark, data_dir)
    return quality.track_reach_by_bucket(study.limited_rows, study.wide_buckets)


# Analyses.

def wide_genre_indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, Pearson's r between its area share and the wide indicator."""
    study = Study(spark, data_dir)
    return analysis.genre_indicator_correlation(study.entity_genres, study.wide_values)


def panel_genre_indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, Pearson's r between its area share and the 2017 panel rate."""
    study = Study(spark, data_dir)
    return analysis.genre_indicator_correlation(study.entity_genres, study.panel_values)


def joint_indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre shares in the cells of a two-by-two split of areas by both indicators."""
    study = Study(spark, data_dir)
    return analysis.joint_indicator_profile(study.entity_genres,
                                            bucket_entities(study.wide_values, k=2),
                                            bucket_entities(study.panel_values, k=2))


def genre_partial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, its correlation with each indicator while the other one is held constant."""
    study = Study(spark, data_dir)
    return analysis.genre_partial_correlation(study.entity_genres, study.wide_values, study.panel_values)


def tier_share_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre shares per wide-indicator tier with jackknife standard errors over areas."""
    study = Study(spark, data_dir)
    entity_tiers = study.wide_buckets.select("entity", tiers.tier_of(F.col("bucket")).alias("tier"))
    return analysis.tier_share_errors(study.entity_genres, entity_tiers)


def mood_by_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happiness of the genres charted by areas with a low or high index and a low or high rate.

    The happiness of every genre is written as a table.
    """
    study = Study(spark, data_dir)
    path = new_output_dir(spark, "genre_happiness")
    tags.genre_happiness(study.catalog, study.vocab).write.parquet(path)
    log.warning("happiness of every genre written to %s", path)
    return analysis.mood_by_indicators(study.entity_genres, spark.read.parquet(path),
                                       bucket_entities(study.wide_values, k=2),
                                       bucket_entities(study.panel_values, k=2))


def genre_leading_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's three leading artists and how many areas chart them."""
    study = Study(spark, data_dir)
    enriched = catalog.enrich_with_tags(study.limited_rows.drop("fetch_id"), study.catalog)
    return tags.genre_leading_artists(enriched, study.vocab)


def entity_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent genres of every charted area."""
    return analysis.entity_top_genres(Study(spark, data_dir).entity_genres, k=3)


def approx_bucket_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cut values splitting the wide indicator into 15 equal-count ranges."""
    return analysis.approx_bucket_bounds(Study(spark, data_dir).wide_values, k=BUCKETS)


def approx_distinct_tags_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised tags per wide-indicator tier."""
    rows = Study(spark, data_dir).bucketed_occurrences()
    rows = rows.withColumn("tier", tiers.tier_of(F.col("bucket")))
    return (analysis.approx_distinct_per_group(rows, "tier", "norm", rsd=0.01)
            .select("tier", F.col("distinct").alias("distinct_tags")))


def approx_top_tags_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tags holding at least 1% of a bucket's tag occurrences."""
    rows = Study(spark, data_dir).bucketed_occurrences()
    return analysis.heavy_hitters(rows, "bucket", "norm", phi=0.01)


def genre_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks carrying each pair of vocabulary genres together."""
    study = Study(spark, data_dir)
    return graph.genre_cooccurrence_pairs(study.catalog, study.vocab)


def genre_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre families: connected genres often tagged together (5+ tracks)."""
    study = Study(spark, data_dir)
    pairs = graph.genre_cooccurrence_pairs(study.catalog, study.vocab)
    return graph.genre_cooccurrence_components(pairs, min_items=5)


def genre_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre with its parent, the genre that most of its tracks carry too."""
    study = Study(spark, data_dir)
    return graph.genre_tree(study.catalog, study.vocab)


def tier_subgenres(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subgenres each panel-rate tier hears, and how many that no other tier does."""
    study = Study(spark, data_dir)
    return tiers.tier_subgenres(study.panel_profile, graph.genre_tree(study.catalog, study.vocab))


def recovered_tag_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres meant by tags that miss the vocabulary by a slip of spelling or join several."""
    study = Study(spark, data_dir)
    return spelling.recovered_tag_genres(study.occurrences, study.vocab)


def near_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of charted tracks that were only looked up under a nearly equal artist and title."""
    study = Study(spark, data_dir)
    return names.near_name_tags(acquisition.item_request_plan(study.chart_rows), study.table("track_lookups"))


def tags_at_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched chart with the tags that were known at that time."""
    study = Study(spark, data_dir)
    return history.tags_at_fetch_time(study.table("chart_pages"), study.table("track_lookups"))


def genre_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences and distinct tracks of the world and every tier, bucket and area."""
    study = Study(spark, data_dir)
    return levels.genre_counts_by_level(study.chart_rows, study.wide_buckets, study.catalog, study.vocab)


def genre_trend_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres follow an indicator, with false discoveries under control."""
    study = Study(spark, data_dir)
    return trends.genre_trend_discoveries(study.entity_genres,
                                          {"wide": study.wide_values, "panel": study.panel_values})


def taste_explained_by_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the difference in taste between areas each indicator's tiers explain."""
    study = Study(spark, data_dir)
    genres = materialize(study.entity_genres)
    wide, panel = (trends.taste_explained(genres, bucket_entities(values).select(
        "entity", tiers.tier_of(F.col("bucket")).alias("tier"))).select(F.lit(name).alias("indicator"), "*")
        for name, values in (("wide", study.wide_values), ("panel", study.panel_values)))
    return wide.unionByName(panel)


def indicator_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation between both indicators in every year."""
    study = Study(spark, data_dir)
    return trends.indicator_association(study.table("index_lines"), study.table("panel_lines"))


def entity_genre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste clusters of areas (k-means on genre shares) against wide-indicator tiers."""
    study = Study(spark, data_dir)
    entity_tiers = study.wide_buckets.select("entity", tiers.tier_of(F.col("bucket")).alias("tier"))
    return models.entity_genre_clusters(study.entity_genres, entity_tiers)


def indicator_from_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the wide indicator from genre shares."""
    study = Study(spark, data_dir)
    return models.indicator_from_genre_shares(study.entity_genres, study.wide_values)


def genre_correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation p-values of each genre's correlation with the wide indicator."""
    study = Study(spark, data_dir)
    return models.correlation_significance(study.entity_genres, study.wide_values)


# Streams.  Each runs over everything the log holds now (an available-now trigger) with a
# fresh checkpoint, and returns the table it keeps.

def chart_page_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current valid fetch per area page; failed fetches go to a quarantine."""
    out = new_output_dir(spark, "chart_page_stream")
    query = upserts.upsert_chart_pages(stream_table(spark, data_dir, "chart_pages"),
                                       f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
    query.awaitTermination()
    return upserts.read_chart_page_table(spark, f"{out}/table")


def item_tag_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current tag list per request key into the catalog."""
    out = new_output_dir(spark, "item_tag_stream")
    query = upserts.upsert_item_tags(stream_table(spark, data_dir, "track_lookups"),
                                     f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return upserts.read_item_tag_table(spark, f"{out}/table")


def live_genre_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts per wide-indicator bucket, kept current over the streams of both logs."""
    study = Study(spark, data_dir)
    out = new_output_dir(spark, "live_profile")
    buckets = materialize(study.wide_buckets)
    live_profile.update_live_profile(stream_table(spark, data_dir, "chart_pages"), stream_table(spark, data_dir, "track_lookups"),
                                     buckets, materialize(study.vocab), out)
    return live_profile.read_live_profile(spark, out, buckets)


def _run_monitor(spark: SparkSession, aggregate: DataFrame, name: str) -> DataFrame:
    out = new_output_dir(spark, name)
    monitors.run_to_snapshots(aggregate, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    table = snapshots.read_latest(spark, f"{out}/table")
    return table if table is not None else spark.createDataFrame([], aggregate.schema)


def hourly_genre_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre occurrences per hour of fetch time over every valid chart fetch."""
    study = Study(spark, data_dir)
    out = new_output_dir(spark, "hourly_genre_counts")
    monitors.count_hourly_tracks(stream_table(spark, data_dir, "chart_pages"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return monitors.read_hourly_genres(spark, f"{out}/table", study.catalog, study.vocab)


def fetch_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and failures of the chart fetcher per hour of fetch time."""
    aggregate = monitors.fetch_health(stream_table(spark, data_dir, "chart_pages"))
    return _run_monitor(spark, aggregate, "fetch_health").select(
        "window_start", "fetches", "valid", "failed", "throttled")


def late_arrival_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of fetch time, how many fetches landed more than an hour late."""
    aggregate = monitors.late_arrivals(stream_table(spark, data_dir, "chart_pages"))
    return _run_monitor(spark, aggregate, "late_arrivals").select(
        "window_start", "fetches", "late", "max_delay_s")
