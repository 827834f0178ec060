"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chartscope.operators import analysis, catalog, charts, history
from chartscope.plans import jobs
from chartscope.plans.profile import genre_profile


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def study(spark, data_root):
    return jobs.Study(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def plans(study):
    return {
        "profile": plan_text(genre_profile(study.wide_values, study.chart_rows, study.catalog, study.vocab)),
        "enriched": plan_text(study.enriched),
        "occurrences": plan_text(study.occurrences),
        "catalog": plan_text(study.catalog),
        "chart_rows": plan_text(study.chart_rows),
    }


@pytest.mark.parametrize("name", ["profile", "enriched", "occurrences", "catalog", "chart_rows"])
def test_no_python_and_no_pairwise_joins(plans, name):
    text = plans[name]
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text, f"{node} in the plan of {name}"


def test_log_scans_are_pruned_and_filtered(plans):
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*chart_pages\.parquet\]\n(.*?)ReadSchema: (struct<[^\n]*>)",
                       plans["profile"], flags=re.S)
    assert scans
    for filters, schema in scans:
        assert "LessThanOrEqual(page,9)" in filters
        assert "landed_at" not in schema and "status" not in schema


def test_latest_fetch_is_partially_aggregated(study):
    text = plan_text(charts.latest_valid_fetches(study.table("chart_pages")))
    aggregates = re.findall(r"\((\d+)\) (?:Sort|Hash|ObjectHash)Aggregate", text)
    assert len(aggregates) >= 2, "expected a partial and a final aggregate around the shuffle"


def test_enrichment_is_one_equi_join(study):
    text = plan_text(catalog.enrich_with_tags(study.chart_rows.drop("fetch_id"), study.catalog))
    joins = re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) (\w+)", text)
    assert [kind for _, kind in joins].count("LeftOuter") == 1


def test_each_chart_body_is_parsed_once(plans):
    assert plans["chart_rows"].count("from_json(") == 1


def test_tracks_with_their_tags_are_not_shuffled_by_fetch_first(study):
    text = plan_text(history.tags_at_fetch_time(study.table("chart_pages"), study.table("track_lookups")))
    assert "hashpartitioning(item_id" in text
    assert "hashpartitioning(fetch_id" not in text and "hashpartitioning(lookup_id" not in text


def test_correlations_sum_shares_by_genre_without_a_join(spark):
    counts = spark.createDataFrame([("a", "rock", 1), ("b", "rock", 2), ("b", "folk", 1)], "entity string, genre string, n long")
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "entity string, value double")
    assert "Join" not in plan_text(analysis.genre_indicator_correlation(counts, values))


def test_partial_correlations_read_one_stored_table(spark):
    counts = spark.createDataFrame([("a", "rock", 1), ("b", "rock", 2), ("b", "folk", 1)], "entity string, genre string, n long")
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "entity string, value double")
    stored = re.findall(r"Scan ExistingRDD\n?.*?Output \[\d+\]: \[(.*?)\]\n", plan_text(analysis.genre_partial_correlation(counts, values, values)), flags=re.S)
    assert {re.sub(r"#\d+L?", "", columns) for columns in stored} == {"entity, genre, n, a, b, share"}
