"""Physical plans keep the properties the jobs are designed for."""

import pytest

from helpers import sf_dir
from orgpulse.plans import ingest_jobs, post_jobs, reports, totals_topic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_report_runs_without_python(spark):
    plan = plan_of(reports.entity_sentiment_totals(spark, sf_dir()))
    assert not any(n in plan for n in PYTHON_NODES)


def test_report_shuffles(spark):
    """Dedup by id and totals by entity: two exchanges."""
    df = reports.entity_sentiment_totals(spark, sf_dir())
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("Exchange") <= 2
    assert "SortMergeJoin" not in final and "CartesianProduct" not in final


def test_scan_reads_only_needed_columns(spark):
    df = reports.entity_sentiment_totals(spark, sf_dir())
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    read_schema = [s for s in scan if "post_messages" in s][0]
    assert "key" not in read_schema.split("ReadSchema:")[1] and "topic" not in read_schema.split("ReadSchema:")[1]


def test_lookup_tables_become_hash_sets(spark):
    from orgpulse.plans.context import Tables
    from orgpulse.plans.scoring import score_posts
    t = Tables(spark, sf_dir())
    df = score_posts(reports.topic_posts(t), t.lexicon_rules)
    assert "INSET" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [post_jobs.entity_cooccurrence, post_jobs.top_posts_per_entity],
                         ids=lambda f: f.__name__)
def test_posts_are_scanned_once(spark, job):
    plan = job(spark, sf_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


@pytest.mark.parametrize("job", [post_jobs.post_weight, post_jobs.late_post_counts], ids=lambda f: f.__name__)
def test_bodies_stay_out_of_the_dedup(spark, job):
    plan = job(spark, sf_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert "selftext" not in plan


@pytest.mark.parametrize("job", [
    reports.entity_sentiment_totals, reports.community_sentiment_report, reports.listed_companies,
    reports.advice_groups, post_jobs.entity_cooccurrence, post_jobs.top_posts_per_entity,
    post_jobs.entity_daily_mentions, post_jobs.scored_posts, ingest_jobs.exclude_seen,
    ingest_jobs.union_sources, totals_topic.merge_totals, post_jobs.ingest_quality_counts,
], ids=lambda f: f.__name__)
def test_no_nested_loop_or_cartesian(spark, job):
    plan = plan_of(job(spark, sf_dir()))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
