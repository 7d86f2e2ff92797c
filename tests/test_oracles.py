"""Jobs whose result is fixed by their inputs, compared with DuckDB SQL of the same result."""

from __future__ import annotations

import os

import pytest

from threadsift import jobs
from threadsift.operators import analytics, logs, model, search
from threadsift.plans import posts as plan_posts

from .conftest import duck, norm_rows




MORE_CASES = [
    ("index_posts", plan_posts.INDEX_POSTS_SQL),
    ("hourly_activity", analytics.HOURLY_ACTIVITY_SQL),
    ("daily_local_activity", analytics.DAILY_LOCAL_ACTIVITY_SQL),
    ("top_communities", analytics.TOP_COMMUNITIES_SQL),
    ("community_overview", analytics.COMMUNITY_OVERVIEW_SQL),
    ("trending_terms_daily", analytics.TRENDING_TERMS_DAILY_SQL),
    ("trending_title_terms_daily", analytics.TRENDING_TITLE_TERMS_DAILY_SQL),
    ("top_title_terms", analytics.TOP_TITLE_TERMS_SQL),
    ("sequence_within_community", analytics.SEQUENCE_WITHIN_COMMUNITY_SQL),
    ("preview_newest_comments", analytics.NEWEST_COMMENTS_SQL),
    ("comments_in_window", analytics.COMMENTS_IN_WINDOW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_jobs_match_sql(spark, data_root, scale, name, sql):
    base = os.path.join(data_root, scale)
    got = norm_rows(getattr(jobs, name)(spark, base).collect())
    want = norm_rows(duck(base).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
