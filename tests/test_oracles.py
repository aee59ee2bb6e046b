"""Each query with reference SQL returns the same rows as DuckDB over the
same tables (order-insensitive, doubles rounded)."""

import duckdb
import pytest

from postmood import oracles
from postmood.plans import reports, steps

QUERIES = {
    "filter_language": steps.run_filter_language,
    "filter_date_range": steps.run_filter_date_range,
    "filter_radius": steps.run_filter_radius,
    "filter_keyword": steps.run_filter_keyword,
    "keyword_volume_by_day": reports.run_keyword_volume_by_day,
    "training_label_counts": reports.run_training_label_counts,
    "count_raw_rows": reports.run_count_raw_rows,
    "late_arrival_profile": reports.run_late_arrival_profile,
    "most_active_authors": reports.run_most_active_authors,
    "most_recent_posts": steps.run_most_recent_posts,
    "flatten_posts": steps.run_flatten_posts,
    "drop_incomplete_posts": steps.run_drop_incomplete_posts,
    "sample_training_rows": steps.run_sample_training_rows,
    "split_training_rows": steps.run_split_training_rows,
    "remap_labels": steps.run_remap_labels,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ["post_archive", "landed_posts", "training_posts", "search_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    expect = con.execute(oracles.ORACLES[name]).fetchall()
    got = QUERIES[name](spark, sf001).collect()
    assert _rows(got) == _rows(expect)
