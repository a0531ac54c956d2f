"""Jobs: functions of (spark, data_dir) returning a DataFrame, grouped by area.

``catalogue()`` lists every job by name with the DuckDB statement of its result
where one exists; the command line runner and the tests use it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, tuple[Job, str | None]]:
    from clickrank.plans import baselines, events, factors, imports, profiles, streams

    jobs: dict[str, tuple[Job, str | None]] = {}

    def add(module, name: str, fn_name: str | None = None) -> None:
        fn = getattr(module, fn_name or name)
        jobs[name] = (fn, getattr(module, f"{name.upper()}_SQL", None))

    for name in [
        "flatten_history", "parse_event_time", "event_gaps", "flag_in_navigation", "item_language",
        "session_language", "filter_language", "true_labels", "holdout_split", "combine_train_test",
        "prepare_train_events", "prepare_test_events", "session_visits",
    ]:
        add(events, name)
    add(events, "sample_sessions", "sample_sessions_job")
    add(events, "load_catalog", "load_catalog_job")
    for name in [
        "view_counts", "purchase_weights", "build_interactions", "recency_weights", "normalize_weights", "encode_ids",
        "confidence_matrix", "top_viewed", "pad_with_last", "pad_with_first", "fill_most_frequent", "fill_top_sellers",
        "to_wide", "slot_coverage", "grade_recommendations", "ndcg", "evaluation_summary", "most_viewed_submission",
        "most_viewed_validation", "comparable_ndcg", "prepare_model_input",
    ]:
        add(baselines, name)
    for name in [
        "market_counts", "duplicate_titles", "catalog_quality_report", "condition_mix", "session_condition_mix",
        "session_price_stats", "price_delta_summary", "approx_price_delta_quantiles", "trimmed_price_delta",
        "price_ratio_flags", "upsell_ratio", "in_navigation_rates", "domain_hit_rate", "domain_overlap",
        "domain_conversion", "top_bought_domains", "top_domain_inventory", "purchase_country", "item_popularity",
        "approx_item_reach", "session_activity", "session_quality_report", "query_popularity",
        "session_gap_profile", "price_outlier_items", "target_items_by_nav_domain", "related_items",
    ]:
        add(profiles, name)
    return jobs
