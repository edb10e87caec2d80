"""Each plan against its reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from opinio.plans import batch, dashboard, events, insights, profiling, scoring, streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = {
    "load_raw_reviews": (batch.load_raw_reviews, batch.LOAD_RAW_REVIEWS_SQL),
    "load_product_catalog": (batch.load_product_catalog, batch.LOAD_PRODUCT_CATALOG_SQL),
    "number_reviews": (batch.number_reviews, batch.NUMBER_REVIEWS_SQL),
    "join_reviews_products": (batch.join_reviews_products, batch.JOIN_REVIEWS_PRODUCTS_SQL),
    "category_month_summary": (batch.category_month_summary, dashboard.CATEGORY_MONTH_SUMMARY_SQL),
    "export_summary_csv": (batch.export_summary_csv, dashboard.CATEGORY_MONTH_SUMMARY_SQL),
    "reload_summary_csv": (batch.reload_summary_csv, dashboard.CATEGORY_MONTH_SUMMARY_SQL),
    "review_counts": (profiling.review_counts, profiling.REVIEW_COUNTS_SQL),
    "monthly_verified_average": (profiling.monthly_verified_average,
                                 profiling.MONTHLY_VERIFIED_AVERAGE_SQL),
    "monthly_unverified_count": (profiling.monthly_unverified_count,
                                 profiling.MONTHLY_UNVERIFIED_COUNT_SQL),
    "review_high_water_mark": (profiling.review_high_water_mark,
                               profiling.REVIEW_HIGH_WATER_MARK_SQL),
    "review_id_base": (profiling.review_id_base, profiling.REVIEW_ID_BASE_SQL),
    "review_id_slice": (profiling.review_id_slice, profiling.REVIEW_ID_SLICE_SQL),
    "review_preview": (profiling.review_preview, profiling.REVIEW_PREVIEW_SQL),
    "product_code_columns": (profiling.product_code_columns, profiling.PRODUCT_CODE_COLUMNS_SQL),
    "repeated_product_codes": (profiling.repeated_product_codes,
                               profiling.REPEATED_PRODUCT_CODES_SQL),
    "repeated_review_rows": (profiling.repeated_review_rows, profiling.REPEATED_REVIEW_ROWS_SQL),
    "reviews_without_product": (profiling.reviews_without_product,
                                profiling.REVIEWS_WITHOUT_PRODUCT_SQL),
    "review_export_extract": (profiling.review_export_extract,
                              profiling.REVIEW_EXPORT_EXTRACT_SQL),
    "category_volume_series": (dashboard.category_volume_series,
                               dashboard.CATEGORY_VOLUME_SERIES_SQL),
    "category_volume_combined": (dashboard.category_volume_combined,
                                 dashboard.CATEGORY_VOLUME_COMBINED_SQL),
    "category_rating_series": (dashboard.category_rating_series,
                               dashboard.CATEGORY_RATING_SERIES_SQL),
    "dashboard_series": (dashboard.dashboard_series, dashboard.DASHBOARD_SERIES_SQL),
    "verified_gap_by_category_month": (insights.verified_gap_by_category_month,
                                       insights.VERIFIED_GAP_BY_CATEGORY_MONTH_SQL),
    "category_rolling_average": (insights.category_rolling_average,
                                 insights.CATEGORY_ROLLING_AVERAGE_SQL),
    "rating_distribution_by_category": (insights.rating_distribution_by_category,
                                        insights.RATING_DISTRIBUTION_BY_CATEGORY_SQL),
    "top_products_by_category": (insights.top_products_by_category,
                                 insights.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "product_rating_stats": (insights.product_rating_stats, insights.PRODUCT_RATING_STATS_SQL),
    "product_scorecard": (insights.product_scorecard, insights.PRODUCT_SCORECARD_SQL),
    "reviewer_activity": (insights.reviewer_activity, insights.REVIEWER_ACTIVITY_SQL),
    "verified_share_by_category_month": (insights.verified_share_by_category_month,
                                         insights.VERIFIED_SHARE_BY_CATEGORY_MONTH_SQL),
    "monthly_rating_summary": (insights.monthly_rating_summary, insights.MONTHLY_RATING_SUMMARY_SQL),
    "review_text_length_by_category": (insights.review_text_length_by_category,
                                       insights.REVIEW_TEXT_LENGTH_BY_CATEGORY_SQL),
    "parse_event_bodies": (events.parse_event_bodies, events.PARSE_EVENT_BODIES_SQL),
    "landed_file_times": (events.landed_file_times, events.LANDED_FILE_TIMES_SQL),
    "event_reception_per_second": (events.event_reception_per_second,
                                   events.EVENT_RECEPTION_PER_SECOND_SQL),
    "events_after_mark": (events.events_after_mark, events.EVENTS_AFTER_MARK_SQL),
    "events_dropped_by_mark": (events.events_dropped_by_mark, events.EVENTS_DROPPED_BY_MARK_SQL),
    "dedupe_event_batch": (events.dedupe_event_batch, events.DEDUPE_EVENT_BATCH_SQL),
    "sentiment_batches": (scoring.sentiment_batches, scoring.SENTIMENT_BATCHES_SQL),
    "build_problem_prompts": (scoring.build_problem_prompts, scoring.BUILD_PROBLEM_PROMPTS_SQL),
    "capture_review_events": (streams.capture_review_events, streams.CAPTURE_REVIEW_EVENTS_SQL),
    "dedupe_event_stream": (streams.dedupe_event_stream, streams.DEDUPE_EVENT_STREAM_SQL),
    "event_volume_per_minute": (streams.event_volume_per_minute,
                                streams.EVENT_VOLUME_PER_MINUTE_SQL),
    "stream_category_summary": (streams.stream_category_summary,
                                streams.STREAM_CATEGORY_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, name, folder):
    plan, sql = CASES[name]
    where = data_dir(folder)
    assert_same_rows(plan(spark, where), duck(where, sql))
