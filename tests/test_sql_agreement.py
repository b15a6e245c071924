"""Each query against SQL stating what it returns, run by DuckDB over the same tables.

The tables under test are the small generated snapshot and a copy with NULLs,
repeated rows and repeated keys, where three-valued logic and duplicate
handling matter most.
"""

from __future__ import annotations

import os

import pytest

from boxoffice.operators import audience as AU
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import history as H
from boxoffice.operators import programme as P
from boxoffice.operators import reports as R
from boxoffice.operators import sales as SA
from boxoffice.operators import seating as SE
from boxoffice.operators import summary as SU
from boxoffice.operators import uploads as U
from boxoffice.operators import validation as V
from boxoffice.operators import visits as VI
from boxoffice.plans import jobs as J
from boxoffice.plans import month_end as M
from boxoffice.plans import queries as Q
from boxoffice.plans import streams as ST
from boxoffice.streaming import feed as STF
from boxoffice.streaming import totals as STT
from tables_for_tests import duck_rows, rows_of

BATCH = [
    ("cinema_summary", Q.cinema_summary, SU.CINEMA_SUMMARY_SQL),
    ("daily_cinema_revenue", Q.daily_cinema_revenue, SA.DAILY_CINEMA_REVENUE_SQL),
    ("city_revenue", Q.city_revenue, SA.CITY_REVENUE_SQL),
    ("film_attendance", Q.film_attendance, SA.FILM_ATTENDANCE_SQL),
    ("screening_occupancy", Q.screening_occupancy, SA.SCREENING_OCCUPANCY_SQL),
    ("oversold_screenings", Q.oversold_screenings, SA.OVERSOLD_SCREENINGS_SQL),
    ("double_booked_seats", Q.double_booked_seats, SA.DOUBLE_BOOKED_SEATS_SQL),
    ("reviews_without_ticket", Q.reviews_without_ticket, SA.REVIEWS_WITHOUT_TICKET_SQL),
    ("underage_ticket_sales", Q.underage_ticket_sales, R.UNDERAGE_TICKET_SALES_SQL),
    ("top_films_per_cinema", Q.top_films_per_cinema, SA.TOP_FILMS_PER_CINEMA_SQL),
    ("customer_spend", Q.customer_spend, SA.CUSTOMER_SPEND_SQL),
    ("film_mark_distribution", Q.film_mark_distribution, SA.FILM_MARK_DISTRIBUTION_SQL),
    ("revenue_by_genre", Q.revenue_by_genre, SA.REVENUE_BY_GENRE_SQL),
    ("repeat_customers", Q.repeat_customers, R.REPEAT_CUSTOMERS_SQL),
    ("repeat_customers_by_sessions", Q.repeat_customers_by_sessions, R.REPEAT_CUSTOMERS_BY_SESSIONS_SQL),
    ("underage_viewers", Q.underage_viewers, R.UNDERAGE_VIEWERS_SQL),
    ("film_ratings", Q.film_ratings, R.FILM_RATINGS_SQL),
    ("vip_customers", Q.vip_customers, R.VIP_CUSTOMERS_SQL),
    ("multi_cinema_customers", Q.multi_cinema_customers, R.MULTI_CINEMA_CUSTOMERS_SQL),
    ("multi_city_customers", Q.multi_city_customers, R.MULTI_CITY_CUSTOMERS_SQL),
    ("film_in_cinema", Q.film_in_cinema, R.FILM_IN_CINEMA_SQL),
    ("customer_without_age", Q.customer_without_age, R.CUSTOMER_WITHOUT_AGE_SQL),
    ("hall_in_cinema", Q.hall_in_cinema, R.HALL_IN_CINEMA_SQL),
    ("ticket_cinema", Q.ticket_cinema, SA.TICKET_CINEMA_SQL),
    ("hall_load_by_hour", Q.hall_load_by_hour, SA.HALL_LOAD_BY_HOUR_SQL),
    ("seed_summary", Q.seed_summary, SU.SEED_SUMMARY_SQL),
    ("summary_after_inserts", Q.summary_after_inserts, SU.SUMMARY_AFTER_INSERTS_SQL),
    ("summary_after_updates", Q.summary_after_updates, SU.SUMMARY_AFTER_UPDATES_SQL),
    ("summary_after_updates_price_only", Q.summary_after_updates_price_only, SU.SUMMARY_AFTER_UPDATES_PRICE_ONLY_SQL),
    ("summary_after_deletes", Q.summary_after_deletes, SU.SUMMARY_AFTER_DELETES_SQL),
    ("summary_after_changes", Q.summary_after_changes, SU.SUMMARY_AFTER_CHANGES_SQL),
    ("moved_tickets", Q.moved_tickets, SU.MOVED_TICKETS_SQL),
    ("dedupe_change_feed", Q.dedupe_change_feed, C.DEDUPE_CHANGE_FEED_SQL),
    ("screen_changes", Q.screen_changes, C.SCREEN_CHANGES_SQL),
    ("insert_rows", Q.insert_rows, C.INSERT_ROWS_SQL),
    ("update_where", Q.update_where, C.UPDATE_WHERE_SQL),
    ("delete_where", Q.delete_where, C.DELETE_WHERE_SQL),
    ("check_not_null", Q.check_not_null, V.CHECK_NOT_NULL_SQL),
    ("check_primary_key", Q.check_primary_key, V.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_keys", Q.check_foreign_keys, V.CHECK_FOREIGN_KEYS_SQL),
    ("check_ranges", Q.check_ranges, V.CHECK_RANGES_SQL),
    ("check_enums", Q.check_enums, V.CHECK_ENUMS_SQL),
    ("check_dates", Q.check_dates, V.CHECK_DATES_SQL),
    ("check_lengths", Q.check_lengths, V.CHECK_LENGTHS_SQL),
    ("check_parent_removal", Q.check_parent_removal, V.CHECK_PARENT_REMOVAL_SQL),
    ("validate_batch_rules", Q.validate_batch_rules, V.VALIDATE_BATCH_RULES_SQL),
    ("validation_report", Q.validation_report, V.VALIDATION_REPORT_SQL),
    ("ticket_audit_log", Q.ticket_audit_log, A.TICKET_AUDIT_LOG_SQL),
    ("audit_log_daily_counts", Q.audit_log_daily_counts, A.AUDIT_LOG_DAILY_COUNTS_SQL),
    ("check_feed_continuity", Q.check_feed_continuity, A.CHECK_FEED_CONTINUITY_SQL),
    ("conform_table", Q.conform_table, U.CONFORM_TABLE_SQL),
    ("validate_batch", Q.validate_batch, U.VALIDATE_BATCH_SQL),
    ("ingest_ticket_uploads", Q.ingest_ticket_uploads, U.INGEST_TICKET_UPLOADS_SQL),
    ("apply_ticket_changes", Q.apply_ticket_changes, C.APPLY_TICKET_CHANGES_SQL),
    ("summary_drift", Q.summary_drift, SU.SUMMARY_DRIFT_SQL),
    ("load_catalog_tables", Q.load_catalog_tables, J.LOAD_CATALOG_TABLES_SQL),
    ("add_cinemas", Q.add_cinemas, J.ADD_CINEMAS_SQL),
    ("publish_for_role", Q.publish_for_role, J.PUBLISH_FOR_ROLE_SQL),
    ("clashing_screenings", Q.clashing_screenings, P.CLASHING_SCREENINGS_SQL),
    ("customer_retention", Q.customer_retention, AU.CUSTOMER_RETENTION_SQL),
    ("films_seen_together", Q.films_seen_together, AU.FILMS_SEEN_TOGETHER_SQL),
    ("ticket_history", Q.ticket_history, H.TICKET_HISTORY_SQL),
    ("late_change_report", Q.late_change_report, H.LATE_CHANGE_REPORT_SQL),
    ("lookup_tickets", Q.lookup_tickets, U.LOOKUP_TICKETS_SQL),
    ("month_end_close", Q.month_end_close, M.MONTH_END_CLOSE_SQL),
    ("correct_ticket_files", Q.correct_ticket_files, C.UPDATE_WHERE_SQL),
    ("box_office_reports", Q.box_office_reports, J.BOX_OFFICE_REPORTS_SQL),
    ("booking_lead_times", Q.booking_lead_times, SE.BOOKING_LEAD_TIMES_SQL),
    ("reseat_tickets", Q.reseat_tickets, SE.RESEAT_TICKETS_SQL),
    ("regulars_after_changes", Q.regulars_after_changes, VI.REGULARS_AFTER_CHANGES_SQL),
]

STREAMS = [
    ("stream_cinema_summary", ST.stream_cinema_summary, SU.SUMMARY_AFTER_CHANGES_SQL),
    ("stream_ticket_audit_log", ST.stream_ticket_audit_log, A.TICKET_AUDIT_LOG_SQL),
    ("stream_ticket_snapshot", ST.stream_ticket_snapshot, C.APPLY_ALL_CHANGES_SQL),
    ("stream_screened_changes", ST.stream_screened_changes, C.SCREEN_CHANGES_SQL),
    ("stream_validated_uploads", ST.stream_validated_uploads, U.INGEST_TICKET_UPLOADS_SQL),
    ("stream_hourly_cinema_revenue", ST.stream_hourly_cinema_revenue, STT.HOURLY_CINEMA_REVENUE_SQL),
    ("stream_underage_alerts", ST.stream_underage_alerts, STF.UNDERAGE_ALERTS_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _check(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    df = fn(spark, path)
    got = df.collect()
    columns, expected = duck_rows(path, sql)
    assert df.columns == columns
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", BATCH, ids=[b[0] for b in BATCH])
def test_batch_query_matches_sql(spark, data_root, folder, name, fn, sql):
    _check(spark, data_root, folder, fn, sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_matches_batch_sql(spark, data_root, folder, name, fn, sql):
    _check(spark, data_root, folder, fn, sql)


def test_flagship_query_at_larger_scale(spark, sf001):
    _check(spark, os.path.dirname(sf001), os.path.basename(sf001), Q.cinema_summary, SU.CINEMA_SUMMARY_SQL)


def test_film_ratings_keeps_its_order(spark, sf0001):
    got = [tuple(r) for r in Q.film_ratings(spark, sf0001).collect()]
    marks = [m for _, m in got]
    assert marks == sorted(marks, reverse=True)


def test_cinema_summary_is_ordered_by_venue(spark, odd):
    ids = [r.id_cinema for r in Q.cinema_summary(spark, odd).collect()]
    assert ids == sorted(ids)
