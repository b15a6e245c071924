"""Entry points ``(spark, folder) -> DataFrame`` for the chain's queries.

Each reads the tables it needs from ``folder`` (one ``<table>.parquet`` per
table) with their declared schemas and returns the lazy result of one
operator.  Nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.functions.keys import broadcast_if_small
from boxoffice.operators import audience as AU
from boxoffice.operators import audit as A
from boxoffice.operators import changes as C
from boxoffice.operators import estimates as E
from boxoffice.operators import history as H
from boxoffice.operators import mark_model as MM
from boxoffice.operators import programme as P
from boxoffice.operators import recommend as RC
from boxoffice.operators import reports as R
from boxoffice.operators import sales as SA
from boxoffice.operators import seating as SE
from boxoffice.operators import summary as SU
from boxoffice.operators import uploads as U
from boxoffice.operators import validation as V
from boxoffice.operators import visits as VI
from boxoffice.operators.checked_changes import outcome_columns
from boxoffice.plans import jobs as J
from boxoffice.plans import month_end as M
from boxoffice.plans import ticket_book as B
from boxoffice.plans import ticket_files as TF
from boxoffice.plans import workspace as W
from boxoffice.sources.tables import load_catalog, scan_table as _scan, table_path

# The as-of date used by the date rules of the stored snapshot.
AS_OF = dt.date(2025, 1, 1)


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Names of customers holding two or more ticket rows (namesakes merge)."""
    return R.repeat_customers(load_catalog(spark, folder))


def repeat_customers_by_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Names of customers who attended two or more different screenings."""
    return R.repeat_customers(load_catalog(spark, folder), unit="sessions")


def underage_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct name and age of customers holding a ticket for a film above their age."""
    return R.underage_viewers(load_catalog(spark, folder))


def underage_ticket_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row sold to a customer younger than the film's minimum age."""
    return R.underage_ticket_sales(load_catalog(spark, folder))


def film_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review mark per film title, 0 without reviews, highest first."""
    return R.film_ratings(load_catalog(spark, folder))


def vip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names of customers holding a ticket for a screening in a VIP hall."""
    return R.vip_customers(load_catalog(spark, folder))


def multi_cinema_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen at venues of two or more distinct venue names, with that count."""
    return R.multi_cinema_customers(load_catalog(spark, folder))


def multi_city_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen at venues in two or more cities, with the number of cities."""
    return R.multi_city_customers(load_catalog(spark, folder))


def film_in_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """Venue name and film title of every screening, duplicates kept."""
    return R.film_in_cinema(load_catalog(spark, folder))


def customer_without_age(spark: SparkSession, folder: str) -> DataFrame:
    """The customer list without the age column."""
    return R.customer_without_age(load_catalog(spark, folder))


def hall_in_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """Halls of each venue with number and class; venues without halls are absent."""
    return R.hall_in_cinema(load_catalog(spark, folder))


def daily_cinema_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and tickets sold per venue and purchase day."""
    return SA.daily_cinema_revenue(load_catalog(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, tickets and active venues per city."""
    return SA.city_revenue(load_catalog(spark, folder))


def film_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings, tickets, revenue and distinct customers per film."""
    return SA.film_attendance(load_catalog(spark, folder))


def screening_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and distinct seats sold against hall capacity for every screening."""
    return SA.screening_occupancy(load_catalog(spark, folder))


def oversold_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings that sold more distinct seats than their hall holds."""
    return SA.oversold_screenings(load_catalog(spark, folder))


def double_booked_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Seats of a screening sold to two or more ticket ids."""
    return SA.double_booked_seats(load_catalog(spark, folder))


def reviews_without_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose author holds no ticket for any screening of the film."""
    return SA.reviews_without_ticket(load_catalog(spark, folder))


def top_films_per_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling films of each venue, ties included."""
    return SA.top_films_per_cinema(load_catalog(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, spend and first and last purchase day per customer."""
    return SA.customer_spend(load_catalog(spark, folder))


def film_mark_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of reviews per film and mark."""
    return SA.film_mark_distribution(load_catalog(spark, folder))


def revenue_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and tickets per film genre."""
    return SA.revenue_by_genre(load_catalog(spark, folder))


def hall_load_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings, tickets sold, seats offered and seat load per hall and hour of day."""
    return SA.hall_load_by_hour(load_catalog(spark, folder))


def ticket_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """The venue of every ticket, looked up for all tickets in one join."""
    return SA.ticket_cinema(load_catalog(spark, folder))


def cinema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and ticket count per venue, recomputed from the tickets, by venue id."""
    return SU.cinema_summary(load_catalog(spark, folder))


def seed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A zero revenue and zero ticket row for every venue."""
    return SU.seed_summary(load_catalog(spark, folder)["cinemas"])


def summary_after_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals after adding the feed's new sales to the snapshot totals."""
    return SU.summary_after(load_catalog(spark, folder), ops=(C.INSERT,))


def summary_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals after the feed's updates, moving price and count when a ticket changes venue."""
    return SU.summary_after(load_catalog(spark, folder), ops=(C.UPDATE,))


def summary_after_updates_price_only(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals after the feed's updates, booking only the price difference at the new venue."""
    return SU.summary_after(load_catalog(spark, folder), ops=(C.UPDATE,), on_update="price_only")


def summary_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals after removing the feed's refunded tickets."""
    return SU.summary_after(load_catalog(spark, folder), ops=(C.DELETE,))


def summary_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Venue totals after the whole change feed: sales, refunds, price fixes and moves."""
    return SU.summary_after(load_catalog(spark, folder))


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Venues whose totals, kept as the per-row triggers kept them, differ from recomputed totals."""
    return J.summary_drift_report(spark, load_catalog(spark, folder), _run(spark, "summary_drift"))


def moved_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket updates that move a ticket to a screening at another venue."""
    return SU.moved_tickets(load_catalog(spark, folder))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored ticket row and column, read with the declared schema."""
    return _scan(spark, table_path(folder, "tickets"), "tickets")


def dedupe_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed with re-delivered copies of a change dropped."""
    return C.dedupe_changes(load_catalog(spark, folder)["ticket_changes"])


def screen_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct change marked allowed or not for the role that made it."""
    db = load_catalog(spark, folder)
    feed = C.dedupe_changes(db["ticket_changes"])
    return C.screen_changes(feed, db["role_grants"]).select("change_id", "role", "op", "allowed")


def insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tickets with the feed's new sales appended, and one INSERT change per row."""
    db = load_catalog(spark, folder)
    return J.insert_rows(
        spark, db["tickets"], C.feed_inserts(db["ticket_changes"]), _run(spark, "insert_rows"), **_changed_by(db)
    )


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tickets with every price of 270 corrected to 1000, and one UPDATE change per row."""
    db = load_catalog(spark, folder)
    return J.update_where(
        spark, db["tickets"], F.col("price") == 270, {"price": F.lit(1000)}, _run(spark, "update_where"), **_changed_by(db)
    )


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tickets without void and negative sales (price 0 or less)."""
    db = load_catalog(spark, folder)
    return J.delete_where(spark, db["tickets"], F.col("price") <= 0, _run(spark, "delete_where"), **_changed_by(db))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in columns declared not NULL, across the stored tables."""
    return V.check_not_null(load_catalog(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated values of the table keys."""
    return V.check_primary_key(load_catalog(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows naming a parent id that does not exist."""
    return V.check_foreign_keys(load_catalog(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Hall numbers, film durations and review marks outside their ranges."""
    return V.check_ranges(load_catalog(spark, folder))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Hall classes and film genres outside their value lists."""
    return V.check_enums(load_catalog(spark, folder))


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release and purchase dates before 1900, and purchases after the as-of date."""
    return V.check_dates(load_catalog(spark, folder), as_of=AS_OF)


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their character limits, trailing spaces aside."""
    return V.check_lengths(load_catalog(spark, folder))


def check_parent_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Films a purge of invalid durations would remove while screenings or reviews use them."""
    return V.check_invalid_film_removal(load_catalog(spark, folder))


def validate_batch_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every row-local rule violation of the stored tables, in one pass per table."""
    return V.validate_batch_rules(load_catalog(spark, folder), as_of=AS_OF)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table, column and rule, with each table's row count."""
    return V.validation_report(load_catalog(spark, folder), as_of=AS_OF)


def ticket_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Appends one time and operation row per distinct ticket change to the log, and returns the log."""
    changes = load_catalog(spark, folder)["ticket_changes"]
    return J.append_ticket_log(spark, C.dedupe_changes(changes), W.join(_run(spark, "ticket_audit_log"), "ticket_log"))


def audit_log_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged ticket changes per calendar day and operation."""
    return A.audit_log_daily_counts(load_catalog(spark, folder)["ticket_changes"])


def check_feed_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose before-image does not match the ticket as it stood."""
    db = load_catalog(spark, folder)
    return A.check_feed_continuity(db["tickets"], db["ticket_changes"])


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines converted to ticket types, with the values that failed to convert."""
    return U.conform(load_catalog(spark, folder)["ticket_uploads"])


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Converted upload lines split into accepted and rejected, with the failed rules."""
    db = load_catalog(spark, folder)
    return J.validate_batch(
        spark, db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"], _run(spark, "validate_batch"), as_of=AS_OF
    )


def _run(spark: SparkSession, job: str) -> str:
    return W.run_dir(spark, job)


def _changed_by(db: Mapping[str, DataFrame]) -> dict:
    """Who makes new changes, and the highest change id that the feed uses already."""
    last = db["ticket_changes"].agg(F.max("change_id")).first()[0]
    return {"role": "cashier", "last_change_id": last or 0}


def ingest_ticket_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads upload lines into tickets, quarantining bad lines; returns the appended rows."""
    db = load_catalog(spark, folder)
    return J.ingest_ticket_uploads(
        spark, db["ticket_uploads"], db["tickets"], db["viewers"], db["screenings"],
        _run(spark, "ingest_ticket_uploads"), as_of=AS_OF, **_changed_by(db),
    )


def load_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the stored tables with every rule applied and reports counts per table."""
    return J.load_catalog_tables(spark, folder, _run(spark, "load_catalog_tables"), as_of=AS_OF)


def apply_ticket_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the allowed changes: new ticket table, venue totals and audit log."""
    return J.apply_ticket_changes(spark, load_catalog(spark, folder), _run(spark, "apply_ticket_changes"))


def publish_for_role(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the viewer and cashier extracts of the tables each may read, with a manifest."""
    return J.publish_extracts(spark, load_catalog(spark, folder), ("viewer", "cashier"), _run(spark, "publish_for_role"))


def box_office_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run of the reports and views, each written, with a manifest of row counts."""
    return J.box_office_reports(spark, load_catalog(spark, folder), _run(spark, "box_office_reports"))


def add_cinemas(spark: SparkSession, folder: str) -> DataFrame:
    """Adds every venue row as a new batch, giving each accepted venue a zero summary row."""
    return J.add_cinemas(spark, load_catalog(spark, folder)["cinemas"], _run(spark, "add_cinemas"))


def approx_distinct_viewers_per_cinema(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per venue, from HyperLogLog sketches."""
    return E.approx_distinct_viewers_per_cinema(load_catalog(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile ticket price per venue."""
    return E.approx_price_quantiles(load_catalog(spark, folder))


def approx_top_films(spark: SparkSession, folder: str) -> DataFrame:
    """Films selling at least one percent of all tickets."""
    return E.approx_top_films(load_catalog(spark, folder))


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five unseen films for every customer, from ALS on review marks."""
    return RC.film_recommendations(load_catalog(spark, folder), _run(spark, "film_recommendations"))


def review_mark_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted mark of every review with text, from a model trained on in-range marks."""
    return MM.review_mark_prediction(load_catalog(spark, folder)["reviews"])


def clashing_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings that overlap in the same hall."""
    return P.clashing_screenings(load_catalog(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who buy again within 90 days."""
    return AU.customer_retention(load_catalog(spark, folder)["tickets"], as_of=AS_OF)


def films_seen_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each film, the ten other films that most of its customers saw."""
    return AU.films_seen_together(load_catalog(spark, folder))


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every ticket, with the changes that began and ended it."""
    db = load_catalog(spark, folder)
    return H.ticket_history(db["tickets"], db["ticket_changes"], db["role_grants"])


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket changes per venue made before the purchase date or more than three days after it."""
    return H.late_change_report(load_catalog(spark, folder))


def lookup_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Which ticket ids of the upload files are sold already, and at which venue."""
    db = load_catalog(spark, folder)
    return U.lookup_tickets(db, U.conform(db["ticket_uploads"]))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closes each month of the change feed and returns every venue's totals at its end."""
    return M.close_months(spark, load_catalog(spark, folder), _run(spark, "month_end_close"))


def apply_checked_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Takes the change feed into a new ticket book under all ticket rules; every change with the rules it broke."""
    return B.take_in(spark, load_catalog(spark, folder), _run(spark, "ticket_book"), AS_OF).select(*outcome_columns())


def correct_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """Corrects tickets priced 270 to 1000, rewriting only the files that hold one; returns the new table."""
    out = _run(spark, "ticket_files")
    TF.create(spark, load_catalog(spark, folder)["tickets"], out)
    return TF.update_where(spark, out, F.col("price") == 270, {"price": F.lit(1000)})


def booking_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many days ahead each venue's tickets are bought, to time price cuts."""
    return SE.booking_lead_times(load_catalog(spark, folder))


def reseat_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Free seats for tickets whose seat is sold twice or doesn't exist.

    Writes the tickets with their new places, and those to refund as no seat was left.
    """
    db, run = load_catalog(spark, folder), _run(spark, "reseat_tickets")
    moved = W.stage(SE.reseat_tickets(db), W.join(run, "moved"))
    W.write(SE.with_new_places(db["tickets"], moved), W.join(run, "tickets"))
    W.write(moved.where("new_place IS NULL").select("id_session", "id_ticket"), W.join(run, "refunds"))
    return moved


def regulars_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of several cinemas after the change feed, from visit counts kept current instead of all tickets."""
    db, run = load_catalog(spark, folder), _run(spark, "regulars_after_changes")
    counts = W.stage(VI.visit_counts(db), W.join(run, "before"))
    allowed = C.screen_changes(C.dedupe_changes(db["ticket_changes"]), db["role_grants"]).where("allowed")
    latest = W.stage(C.latest_per_ticket(allowed), W.join(run, "outcomes"))
    gone = db["tickets"].join(broadcast_if_small(latest.select("id_ticket")), "id_ticket", "left_semi")
    counts = VI.replace_visits(db, counts, gone, latest.where("NOT deleted").select("row.*"))
    return VI.regulars_of_several_cinemas(db, W.stage(counts, W.join(run, "after")))
