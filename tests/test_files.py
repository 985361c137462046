"""File sinks round-trip their rows exactly."""

from tillstar.plans.cleaning import clean_feed
from tillstar.sources import landing

from tests.feeds import listing_frame


def test_header_check_names_the_problem(spark):
    listing = listing_frame(spark, [("a.csv", "2024-01-01 00:00:00")])
    swapped = listing.selectExpr("path", "'b.csv' AS file_name", "size_bytes", "modified_at",
                                 "replace(header, 'First_name,Last_name', 'Last_name,First_name') AS header")
    wrong = listing.selectExpr("path", "'c.csv' AS file_name", "size_bytes", "modified_at",
                               "replace(header, 'Email', 'Mail') AS header")
    got = {r.file_name: r.problem for r in landing.header_check(listing.union(swapped).union(wrong)).collect()}
    assert got == {"b.csv": "order", "c.csv": "names"}
