"""Loading several logs, or one log again, into the same warehouse."""

from __future__ import annotations

from pageflow.jobs import normalize
from pageflow.schemas import DEVICE_LOOKUP, PAGE_DIM, RAW_PAGEVIEW
from pageflow.sources.tables import table_path


def _log(spark, root, rows):
    """A made-up log of (id, url, created_at) with two pages that share the URL ``/a``."""
    spark.createDataFrame([(i, 1, url, "UA", "mobile", at, 5) for i, url, at in rows],
                          RAW_PAGEVIEW).write.parquet(table_path(root, "raw_pageview"))
    spark.createDataFrame([(1, "x", "/a", None), (2, "y", "/a", None)], PAGE_DIM).write.parquet(
        table_path(root, "page_dim"))
    spark.createDataFrame([(2, "mobile")], DEVICE_LOOKUP).write.parquet(
        table_path(root, "device_lookup"))
    return root


def test_normalising_two_logs_keeps_both(spark, warehouse):
    one = _log(spark, f"{warehouse}/one", [(1, "/a", "2025-09-01"), (2, "/b", "2025-09-01")])
    two = _log(spark, f"{warehouse}/two", [(3, "/b", "2025-09-02"), (4, "/c", "n/a"),
                                           (5, "/c", "2025-09-02")])
    wh = f"{warehouse}/wh"
    for root in (one, two, one, two):
        out = normalize.normalize_pageviews(spark, root, warehouse=wh)
    assert {r.id: (r.page_id, list(r.reasons)) for r in out.collect()} == {
        1: (1, []), 2: (3, []), 3: (3, []), 4: (None, ["created_at"]), 5: (4, [])}
    assert out.count() == 5


def test_late_urls_of_a_finished_day_get_the_next_ids(spark, warehouse):
    days = [(1, "/b", "2025-09-01"), (2, "/c", "2025-09-03")]
    one = _log(spark, f"{warehouse}/one", days)
    two = _log(spark, f"{warehouse}/two", [*days, (3, "/late", "2025-09-01"),
                                           (4, "/d", "2025-09-04")])
    wh = f"{warehouse}/wh"
    for root in (one, two, two):
        out = normalize.incremental_page_dim_by_day(spark, root, warehouse=wh)
    assert sorted((r.id, r.url_text, str(r.first_day)) for r in out.collect()) == [
        (1, "/a", "None"), (2, "/a", "None"), (3, "/b", "2025-09-01"), (4, "/c", "2025-09-03"),
        (5, "/late", "2025-09-01"), (6, "/d", "2025-09-04")]
