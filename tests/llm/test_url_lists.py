from datetime import datetime, timedelta

from layerflow.llm.url_lists import judge_captures, validity_intervals

START = datetime(2025, 1, 1)


def day(n):
    return START + timedelta(days=n)


# invented list histories and captures
CHANGES = [("bad", False, "example.com", True, day(10)), ("bad", False, "example.com", True, day(12)),
           ("bad", False, "example.com", False, day(100)), ("bad", False, "example.com", True, day(400)),
           ("good", True, "example.com/docs", True, day(0)), ("good", True, "www.other.example", True, day(20)),
           ("bad", False, "www.other.example", True, day(5)), ("bad", False, None, True, day(5)),
           ("bad", False, "void.example", True, None), ("bad", False, "brief.example", True, day(7)),
           ("bad", False, "brief.example", False, day(7))]
CAPTURES = [(1, "http://a.EXAMPLE.com:80/x?y=1", day(9)), (2, "http://a.example.com/x", day(10)),
            (3, "http://example.com/x", day(99)), (4, "http://example.com/x", day(100)), (5, "https://example.com", day(800)),
            (6, "http://example.com/docs/a.html", day(50)), (7, "http://notexample.com/", day(50)),
            (8, "http://www.other.example/", day(6)), (9, "http://www.other.example/", day(21)), (10, None, day(50)),
            (11, "no url", day(50)), (12, "http://example.com/", None), (13, "http://brief.example/", day(8)),
            (13, "http://brief.example/", day(8)), (None, "http://example.com", day(11))]


def test_entries_of_the_fetch_time_decide(spark):
    changes = spark.createDataFrame(CHANGES, "list_name string, allows boolean, entry string, active boolean, changed_at timestamp")
    captures = spark.createDataFrame(CAPTURES, "page_id long, url string, fetched_at timestamp")
    assert validity_intervals(changes).filter("entry = 'example.com'").count() == 2
    rows = judge_captures(captures, changes).collect()
    assert len(rows) == len(CAPTURES)
    assert {r.page_id for r in rows if r.blocked} == {2, 3, 5, 8, None}
    assert {r.page_id for r in rows if r.list_name == "good"} == {6, 9}
    assert judge_captures(captures.limit(0), changes).count() == 0
    assert judge_captures(captures, changes.limit(0)).filter("blocked").count() == 0


def test_long_hosts_and_deep_paths_are_looked_up(spark):
    """Invented entries of ten host labels and seven directories."""
    host, path = "a.b.c.d.e.f.g.h.site.example", "site.example/1/2/3/4/5/6/7"
    changes = spark.createDataFrame([("bad", False, host, True, day(0)), ("bad", False, path, True, day(0))],
                                    "list_name string, allows boolean, entry string, active boolean, changed_at timestamp")
    urls = [f"http://{host}/", f"http://x.{host}/y", f"http://{path}", f"http://{path}/8/9?z", "http://b.c.d.e.f.g.h.site.example/",
            "http://site.example/1/2/3/4/5/6/8"]
    captures = spark.createDataFrame([(i, u, day(1)) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id: r.entry for r in judge_captures(captures, changes).collect() if r.blocked} == {
        0: host, 1: host, 2: path, 3: path}
