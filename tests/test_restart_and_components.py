"""Session gaps, and components of long chains."""

from ledgerline.operators.components import connected_components, smallest_members
from ledgerline.plans.log_reports import client_sessions


def test_sessions_end_after_more_than_the_gap(spark):
    times = ["10:00:00.000000", "10:30:00.000000", "11:00:00.000001"]
    rows = [("c", f"2024-01-22T{t}", "/p") for t in times]
    sessions = client_sessions(spark.createDataFrame(rows, "clientIp string, time string, path string"))
    assert sorted(r.requests for r in sessions.collect()) == [1, 2]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in smallest_members(chain).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}
    links = spark.createDataFrame([("x", "1"), ("y", "1"), ("y", "2"), ("z", "2"), ("w", None)], "email string, phone string")
    groups = connected_components(links.select("email"), links, "email", "phone").collect()
    assert {tuple(r) for r in groups} == {("x", "x", 3), ("y", "x", 3), ("z", "x", 3), ("w", "w", 1)}
