"""Alerts on made-up articles and target lists."""

import datetime

from wordtally.session import run_folder
from wordtally.streaming.alerts import TargetAlerts


def test_each_article_alerts_once_per_list(spark):
    lists = spark.createDataFrame([("pair", "Asia"), ("pair", "t he"), ("pair", "asia"), ("one", "cat"), ("none", "!"), ("none", None)], "list_id string, word string")
    at = lambda hour: datetime.datetime(2026, 1, 1, hour)
    batch = lambda *rows: spark.createDataFrame([(i, at(hour), f"t{hour}", text) for i, hour, text in rows], "article_id long, ingested_at timestamp, title string, description string")
    batches = [batch((1, 1, "the asiapacific"), (2, 1, "Asia, the cat"), (2, 1, "Asia, the cat"), (3, 1, None)),
               batch((1, 3, "the asiapacific Asia"), (1, 2, "asia the"), (2, 3, "asia the cat")), batch((1, 4, "asia the cat"))]
    alerts = TargetAlerts(run_folder(spark, "test-alerts"), lists, compact_every=1)
    for number, rows in enumerate(batches):
        alerts(rows, number)
        alerts(rows, number)  # a batch that runs again after a stop
    found = sorted((r.list_id, r.article_id, r.alerted_at.hour, r.title) for r in alerts.alerts(spark).collect())
    assert found == [("one", 1, 4, "t4"), ("one", 2, 1, "t1"), ("pair", 1, 2, "t2"), ("pair", 2, 1, "t1")]
