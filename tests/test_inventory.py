"""The inventory of published reports, on folders that the test fills."""

import datetime
import os

import pytest

from wordtally.session import run_folder
from wordtally.sources import parquet
from wordtally.sources.inventory import report_files


def test_reports_are_listed_with_sizes_and_rows(spark):
    root, day = run_folder(spark, "test-inventory"), datetime.date(2026, 1, 5)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "word string, count bigint")
    parquet.publish(rows, f"{root}/my news+x", "word_count_all", day)
    parquet.publish(rows.where("false"), f"{root}/my news+x", "word_count", day)
    parquet.publish(rows.repartition(3), f"{root}/blog", "word_count_all", day, single_file=False)
    parquet.stage(rows, f"{root}/blog", "word_count", day)  # never published
    rows.write.parquet(f"{root}/blog/other")
    found = {(r.folder, r.file_name): r for r in report_files(spark, root).collect()}
    assert {key: (r.prefix, r.run_date, r.n_rows) for key, r in found.items()} == {
        ("my news+x", "word_count_all_20260105.parquet"): ("word_count_all", day, 3),
        ("my news+x", "word_count_20260105.parquet"): ("word_count", day, 0),
        ("blog", "word_count_all_20260105.parquet"): ("word_count_all", day, 3)}
    folder = root.removeprefix("file:")
    assert found["my news+x", "word_count_20260105.parquet"].size_bytes == os.path.getsize(f"{folder}/my news+x/word_count_20260105.parquet")


def test_many_reports_are_published_by_one_write(spark):
    root, days = run_folder(spark, "test-publish-many"), [datetime.date(2026, 1, d) for d in range(1, 31)]
    places = {i: (("my news+x", "blog=1%")[i % 2], "word_count", day) for i, day in enumerate(days)}
    rows = spark.createDataFrame([(i, f"w{k}", k) for i in places for k in range(i + 1)], "report_id long, word string, count bigint")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("publish-many", "")
    published = parquet.publish_reports(rows, root, places)
    assert len(tracker.getJobIdsForGroup("publish-many")) < len(places) / 5
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(os.listdir(root.removeprefix("file:"))) == ["blog=1%", "my news+x"]
    for i, path in enumerate(published):
        assert os.path.isfile(path.removeprefix("file:"))
    found = {(r.folder, r.run_date): r.n_rows for r in report_files(spark, root).collect()}
    assert found == {(folder, day): i + 1 for i, (folder, _, day) in places.items()}
    assert spark.read.parquet(published[2]).orderBy("word").collect() == [("w0", 0), ("w1", 1), ("w2", 2)]
    with pytest.raises(parquet.PublishError):
        parquet.publish_reports(rows.where("report_id > 0"), root, places)
