"""The ingest stream on files that the test lands; their records are made up for it."""

import os

from wordtally.session import run_folder
from wordtally.streaming.ingest import start_ingest


def test_many_small_files_share_a_batch_up_to_its_bytes(spark):
    root = run_folder(spark, "test-ingest")
    landing = f"{root}/landing".removeprefix("file:")
    os.makedirs(landing)
    for i in range(12):
        with open(f"{landing}/{i:02d}.jsonl", "w") as file:
            file.write(f'{{"title": "t{i}", "description": "d"}}\n')
    size = os.path.getsize(f"{landing}/00.jsonl")
    for name, limit, batches in (("whole", 1 << 30, 1), ("cut", 7 * size, 2)):
        query, sink = start_ingest(spark, landing, f"{root}/{name}", f"{root}/{name}-checkpoint", bytes_per_batch=limit)
        query.processAllAvailable()
        query.stop()
        assert len(sink.records.committed(spark)) == batches
        assert sorted(r.title for r in sink.read_records(spark).collect()) == sorted(f"t{i}" for i in range(12))
