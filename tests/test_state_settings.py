"""The state of continuous queries, whatever the session is set to."""

from __future__ import annotations

import json
from pathlib import Path

from martlane import session
from martlane.streaming import pipelines


def test_state_has_few_partitions_and_the_session_keeps_its_settings(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = pipelines.stream_folder(spark, f"{scratch}/in", "id long").dropDuplicates(["id"])
        pipelines.run_to_end(pipelines.file_sink(rows, f"{scratch}/out", f"{scratch}/checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    used = json.loads(Path(f"{scratch}/checkpoint/offsets/0").read_text().split("\n")[1])["conf"]
    most = max(session.MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    assert int(used["spark.sql.shuffle.partitions"]) == most
    assert spark.read.parquet(f"{scratch}/out").count() == 5
