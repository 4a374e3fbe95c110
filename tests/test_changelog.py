"""The streaming changelog: retried batches replace themselves, the latest row per key wins."""

import os

from basketflow.streaming import changelog


def test_latest_row_wins_and_retries_are_idempotent(spark, scratch):
    out = os.path.join(scratch, "log")
    write = changelog.batch_writer(out)
    schema = "user_id bigint, interactions bigint"
    write(spark.createDataFrame([(1, 2), (2, 5)], schema), 0)
    write(spark.createDataFrame([(1, 3)], schema), 1)
    write(spark.createDataFrame([(1, 3)], schema), 1)
    write(spark.createDataFrame([(3, 1), (1, 4)], schema), 2)
    current = {r.user_id: r.interactions for r in changelog.current_rows(spark, out, ["user_id"]).collect()}
    assert current == {1: 4, 2: 5, 3: 1}
    compacted = changelog.compact(spark, out, ["user_id"], os.path.join(scratch, "compact"))
    again = {r.user_id: r.interactions for r in changelog.current_rows(spark, compacted, ["user_id"]).collect()}
    assert again == current
