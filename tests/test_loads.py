"""Jobs on the loaded table, over made-up extract files."""

import datetime as dt
from glob import glob

from partwright.plans.loads import emp_load_change_feed
from tests.helpers import batches_frame, lines_frame


def test_changes_are_one_file_per_extract(spark, scratch):
    records = [(b, n, f"{n}\tA\tCLERK\t\t2000-1-{n % 28 + 1}\t{b}.00\t\t10") for b in (1, 2, 3) for n in range(1, 60)]
    lines_frame(spark, records).write.parquet(f"{scratch}/emp_lines.parquet")
    day = dt.datetime(2024, 1, 1)
    batches_frame(spark, [(b, f"{b}.txt", day, day.replace(day=b)) for b in (1, 2, 3)]).write.parquet(f"{scratch}/emp_batches.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = emp_load_change_feed(spark, scratch, f"{scratch}/loaded")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert changes.groupBy("batch_id").count().sort("batch_id").collect() == [(1, 59), (2, 118), (3, 118)]
    assert len(glob(f"{scratch}/loaded_changes/batch_id=*/part-*")) == 3
