"""Streams end where the batch jobs end, whatever the arrival order."""

import os
import time
from mixcredit.plans.attribution import standard_table
from mixcredit.sources.tables import Tables
from mixcredit.streaming import spend
from tests.golden import frames


def _write_files(frames, folder):
    """Write each frame as its own file, in order, so file times follow the list."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        part = f"{folder}/_part{i}"
        df.coalesce(1).write.mode("overwrite").parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/file{i:03d}.parquet")
        time.sleep(1.1)


def _triggers(out):
    return [n for n in os.listdir(f"{out}/checkpoint/commits") if not n.startswith(".")]


def test_a_spend_table_of_several_files_takes_one_trigger(spark, tmp_path):
    frames(spark)["spending"].repartition(3).write.parquet(f"{tmp_path}/spending.parquet")
    spend.stream_spend_totals(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(_triggers(tmp_path / "out")) == 1
