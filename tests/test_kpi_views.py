"""KPI views read the tables when they are used, all at one clock."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from quayside.plans import warehouse
from quayside.sources.tables import PORT_CALLS


def test_views_show_added_rows(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="views-") + "/tables"
    shutil.copytree(small_dir, folder)
    os.chmod(folder, 0o755)  # the tables may come from a folder that cannot be written
    calls = spark.read.schema(PORT_CALLS).parquet(f"{folder}/port_calls.parquet").collect()
    shutil.move(f"{folder}/port_calls.parquet", f"{folder}/first.parquet")
    spark.createDataFrame(calls, PORT_CALLS).write.parquet(f"{folder}/port_calls.parquet")
    for name, df in warehouse.kpi_views(spark, folder, "2026-03-01 00:00:00").items():
        df.createOrReplaceTempView(name)
    total = lambda: spark.sql("SELECT sum(total_calls) FROM call_counts").first()[0]
    before = total()
    late = dt.datetime(2026, 2, 28, 22)  # made up: a call of two hours at the clock
    spark.createDataFrame([(10 ** 9, "1", "new", late, None, late)], PORT_CALLS).write.mode("append").parquet(
        f"{folder}/port_calls.parquet")
    for name in ("call_counts", "port_times"):
        spark.sql(f"REFRESH TABLE {name}")
    assert total() == before + 1
    assert spark.sql("SELECT hours FROM port_times WHERE mmsi = '1'").first()[0] == 2.0
