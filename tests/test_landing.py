"""Laws of landing, merging and streaming fetched estimates."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from areastats import schemas
from areastats.operators.cells import CELL_COLUMNS, latest_fetch
from areastats.operators import cells, merge
from areastats.operators.merge import merge_batch
from areastats.plans import history, landing
from areastats.streaming.landing import start_landing, stream_estimate_landing
from tests.conftest import data_root


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*CELL_COLUMNS).collect())


def fetch(survey, year, geoid, variable, estimate, moe, when):
    level = {1: "us", 2: "state", 5: "county"}.get(len(geoid), "tract")
    return (survey, year, level, geoid, f"Area {geoid}", variable.split("_")[0], variable,
            estimate, moe, when)


T0 = dt.datetime(2021, 1, 1, 12, 0)


def made_up_fetches(spark):
    # Made-up fetches: a repeat, a later revision, an annotation code and a
    # latest fetch whose value is suppressed.
    rows = [
        fetch("acs5", 2019, "01001", "B01001_001", 100.0, 5.0, T0),
        fetch("acs5", 2019, "01001", "B01001_001", 100.0, 5.0, T0),
        fetch("acs5", 2019, "01001", "B01001_001", 110.0, 6.0, T0 + dt.timedelta(days=40)),
        fetch("acs5", 2019, "01003", "B01001_001", -666666666.0, -222222222.0, T0),
        fetch("acs5", 2019, "01005", "B01001_001", 50.0, 1.0, T0),
        fetch("acs5", 2019, "01005", "B01001_001", None, None, T0 + dt.timedelta(days=70)),
        fetch("acs1", 2018, "01", "B19083_001", 0.45, 0.01, T0 + dt.timedelta(days=10)),
    ]
    return spark.createDataFrame(rows, schemas.ESTIMATES)


def test_latest_fetch_wins_and_codes_are_null(spark):
    got = {(r.geoid, r.variable): (r.estimate, r.moe)
           for r in latest_fetch(made_up_fetches(spark)).collect()}
    assert got[("01001", "B01001_001")] == (110.0, 6.0)
    assert got[("01003", "B01001_001")] == (None, None)
    assert got[("01005", "B01001_001")] == (None, None)
    assert len(got) == 4


def test_land_estimates_laws(spark, root_tiny):
    raw = spark.read.schema(schemas.ESTIMATES).parquet(f"{root_tiny}/acs_estimates.parquet")
    landed = latest_fetch(raw)
    keys = raw.select("survey", "year", "geoid", "variable").distinct().count()
    assert landed.count() == keys
    # an older fetch of an existing key changes nothing
    older = landed.limit(50).withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("estimate", F.lit(-1.0)).select(*raw.columns)
    assert rows_of(latest_fetch(raw.unionByName(older))) == rows_of(landed)
    # rerunning gives the same rows
    assert rows_of(latest_fetch(raw)) == rows_of(landed)


def test_land_estimates_writes_partitioned_and_idempotent(spark, root_tiny):
    out = tempfile.mkdtemp(prefix="landed-") + "/t"
    first_df = landing.land_estimates(spark, root_tiny, output=out)
    assert first_df.inputFiles()[0].split(out)[1].startswith("/survey=")
    first = rows_of(first_df)
    second = rows_of(landing.land_estimates(spark, root_tiny, output=out))
    assert first == second == rows_of(landing.land_estimates(spark, root_tiny))


def test_merge_any_split_equals_land(spark):
    raw = made_up_fetches(spark)
    expected = rows_of(latest_fetch(raw))
    for days in (5, 25):
        target = tempfile.mkdtemp(prefix="merge-") + "/t"
        cut = T0 + dt.timedelta(days=days)
        merge_batch(spark, raw.where(F.col("fetched_at") < cut), target)
        merge_batch(spark, raw.where(F.col("fetched_at") >= cut), target)
        got = spark.read.schema(schemas.ESTIMATES).parquet(target)
        assert rows_of(got) == expected, days
        # replaying a batch is a no-op
        merge_batch(spark, raw, target)
        assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == expected


def test_merge_job_meets_landed_rows(spark, root_tiny, monkeypatch):
    landed_before = []

    def merge_and_note(session, fetches, target):
        landed_before.append(merge.read_if_exists(session, target) is not None)
        merge_batch(session, fetches, target)

    monkeypatch.setattr(landing, "merge_batch", merge_and_note)
    merged = landing.merge_estimate_fetches(spark, root_tiny)
    landed = landing.land_estimates(spark, root_tiny)
    assert landed_before == [False, True]
    assert merged.count() == landed.count() and merged.exceptAll(landed).count() == 0


def test_second_merge_takes_new_fetches_of_an_old_time(spark):
    raw = made_up_fetches(spark)
    target = tempfile.mkdtemp(prefix="merge-again-") + "/t"
    half = raw.where(F.pmod(F.xxhash64("geoid", "variable", "fetched_at"), F.lit(2)) == 0)
    merge_batch(spark, half, target)
    merge_batch(spark, raw, target)
    assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == rows_of(latest_fetch(raw))


def test_stopped_merge_is_finished_by_the_next_one(spark, monkeypatch):
    raw = made_up_fetches(spark)
    target = tempfile.mkdtemp(prefix="merge-stop-") + "/t"
    old = raw.where(F.col("fetched_at") < T0 + dt.timedelta(days=5))
    merge_batch(spark, old, target)

    def stop(*_):
        raise RuntimeError("stopped before the overwrite")

    with monkeypatch.context() as patch:
        patch.setattr(merge, "write_landed", stop)
        with pytest.raises(RuntimeError):
            merge_batch(spark, raw, target)
    merge_batch(spark, old, target)
    assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == rows_of(latest_fetch(raw))


def test_stream_with_new_checkpoint_loses_nothing(spark):
    raw = made_up_fetches(spark)
    base = tempfile.mkdtemp(prefix="stream-new-")
    cut = T0 + dt.timedelta(days=5)
    for name, part in (("a", F.col("fetched_at") < cut), ("b", F.col("fetched_at") >= cut)):
        raw.where(part).write.parquet(f"{base}/{name}")
        start_landing(spark, f"{base}/{name}", f"{base}/t", f"{base}/checkpoint-{name}").awaitTermination()
    got = spark.read.schema(schemas.ESTIMATES).parquet(f"{base}/t")
    assert rows_of(got) == rows_of(latest_fetch(raw))


def test_merge_newest_first_order_still_keeps_latest(spark):
    raw = made_up_fetches(spark)
    target = tempfile.mkdtemp(prefix="merge-rev-") + "/t"
    cutoff = T0 + dt.timedelta(days=20)
    merge_batch(spark, raw.where(F.col("fetched_at") >= cutoff), target)
    merge_batch(spark, raw.where(F.col("fetched_at") < cutoff), target)
    assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == rows_of(latest_fetch(raw))


def test_stream_landing_resumes_from_checkpoint(spark):
    raw = made_up_fetches(spark)
    base = tempfile.mkdtemp(prefix="stream-")
    source, target, ckpt = f"{base}/in", f"{base}/landed", f"{base}/ckpt"
    late = raw.where(F.col("fetched_at") < T0 + dt.timedelta(days=5))
    early = raw.where(F.col("fetched_at") >= T0 + dt.timedelta(days=5))
    # newer fetches arrive first, older ones later
    early.write.mode("append").parquet(source)
    start_landing(spark, source, target, ckpt, files_per_batch=1).awaitTermination()
    late.write.mode("append").parquet(source)
    start_landing(spark, source, target, ckpt, files_per_batch=1).awaitTermination()
    # a restart with nothing new changes nothing
    start_landing(spark, source, target, ckpt).awaitTermination()
    got = spark.read.schema(schemas.ESTIMATES).parquet(target)
    assert rows_of(got) == rows_of(latest_fetch(raw))


def test_stream_job_equals_land(spark, root_tiny):
    assert rows_of(stream_estimate_landing(spark, root_tiny)) == \
        rows_of(landing.land_estimates(spark, root_tiny))


def test_refresh_resumes_after_saved_cutoff(spark, root_tiny):
    state = tempfile.mkdtemp(prefix="refresh-") + "/w"
    first = landing.refresh_changed_geographies(spark, root_tiny, state=state)
    assert first.count() > 0
    repeated = landing.refresh_changed_geographies(spark, root_tiny, state=state)
    assert repeated.count() == first.count()
    landing.confirm_refresh(spark, first, state)
    again = landing.refresh_changed_geographies(spark, root_tiny, state=state)
    assert again.count() == 0


def test_quality_report_laws(spark):
    df = data_root("odd")
    report = landing.estimate_quality_report(spark, df)
    assert report.where("keys > raw_rows - repeated_rows OR coded_estimates > null_estimates").count() == 0


def test_tasks_hold_a_bounded_number_of_fetches(spark, monkeypatch):
    """More fetches make more tasks, not larger ones, and none aggregates a whole scan."""
    raw = made_up_fetches(spark).crossJoin(spark.range(30)).withColumn("geoid", F.concat("geoid", "id")).drop("id")
    monkeypatch.setattr(cells, "TASK_ROWS", raw.count() // 12)
    parts = cells.all_current_cells(raw)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.rindex("Aggregate") < plan.index("rangepartitioning")
    assert parts.rdd.getNumPartitions() > 8
    assert rows_of(parts) == rows_of(latest_fetch(raw))
    assert history.versions_of(raw).rdd.getNumPartitions() > 8


def plans_of_writes(monkeypatch):
    """The plans by which landed tables are written from now on."""
    plans, write_landed = [], merge.write_landed

    def write_and_note(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_landed(df, path)

    monkeypatch.setattr(merge, "write_landed", write_and_note)
    return plans


def test_staged_cells_are_landed_without_a_shuffle(spark, monkeypatch):
    plans = plans_of_writes(monkeypatch)
    merge_batch(spark, made_up_fetches(spark), tempfile.mkdtemp(prefix="merge-once-") + "/t")
    assert plans and not any("Exchange" in plan for plan in plans)


def test_streamed_cells_are_landed_without_a_shuffle(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-once-")
    made_up_fetches(spark).write.parquet(f"{base}/in")
    plans = plans_of_writes(monkeypatch)
    start_landing(spark, f"{base}/in", f"{base}/t", f"{base}/checkpoint").awaitTermination()
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("merges", [1, 2])
def test_tasks_write_one_staged_file_each(spark, monkeypatch, merges):
    """However many fetches are staged, no task sorts more than a file of them."""
    raw = made_up_fetches(spark).crossJoin(spark.range(30)).withColumn("geoid", F.concat("geoid", "id")).drop("id")
    monkeypatch.setattr(cells, "TASK_ROWS", raw.count() // 40)
    cost, written, write_landed = spark.conf.get("spark.sql.files.openCostInBytes"), [], merge.write_landed

    def write_and_note(df, path):
        written.append((df.rdd.getNumPartitions(), len(df.inputFiles())))
        write_landed(df, path)

    monkeypatch.setattr(merge, "write_landed", write_and_note)
    target = tempfile.mkdtemp(prefix="merge-files-") + "/t"
    for _ in range(merges):
        merge_batch(spark, raw, target)
    assert len(written) == merges
    assert all(tasks == files > 16 for tasks, files in written)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
    assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == rows_of(latest_fetch(raw))
