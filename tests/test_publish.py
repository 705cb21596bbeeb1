"""Publishing runs: manifests agree with the indicators and reruns switch
atomically to the newest committed run."""

import os
import tempfile

from pyspark.sql import functions as F

from areastats.plans import health, publish
from areastats.sources.sinks import latest_run, read_published, write_dataset


def test_regional_publication(spark, root_tiny):
    out = tempfile.mkdtemp(prefix="pub-") + "/regional"
    manifest = publish.publish_regional_indicators(spark, root_tiny, output=out)
    counts = {(r.indicator, r.state_code): r.rows for r in manifest.collect()}
    life = health.life_expectancy_by_race(spark, root_tiny)
    expected = {}
    for r in life.select("fips").collect():
        key = "us" if r.fips == "00000" else r.fips[:2]
        expected[key] = expected.get(key, 0) + 1
    assert {k[1]: v for k, v in counts.items() if k[0] == "life_expectancy_by_race"} == expected
    first = latest_run(spark, out)
    again = publish.publish_regional_indicators(spark, root_tiny, output=out)
    assert latest_run(spark, out) != first
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in manifest.collect())
    published = read_published(spark, out, "life_expectancy_by_race")
    assert published.count() == life.count()
    csv = spark.read.option("header", True).csv(
        f"{out}/runs/{latest_run(spark, out)}/csv/life_expectancy_by_race")
    assert csv.where(F.col("number") == "NA").count() == life.where("number IS NULL").count()


def test_locality_manifest_matches_indicators(spark, root_tiny):
    out = tempfile.mkdtemp(prefix="pub-") + "/locality"
    manifest = publish.publish_locality_indicators(spark, root_tiny, output=out)
    got = {(r.indicator, r.county_geoid): r.rows for r in manifest.collect()}
    for name, job in publish.LOCALITY_INDICATORS.items():
        df = job(spark, root_tiny)
        code = "geoid" if "geoid" in df.columns else "fips"
        for r in df.groupBy(F.substring(code, 1, 5).alias("c")).count().collect():
            assert got.pop((name, r.c)) == r["count"], name
    assert not got


def test_hot_partition_value_is_written_by_several_tasks(spark):
    """A county holding most rows is split at geography-code boundaries, so
    several tasks write its folder; every row is written once."""
    hot = [("51003", f"51003{i:06d}", float(i)) for i in range(4000)]
    cold = [(c, f"{c}000100", 1.0) for c in ("51029", "51065", "51079")]
    df = spark.createDataFrame(hot + cold, "county_geoid string, geoid string, estimate double")
    out = tempfile.mkdtemp(prefix="pub-") + "/hot"
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    # Without coalescing, the 8 test shuffle partitions behave like the many
    # advisory-sized partitions a large input gets.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_dataset(df, out, "county_geoid", ["geoid"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    files = [f for f in os.listdir(f"{out}/county_geoid=51003") if f.endswith(".parquet")]
    assert len(files) > 1
    back = spark.read.parquet(out)
    assert back.count() == len(hot) + len(cold)
    assert back.select("geoid").distinct().count() == len(hot) + len(cold)


def test_few_rows_in_many_folders_are_written_by_several_tasks(spark):
    df = spark.range(60).selectExpr("lpad(id, 5, '0') AS county_geoid", "lpad(id, 5, '0') AS geoid")
    out = tempfile.mkdtemp(prefix="pub-") + "/many"
    write_dataset(df, out, "county_geoid", ["geoid"])
    tasks = {name.split("-")[1] for _, _, names in os.walk(out) for name in names if name.startswith("part-")}
    assert len(tasks) > 1
    assert spark.read.parquet(out).count() == 60
