"""What file streams ask of the cluster to list their files."""

from tierflow.streaming.ingest import ingest


def test_folders_are_listed_without_jobs(spark, tmp_path):
    for day in range(40):
        (tmp_path / f"in/{day:02d}").mkdir(parents=True)
        (tmp_path / f"in/{day:02d}/a.txt").write_text(f"{day}\n")
    name = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "32")
    try:
        query = ingest(spark, str(tmp_path / "in/*"), "text", str(tmp_path / "out"), str(tmp_path / "checkpoint"), reader_options={"recursiveFileLookup": "false"})
        assert spark.conf.get(name) == "32"
    finally:
        spark.conf.set(name, before)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1  # the one that writes
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40
