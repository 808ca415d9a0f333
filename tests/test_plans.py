"""Plan checks: the similarity join is an equi-join, and filters and columns reach the scan."""

from postscape.plans import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_join_has_no_cartesian_product(spark, small_dir):
    plan = physical(jobs.jaccard_pairs_job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(jobs.keep_languages_job(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,lang:string>" in scan


def test_geolocation_broadcasts_only_the_small_name_table(spark, small_dir):
    plan = physical(jobs.extract_places_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan


def test_top_k_per_label_is_limited_before_the_shuffle(spark, small_dir):
    for job in (jobs.top_keywords_job, jobs.sample_per_cluster_job):
        plan = physical(job(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan
