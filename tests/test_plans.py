"""Physical plans: pruned scans, no Cartesian products, Python only where intended."""

from filing_analytics.plans import classification, tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_reads_only_needed_columns(spark, small_dir):
    p = plan_text(tables.derive_table_keys(spark, small_dir))
    assert "ReadSchema: struct<_id:string>" in p


def test_pending_filter_pushed_to_scan(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/table_docs.parquet").where("state = 0").select("_id")
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,0)]" in plan_text(docs)


def test_vocabulary_join_is_broadcast(spark, small_dir):
    p = plan_text(classification.residual_terms(spark, small_dir))
    assert "BroadcastHashJoin" in p


def test_collection_scan_pushes_projection_and_predicate(spark, small_dir):
    from pyspark.sql import functions as F

    from filing_analytics.sources import files

    df = files.scan_collection(spark, f"{small_dir}/table_docs.parquet", ["_id", "title"], F.col("state") == 0)
    p = plan_text(df)
    assert "ReadSchema: struct<_id:string,title:string,state:int>" in p
    assert "EqualTo(state,0)" in p
    assert df.count() == spark.read.parquet(f"{small_dir}/table_docs.parquet").where("state = 0").count()
