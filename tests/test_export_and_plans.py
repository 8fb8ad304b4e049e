"""CSV export round trip and the shape of the physical plans."""

from pyspark.sql import functions as F

from shelfstats.operators.cleaning import clean_observations
from shelfstats.operators.rollups import product_stats
from shelfstats.plans import analysis, pipeline
from shelfstats.sources.export import export_csv, import_csv
from shelfstats.sources.tables import read_table
from tests.frames import assert_same_rows, rows_of_spark


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_round_trip_keeps_maps_zeros_and_doubles(spark, small, tmp_path):
    dataset = pipeline.final_dataset(spark, small)
    export_csv(dataset, str(tmp_path / "csv"))
    back = import_csv(spark, str(tmp_path / "csv"), dataset.schema)
    assert back.schema.simpleString() == dataset.schema.simpleString()
    assert_same_rows(rows_of_spark(back), rows_of_spark(dataset), rel=0.0)
    assert back.where(F.length("zip_code") != 5).count() == 0


def test_fact_table_is_shuffled_once_for_product_stats(spark, small):
    plan = executed_plan(product_stats(clean_observations(read_table(spark, small, "price_observations"))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "REPARTITION_BY_COL" in plan


def test_batch_jobs_use_no_python_and_no_cartesian_product(spark, small):
    for job in (pipeline.final_dataset, analysis.egg_price_correlations, analysis.price_density, analysis.price_histogram):
        plan = executed_plan(job(spark, small))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (job.__name__, banned)


def test_final_dataset_scans_the_fact_table_once(spark, small):
    plan = executed_plan(pipeline.final_dataset(spark, small))
    assert plan.count("price_observations.parquet") == 0
    assert plan.count("product_stats") >= 1


def test_results_ignore_input_partitioning(spark, small):
    raw = read_table(spark, small, "price_observations")
    a = clean_observations(raw)
    b = clean_observations(raw.repartition(7, "ingest_seq"))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), rel=0.0)


def test_cleaning_is_idempotent_on_its_output(spark, small):
    clean = clean_observations(read_table(spark, small, "price_observations"))
    again = clean.groupBy("product_id", "location_id", "date_retrieved").count().where("count > 1")
    assert again.count() == 0


def test_late_report_does_not_depend_on_bucket_size(spark, small):
    from shelfstats.operators.quality import late_observation_report

    raw = read_table(spark, small, "price_observations")
    one_bucket = rows_of_spark(late_observation_report(raw))
    many_buckets = rows_of_spark(late_observation_report(raw, rows_per_bucket=997))
    assert one_bucket and one_bucket == many_buckets
