"""Plan shapes and the Bloom filter's guarantees."""

from __future__ import annotations

from pyspark.sql import functions as F

from epiclime.operators.membership import bloom_filter, bloom_parameters, build_bloom_sketch, might_contain
from epiclime.plans import reporting, seasonal, warehouse as wh


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_pipeline(spark, tiny):
    df = seasonal.seasonal_analysis(wh.weather_topic(spark, tiny), wh.disease_topic(spark, tiny))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_page_is_a_top_k(spark, tiny):
    text = plan_text(reporting.latest_results_job(spark, tiny))
    assert "TakeOrderedAndProject" in text


def test_weather_is_filtered_before_the_shuffle(spark, tiny):
    df = seasonal.weather_with_history_job(spark, tiny)
    text = plan_text(df)
    assert text.index("Exchange") < text.index("LeftSemi")


def test_bloom_filter_has_no_false_negatives_and_meets_its_target(spark):
    # Keys made up for the test.
    members = spark.range(2000).selectExpr("concat('member-', id) AS country")
    others = spark.range(4000).selectExpr("concat('other-', id) AS country")
    sketch = build_bloom_sketch(members)
    words, hashes = bloom_parameters(2000, 0.01)
    first = sketch.first()
    assert (first["num_words"], first["num_hashes"], first["num_items"]) == (words, hashes, 2000)
    found = might_contain(F.col("country"), sketch)
    assert members.where(found).count() == 2000
    false_positives = others.where(found).count()
    assert false_positives <= 0.02 * 4000
    # A filter too large for a constant is joined, and lets the same rows through.
    both = members.unionAll(others).unionAll(spark.sql("SELECT CAST(NULL AS STRING)"))
    for limit in (0, 1_000_000):
        joined = bloom_filter(members, constant_words=10, max_rows=limit)(both)
        assert joined.columns == ["country"] and sorted(joined.collect()) == sorted(both.where(found).collect())
