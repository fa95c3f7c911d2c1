"""The summary of the result log, outbreaks and lost country names, against plain statements of their rules."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from epiclime.operators import log_summary, reports
from epiclime.operators.country_names import name_mismatches
from epiclime.operators.outbreaks import outbreak_periods
from epiclime.plans import warehouse as wh
from epiclime.streaming.summaries import SummaryWriter, update_summary
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module", params=["tiny", "odd"])
def log(request, spark):
    return wh.result_log(spark, request.getfixturevalue(request.param)).cache()


def test_the_summary_alone_gives_every_store_wide_figure(log):
    summary = log_summary.summarise_log(log).cache()
    country = reports.country_list(log).first()[0]
    pairs = [
        (log_summary.kpis(summary), reports.kpi_summary(log)),
        (log_summary.country_map(summary), reports.country_map_summary(log)),
        (reports.country_list(summary), reports.country_list(log)),
        (log_summary.ranking(summary, "country"), reports.infection_by_country(log)),
        (log_summary.ranking(summary, "disease"), reports.infection_by_disease(log)),
        (log_summary.ranking(summary, "disease", country), reports.infection_by_disease(log, country)),
        (log_summary.label_counts(summary, "humidity_level"), reports.humidity_distribution(log)),
        (log_summary.season_share(summary), reports.season_share(log)),
    ]
    for found, expected in pairs:
        assert found.columns == expected.columns
        assert_same_rows(found.collect(), expected.collect())


def test_only_new_rows_are_added_to_the_summary(log, spark, tmp_path):
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    whole = log_summary.summarise_log(log).collect()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    for n in range(3):
        log.where(part == n).write.mode("append").parquet(path)
        assert update_summary(spark, path, out).agg(F.sum("log_rows")).first()[0] == log.where(part <= n).count()
    # Nothing new: the summary stays as it is.
    assert_same_rows(update_summary(spark, path, out).collect(), whole)


def test_a_repeated_update_counts_once(log, tmp_path):
    writer, half = SummaryWriter(str(tmp_path / "summary")), F.pmod(F.xxhash64("doc_id"), F.lit(2))
    writer(log.where(half == 0), 0)
    for _ in range(2):
        writer(log.where(half == 1), 1)
    assert_same_rows(writer.latest.collect(), log_summary.summarise_log(log).collect())


def test_outbreaks_equal_a_walk_over_the_months(spark):
    rng = random.Random(21)
    seasons = ["Winter", "Winter", *["Spring"] * 3, *["Summer"] * 3, *["Autumn"] * 3, "Winter"]
    rows = []
    for country, disease in (("a", "flu"), ("a", None), ("b", "flu")):
        for number in range(12 * 2010, 12 * 2020):
            for _ in range(rng.choice([0, 1, 1, 2])):
                rate = rng.choice([1.0, 1.1, 1.2, 1.3]) * (3 if rng.random() < 0.08 or number % 50 in (10, 11) else 1)
                rows.append((country, disease, number, rng.choice([rate] * 20 + [None, float("nan"), float("inf")])))
    given = [(c, d, seasons[n % 12], r, datetime(n // 12, n % 12 + 1, rng.randrange(1, 28), tzinfo=timezone.utc)) for c, d, n, r in rows]
    history = spark.createDataFrame(given, "country string, disease string, season string, infection_rate double, event_time timestamp")

    months = defaultdict(list)
    for country, disease, number, rate in rows:
        if rate is not None and abs(rate) < 1e9:
            months[country, disease, number].append(rate)
    rates = {key: statistics.fmean(values) for key, values in months.items()}
    elevated = {}
    for (country, disease, number), rate in rates.items():
        earlier = [r for (c, d, n), r in rates.items() if (c, d) == (country, disease) and n <= number - 6 and seasons[n % 12] == seasons[number % 12]]
        if len(earlier) >= 6 and rate > statistics.fmean(earlier) + 2 * statistics.stdev(earlier) + 1e-6:
            elevated[country, disease, number] = statistics.fmean(earlier)
    expected = []
    for country, disease, number in elevated:
        if (country, disease, number - 1) not in elevated:
            last = number
            while (country, disease, last + 1) in elevated:
                last += 1
            run = [(country, disease, n) for n in range(number, last + 1)]
            dates = [datetime(n // 12, n % 12 + 1, 1).date() for n in (number, last)]
            expected.append((country, disease, *dates, sum(len(months[m]) for m in run), max(rates[m] for m in run), elevated[run[0]]))
    found = outbreak_periods(history)
    assert_same_rows(found.collect(), expected)
    assert any(e[2] != e[3] for e in expected)


def test_names_mean_the_location_with_the_same_words(spark):
    locations = spark.createDataFrame([("Congo, Republic of", 0.0), ("Côte d'Ivoire", 0.0), ("Chad", 0.0), ("Of Republic Congo", 0.0), ("--", 0.0)], "country string, lat double")
    topic = spark.createDataFrame([(c,) for c in ["chad", "\tchad", "republic of congo", "republic of congo", "cote d'ivoire", "ivoire, d côte", "", None, "-", "chad chad"]], "country string")
    found = name_mismatches({"weather": topic, "map": topic.limit(2)}, locations)
    assert set(map(tuple, found.collect())) == {
        ("map", "\tchad", 1, "Chad"), ("weather", "\tchad", 1, "Chad"), ("weather", "-", 1, None), ("weather", "chad chad", 1, None),
        ("weather", "cote d'ivoire", 1, None), ("weather", "ivoire, d côte", 1, "Côte d'Ivoire"), ("weather", "republic of congo", 2, "Congo, Republic of"),
    }


def test_jobs_over_a_folder(spark, odd):
    from epiclime.plans import surveillance

    names = surveillance.country_name_mismatches_job(spark, odd).collect()
    polled = {r[0].strip(" ").lower() for r in spark.read.parquet(os.path.join(odd, "locations.parquet")).select("country").collect()}
    assert names and not {r["name"] for r in names} & polled
    assert surveillance.outbreak_periods_job(spark, odd).columns[:3] == ["country", "disease", "first_month"]
