"""Estimated infection rates against a plain computation, on rows made up for the test, and on the tables."""

from __future__ import annotations

import math
import random

import pytest

from epiclime.operators.estimates import BAND_DEGREES, LEVELS, PRIOR_RATES, estimated_rates
from epiclime.plans import surveillance

WEATHER = "country string, season string, avg_temperature double"
PROFILE = "country string, season string, disease string, avg_infection_rate double"


def finite(x):
    return x is not None and math.isfinite(x)


def made_up_profiles():
    rng = random.Random(11)
    countries, seasons = [f"c{i}" for i in range(12)], ["Summer", "Winter", None]
    weather = [(c, s, rng.choice([rng.uniform(-20, 35), None, float("nan")])) for c in [*countries, "", None] for s in seasons]
    rates = [(c, s, d) for c in [*countries[4:], "no weather"] for s in seasons for d in ("flu", "Flu", "dengue", None)]
    rates = [(*key, rng.choice([rng.uniform(0, 50)] * 4 + [None, float("nan"), float("inf")])) for key in rates if rng.random() < 0.7]
    return weather, rates


def plain_estimates(weather, rates):
    def group(country, season, disease):
        warmth = {(c, s): t for c, s, t in weather if c}.get((country, season))
        band = math.floor(warmth / BAND_DEGREES) if finite(warmth) and disease is not None else None
        return {"kind": disease and disease.lower(), "season": season, "band": band}

    known = [(c, group(c, s, d), r) for c, s, d, r in rates if finite(r)]
    out = {}
    for country, season, _ in weather:
        for disease in {d for _, _, d, _ in rates if d is not None} if country else ():
            own, estimate = group(country, season, disease), None
            for keys in LEVELS:
                others = [r for c, g, r in known if c != country and all(g[k] == own[k] for k in keys)]
                if keys and estimate is not None:
                    estimate = (sum(others) + PRIOR_RATES * estimate) / (len(others) + PRIOR_RATES)
                elif not keys and others:
                    estimate = sum(others) / len(others)
            out[country, season, disease] = estimate
    return out


def found(spark, weather, rates):
    rows = estimated_rates(spark.createDataFrame(weather, WEATHER), spark.createDataFrame(rates, PROFILE)).collect()
    estimates = {(r.country, r.season, r.disease): r.estimated_rate for r in rows}
    assert len(estimates) == len(rows)
    return estimates


def test_estimates_equal_a_plain_computation(spark):
    weather, rates = made_up_profiles()
    estimates = found(spark, weather, rates)
    assert estimates == {k: pytest.approx(v) for k, v in plain_estimates(weather, rates).items()}


def test_own_rates_never_enter(spark):
    weather, rates = made_up_profiles()
    # A rate so large that it would leave its mark if it were added and taken off again.
    rates.append(("c1", "Summer", "flu", 1e300))
    before = found(spark, weather, rates)
    after = found(spark, weather, [r for r in rates if r[0] != "c1"])
    assert all(finite(v) for v in before.values())
    assert all(v == pytest.approx(before[k]) for k, v in after.items() if k[0] == "c1")


def test_no_other_country_has_a_rate(spark):
    estimates = found(spark, [("a", "Summer", 20.0), ("b", "Summer", 20.0)], [("a", "Summer", "flu", 3.0)])
    assert estimates == {("a", "Summer", "flu"): None, ("b", "Summer", "flu"): 3.0}


def test_estimates_are_nearer_than_the_mean(spark, small):
    rows = [r for r in surveillance.estimated_rates_job(spark, small).collect() if finite(r.reported_rate)]
    mean = sum(r.reported_rate for r in rows) / len(rows)
    error = sum((r.estimated_rate - r.reported_rate) ** 2 for r in rows)
    assert len(rows) >= 100 and error <= 0.8**2 * sum((mean - r.reported_rate) ** 2 for r in rows)
