"""Raw case lines and provider responses to messages, against plain-Python rules."""

from __future__ import annotations

import csv
import json
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest


def clean_line(file_name, line_no, line):
    """One case line by the feed's rules, or None when it is dropped."""
    if line_no == 0:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    fields = next(csv.reader([line])) if line else []
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 4:
        return None
    date = fields[2].strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
        return None
    try:
        day = datetime.strptime(date, "%Y-%m-%d").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    try:
        rate = float(fields[3].strip())
    except ValueError:
        rate = 0.0
    disease = re.search(r"landing/cases/([^/]+)/", file_name).group(1)
    return (file_name, line_no, fields[0].strip(), disease, rate, day)


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def flatten(resp, places):
    """A landed response by the weather feed's rules: ('ok', row) or ('reject', None)."""
    country = places.get((resp["lat"], resp["lon"]))
    body = resp["body"]
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if country is None or not isinstance(obj, dict):
        return "reject", None

    def get(path, kind):
        v = obj
        for p in path.split("."):
            v = v.get(p) if isinstance(v, dict) else None
        if kind == "int":
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    req = [get("main.temp", "num"), get("main.feels_like", "num"), get("main.humidity", "int"),
           get("main.pressure", "int"), get("wind.speed", "num"), get("clouds.all", "int")]
    if any(v is None for v in req):
        return "reject", None
    deg = get("wind.deg", "int")
    rain, snow = get("rain.1h", "num"), get("snow.1h", "num")
    t, fl, hum, pres, ws, cl = req
    return "ok", (resp["fetch_id"], country, t, fl, hum, pres, ws, 0 if deg is None else deg, cl,
                  0.0 if rain is None else rain, 0.0 if snow is None else snow, resp["fetched_at"])


def test_latest_page_for_a_country(spark, tiny):
    from epiclime.plans import reporting

    log = reporting.wh.result_log(spark, tiny)
    country = reporting.newest_value(log, "country")
    page = reporting.latest_results_for_country_job(spark, tiny, country=country.upper(), limit="7")
    rows = page.collect()
    assert 0 < len(rows) <= 7
    assert all(r["country"].lower() == country.strip().lower() for r in rows)
    assert reporting.latest_results_for_country_job(spark, tiny, country=" ALL ").count() == min(500, log.count())
