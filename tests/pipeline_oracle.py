"""A plain-Python statement of the topic pipeline, row by row, for comparison.

Deliberately naive: it loads a topic into memory and loops. Only for the
small test tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?"
)


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        t = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micros)
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * (int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0))
    return (t - timedelta(minutes=offset)).replace(tzinfo=timezone.utc)


def season(t):
    m = t.month
    return "Winter" if m in (12, 1, 2) else "Spring" if m in (3, 4, 5) else "Summer" if m in (6, 7, 8) else "Autumn"


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def _widened(v):
    i = _integer(v)
    return None if i is None else float(i)


def _text(v):
    return v if isinstance(v, str) else None


def messages(path):
    """One dict per distinct (topic, partition, offset) with a non-blank payload."""
    seen = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        text = r["value"].decode("utf-8", "replace")
        if _BLANK.fullmatch(text):
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        seen[key] = (r, obj if isinstance(obj, dict) else {})
    return seen.values()


def weather_clean(path):
    out = []
    for r, o in messages(path):
        country = _text(o.get("country"))
        t = parse_time(_text(o.get("event_time")))
        if country is None or t is None:
            continue
        out.append(
            {
                "partition": r["partition"],
                "offset": r["offset"],
                "timestamp": r["timestamp"],
                "country": country.strip(" ").lower(),
                "temperature": _number(o.get("temperature")),
                "feels_like": _number(o.get("feels_like")),
                "humidity": _widened(o.get("humidity")),
                "pressure": _widened(o.get("pressure")),
                "wind_speed": _number(o.get("wind_speed")),
                "cloudiness": _widened(o.get("cloudiness")),
                "event_time": t,
                "season": season(t),
            }
        )
    return out


def disease_history(path):
    out = []
    for r, o in messages(path):
        country = _text(o.get("country"))
        t = parse_time(_text(o.get("event_time")))
        if country is None or t is None or country.strip(" ") == "":
            continue
        out.append(
            {
                "country": country.strip(" ").lower(),
                "disease": _text(o.get("disease")),
                "infection_rate": _number(o.get("infection_rate")),
                "season": season(t),
            }
        )
    return out


def _mean(values):
    vals = [float(v) for v in values if v is not None]
    if not vals:
        return None
    return math.fsum(vals) / len(vals) if not any(math.isnan(v) for v in vals) else float("nan")


def disease_profile(history):
    groups = defaultdict(list)
    for h in history:
        groups[(h["country"], h["season"], h["disease"])].append(h["infection_rate"])
    return {k: _mean(v) for k, v in groups.items()}


MEASURES = ["temperature", "feels_like", "humidity", "wind_speed", "pressure", "cloudiness"]


def weather_profile(rows, key=lambda r: (r["country"], r["season"])):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return {k: [_mean(r[m] for r in g) for m in MEASURES] for k, g in groups.items()}


def _lt(a, b):
    return a is not None and not math.isnan(a) and a < b


def level(h):
    return "Low" if _lt(h, 40) else "Medium" if _lt(h, 60) else "High"


def stress(t, h, w):
    windy = w is not None and (math.isnan(w) or w > 5)
    return int(_lt(t, 10)) + int(_lt(h, 40)) + int(windy)


def seasonal_rows(profile, means):
    """(…keys, country, season, disease, rate, six means, level, stress) rows of the join."""
    by_cs = defaultdict(list)
    for (c, s, d), rate in profile.items():
        by_cs[(c, s)].append((d, rate))
    out = []
    for key, m in means.items():
        *extra, c, s = key
        for d, rate in by_cs.get((c, s), []):
            out.append((*extra, c, s, d, rate, *m, level(m[2]), stress(m[0], m[2], m[3])))
    return out


def seasonal_analysis(weather_path, disease_path):
    return seasonal_rows(disease_profile(disease_history(disease_path)), weather_profile(weather_clean(weather_path)))


def hourly_seasonal_analysis(weather_path, disease_path):
    profile = disease_profile(disease_history(disease_path))
    countries = {c for c, _, _ in profile}

    def hour(r):
        ts = r["timestamp"]
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        return (int(ts.timestamp() // 3600), r["country"], r["season"])

    rows = [r for r in weather_clean(weather_path) if r["country"] in countries]
    return seasonal_rows(profile, weather_profile(rows, hour))
