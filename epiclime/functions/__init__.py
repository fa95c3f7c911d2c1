"""Column expressions used by every job. All are native Spark expressions."""

from epiclime.functions.json import decode_json, encode_json, is_json_object, payload_text, utf8_text
from epiclime.functions.numeric import finite_or_zero, lenient_number, round_half_away
from epiclime.functions.scoring import humidity_level, weather_stress_index
from epiclime.functions.text import (
    fallback_label,
    normalise_country,
    pattern_match,
    point_label,
    wide_normalise,
    wide_trim,
    whole_text_match,
)
from epiclime.functions.time import (
    hour_bucket,
    iso_utc_text,
    parse_event_time,
    season_of,
    utc_date_text,
    utc_month,
)

__all__ = [
    "decode_json",
    "encode_json",
    "fallback_label",
    "finite_or_zero",
    "hour_bucket",
    "humidity_level",
    "is_json_object",
    "iso_utc_text",
    "lenient_number",
    "normalise_country",
    "parse_event_time",
    "pattern_match",
    "payload_text",
    "point_label",
    "round_half_away",
    "season_of",
    "utc_date_text",
    "utc_month",
    "utf8_text",
    "weather_stress_index",
    "whole_text_match",
    "wide_normalise",
    "wide_trim",
]
