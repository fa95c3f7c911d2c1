"""Fixed schemas applied on read. Nothing is inferred and every field is nullable."""

from pyspark.sql import types as T

# Landed message envelope: one row per message of a topic.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of one message: landed copies share it.
MESSAGE_ID = ["topic", "partition", "offset"]

# Weather topic payload, all eleven fields.
WEATHER_EVENT = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("cloudiness", T.IntegerType()),
        T.StructField("rain_1h", T.DoubleType()),
        T.StructField("snow_1h", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# The narrower weather payload the enrichment reads.
WEATHER_ENRICHMENT_EVENT = T.StructType(
    [f for f in WEATHER_EVENT.fields if f.name not in ("wind_deg", "rain_1h", "snow_1h")]
)

# Disease topic payload.
DISEASE_EVENT = T.StructType(
    [
        T.StructField("disease", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("infection_rate", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Weather provider response body: only the paths the feed reads.
PROVIDER_BODY = T.StructType(
    [
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("pressure", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "wind",
            T.StructType(
                [T.StructField("speed", T.DoubleType()), T.StructField("deg", T.IntegerType())]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("snow", T.StructType([T.StructField("1h", T.DoubleType())])),
    ]
)

LANDED_RESPONSE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CASE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed columns of the result log, in order (the store's id comes first when present).
RESULT_MEASURES = [
    "avg_infection_rate",
    "avg_temperature",
    "avg_feels_like",
    "avg_humidity",
    "avg_wind_speed",
    "avg_pressure",
    "avg_cloudiness",
]

RESULT = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("disease", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in RESULT_MEASURES],
        T.StructField("humidity_level", T.StringType()),
        T.StructField("weather_stress_index", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RESULT_COLUMNS = [f.name for f in RESULT.fields]
LOG_COLUMNS = ["doc_id", *RESULT_COLUMNS]

# Weather means of one (country, season) group, in output order.
WEATHER_MEANS = [
    ("avg_temperature", "temperature"),
    ("avg_feels_like", "feels_like"),
    ("avg_humidity", "humidity"),
    ("avg_wind_speed", "wind_speed"),
    ("avg_pressure", "pressure"),
    ("avg_cloudiness", "cloudiness"),
]

CLEAN_WEATHER_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "country",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "cloudiness",
    "event_time",
    "season",
]

FEED_WEATHER_COLUMNS = [
    "fetch_id",
    "country",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "cloudiness",
    "rain_1h",
    "snow_1h",
    "event_time",
]

CASE_EVENT_COLUMNS = ["file_name", "line_no", "country", "disease", "infection_rate", "event_time"]
