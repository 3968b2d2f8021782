"""Declared schemas and column vocabularies of the traffic domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 model inputs, in the fixed order the classifier expects.
MODEL_FEATURES = [
    "pages_viewed",
    "time_on_site",
    "engagement_score",
    "bot_score",
    "requests_per_ip",
    "requests_per_session",
    "hour_of_day",
    "is_weekend",
    "is_business_hours",
    "seconds_since_last_request",
    "avg_time_per_page",
    "is_bounce",
    "error_count",
    "bot_indicator_user_agent",
    "bot_indicator_high_freq",
    "bot_indicator_fast_requests",
]

# The three traffic classes, in the order reports and the confusion matrix use.
TRAFFIC_CLASSES = ["Bot", "Normal", "High-Value"]

# Column aliases accepted on load; the first name present in a file wins (case-sensitive).
COLUMN_ALIASES = {
    "traffic_type": ["traffic_type", "TrafficType", "type", "label", "class"],
    "ip_address": ["ip_address", "client_ip", "IP", "ip", "source_ip"],
    "country": ["country", "Country", "geo_country", "location"],
}

BOT_INDICATORS = ["bot_indicator_user_agent", "bot_indicator_high_freq", "bot_indicator_fast_requests"]

# Score inputs that the cleaning step coerces to double.
SCORE_INPUTS = ["bot_score", "requests_per_ip", "error_count", *BOT_INDICATORS]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, ..."`` with flat types only."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TRAFFIC_LOG_SCHEMA = _struct(
    "row_seq bigint, log_id string, ts timestamp, ip_address string, country string, "
    "campaign_source string, traffic_type string, conversion_flag string, lead_score double, "
    "pages_viewed bigint, time_on_site double, engagement_score double, bot_score double, "
    "requests_per_ip bigint, requests_per_session bigint, hour_of_day int, is_weekend int, "
    "is_business_hours int, seconds_since_last_request double, avg_time_per_page double, "
    "is_bounce int, error_count bigint, bot_indicator_user_agent int, bot_indicator_high_freq int, "
    "bot_indicator_fast_requests int, session_id string, user_agent string, device_type string"
)

CLEAN_TRAFFIC_LOG_SCHEMA = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name in SCORE_INPUTS else f.dataType, True)
    for f in TRAFFIC_LOG_SCHEMA.fields
])

WEB_REQUESTS_SCHEMA = _struct(
    "request_id string, ts timestamp, received_at timestamp, ip_address string, method string, "
    "path string, status int, bytes_sent bigint, user_agent string, referrer string"
)

REQUEST_SIGNALS_SCHEMA = _struct(
    "signal_id bigint, request_id string, measured_at timestamp, engagement_score double, bot_score double"
)

SCAN_TARGETS_SCHEMA = _struct(
    "scan_id bigint, ip_address string, requested_at timestamp, requested_by string"
)

PREDICT_REQUESTS_SCHEMA = _struct(
    "request_id bigint, received_at timestamp, source string, body string"
)

TABLE_SCHEMAS = {
    "traffic_log": TRAFFIC_LOG_SCHEMA,
    "web_requests": WEB_REQUESTS_SCHEMA,
    "request_signals": REQUEST_SIGNALS_SCHEMA,
    "scan_targets": SCAN_TARGETS_SCHEMA,
    "predict_requests": PREDICT_REQUESTS_SCHEMA,
}
