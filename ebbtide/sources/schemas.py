"""Declared schemas, keys, time columns and allowed values of every table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` text (usable before a session exists)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    time_column: str | None = None
    required: tuple[str, ...] = field(default_factory=tuple)


CUSTOMERS = TableSpec(
    "customers",
    _schema("customer_id STRING, signup_date DATE, country STRING, "
            "acquisition_channel STRING, plan STRING"),
    key="customer_id",
)
PRODUCTS = TableSpec(
    "products", _schema("product_id STRING, category STRING, price DOUBLE"), key="product_id")
PURCHASES = TableSpec(
    "purchases",
    _schema("order_id STRING, customer_id STRING, order_date TIMESTAMP_NTZ, product_id STRING, "
            "quantity INT, amount DOUBLE, discount DOUBLE, status STRING"),
    key="order_id", time_column="order_date",
)
INTERACTIONS = TableSpec(
    "interactions",
    _schema("interaction_id STRING, customer_id STRING, event_time TIMESTAMP_NTZ, "
            "event_type STRING, channel STRING"),
    key="interaction_id", time_column="event_time",
)
SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    _schema("ticket_id STRING, customer_id STRING, created_at TIMESTAMP_NTZ, category STRING"),
    key="ticket_id", time_column="created_at",
)
STREAM_MESSAGES = TableSpec(
    "stream_messages",
    _schema("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, "
            "key STRING, value STRING"),
    key="offset", time_column="timestamp",
)
PREDICTIONS = TableSpec(
    "predictions",
    _schema("prediction_id BIGINT, customer_id STRING, model_version STRING, "
            "churn_probability DOUBLE, predicted_clv DOUBLE, prediction_date DATE"),
    key="prediction_id",
)
CUSTOMER_SEGMENTS = TableSpec(
    "customer_segments", _schema("customer_id STRING, segment STRING, as_of DATE"),
    key="customer_id")
CUSTOMER_EXPLANATIONS = TableSpec(
    "customer_explanations",
    _schema("customer_id STRING, model_version STRING, prediction_date DATE, "
            "top_drivers_json STRING"),
    key="customer_id",
)
MODEL_RUNS = TableSpec(
    "model_runs",
    _schema("run_id BIGINT, model_name STRING, model_version STRING, "
            "trained_at TIMESTAMP_NTZ, metrics_json STRING"),
    key="run_id",
)
DRIFT_REPORTS = TableSpec(
    "drift_reports",
    _schema("report_id BIGINT, report_date DATE, model_name STRING, kind STRING, "
            "metric_name STRING, psi DOUBLE, severity STRING, reference_mean DOUBLE, "
            "current_mean DOUBLE"),
    key="report_id",
)

RAW_TABLES = (CUSTOMERS, PRODUCTS, PURCHASES, INTERACTIONS, SUPPORT_TICKETS)
EVENT_TABLES = (PURCHASES, INTERACTIONS, SUPPORT_TICKETS)
STORED_TABLES = (PREDICTIONS, CUSTOMER_SEGMENTS, CUSTOMER_EXPLANATIONS, MODEL_RUNS, DRIFT_REPORTS)
ALL_TABLES = {spec.name: spec for spec in (*RAW_TABLES, STREAM_MESSAGES, *STORED_TABLES)}

# Allowed values of the enumerated columns, compared exactly.
ACQUISITION_CHANNELS = ("organic", "paid_search", "social", "affiliate", "email", "referral")
PLANS = ("bronze", "silver", "gold")
ORDER_STATUSES = ("completed", "refunded", "cancelled")
EVENT_TYPES = ("login", "page_view", "add_to_cart", "email_open", "email_click")
INTERACTION_CHANNELS = ("web", "mobile_app", "email")
TICKET_CATEGORIES = ("billing", "shipping", "product_issue", "cancellation_request", "general")

ALLOWED_VALUES = {
    ("customers", "acquisition_channel"): ACQUISITION_CHANNELS,
    ("customers", "plan"): PLANS,
    ("purchases", "status"): ORDER_STATUSES,
    ("interactions", "event_type"): EVENT_TYPES,
    ("interactions", "channel"): INTERACTION_CHANNELS,
    ("support_tickets", "category"): TICKET_CATEGORIES,
}

COMPLETED = "completed"

# Stream topics and the tables they feed.
TOPIC_TABLES = {"orders": PURCHASES, "interactions": INTERACTIONS, "support-tickets": SUPPORT_TICKETS}
