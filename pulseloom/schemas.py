"""Explicit schemas for the library's input tables. Schemas are never inferred.

Columns named ``*_ms`` and ``time_stamp`` hold epoch milliseconds. ``time_stamp`` is event time from the
band's clock and may be wrong; arrival order is ``received_ms``, then the row's id.
"""

REQUESTS = "request_id bigint, collector string, received_ms bigint, body string"

EDGE_MESSAGES = "message_id bigint, gateway string, topic string, received_ms bigint, payload string"

TOPIC_MESSAGES = "message_id bigint, topic string, received_ms bigint, payload string"

# Raw broker records with their ingestion time. Producer timestamps are not trusted.
BROKER_RECORDS = (
    "topic string, partition int, offset bigint, value binary, received_ms bigint"
)
HUB_READINGS = (
    "message_id bigint, sender string, received_ms bigint, event_id string, event_type string, "
    "user_id string, device_id string, device_type string, time_stamp bigint, "
    "training_mode string, rate int, quality int, rr_interval double, temperature double"
)

DELIVERY_LOG = "message_id bigint, sender string, sent_ms bigint, status_code int, reply_text string"

RECORDING_ARCHIVE = "file_path string, file_text string"

SENSOR_PREDICTIONS = (
    "message_id bigint, received_ms bigint, event_id string, processor_name string, "
    "user_id string, result_text string, time_stamp bigint"
)

ACTIVITY_LABELS = (
    "label_id bigint, user_id string, start_ms bigint, end_ms bigint, activity string"
)

MODEL_FILES = "entry_id bigint, layout string, line_text string"

BAYES_MODELS = (
    "user_id string, activity string, log_prior double, log_theta array<double>"
)

FOREST_NODES = "user_id string, tree_no bigint, node_no bigint, slot int, threshold double, class_code int"

TABLES = {
    "flat_requests": REQUESTS,
    "envelope_requests": REQUESTS,
    "edge_messages": EDGE_MESSAGES,
    "hub_readings": HUB_READINGS,
    "delivery_log": DELIVERY_LOG,
    "recordings": RECORDING_ARCHIVE,
    "ensemble_messages": TOPIC_MESSAGES,
    "sensor_predictions": SENSOR_PREDICTIONS,
    "activity_labels": ACTIVITY_LABELS,
    "model_files": MODEL_FILES,
    "bayes_models": BAYES_MODELS,
    "forest_nodes": FOREST_NODES,
}

MESSAGE_ORDER = ("received_ms", "message_id")
REQUEST_ORDER = ("received_ms", "request_id")

# The HTTP status code that the hub and the metric store return for an accepted POST.
ACCEPTED_STATUS_CODE = 204
