"""Column groups and schemas for all input and output tables."""

SENSORS = ("rpm", "speed", "coolant_temp", "engine_load")
POSITION = ("latitude", "longitude")

# Required fields of a reading. Together they also form the deduplication key.
READING_FIELDS = ("device_id", "date_time", *SENSORS, *POSITION)
READING_VALUES = (*READING_FIELDS, "received_at")
READING_COLUMNS = ("id", *READING_VALUES)

# Key of one device power cycle, and the sort order of the events within it.
BOOT_KEY = ("device_id", "boot_id")
EVENT_ORDER = ("uptime_ms", "seq")
EVENT_KEY = (*BOOT_KEY, "seq", "uptime_ms")

# Identifies an uploaded record by its source message and record number.
UPLOAD_KEY = ("message_id", "record_no")

# Deduplication key for alerts: at most one per reading and alert type.
ALERT_KEY = ("telemetry_id", "alert_type")

_READING_FIELDS = (
    "device_id string, date_time timestamp_ntz, rpm int, speed int, coolant_temp int, "
    "engine_load int, latitude double, longitude double"
)
_RECEIVED_READING_FIELDS = f"{_READING_FIELDS}, received_at timestamp_ntz"
_REMOVAL_FIELDS = "invalid_reason string, removed_at timestamp_ntz"
_UPLOAD_KEY_FIELDS = "message_id bigint, record_no int"

DEVICE_LOG_SCHEMA = (
    "device_id string, boot_id bigint, seq bigint, uptime_ms bigint, kind string, "
    "can_id int, payload binary, line string, adc int"
)
QUEUE_LINES_SCHEMA = "line_id bigint, device_id string, line string"
PAYLOADS_SCHEMA = "device_id string, batch_no bigint, record_count int, payload string"
OUTBOX_SCHEMA = (
    f"{PAYLOADS_SCHEMA}, contents array<struct<line_id bigint, record string>>"
)
MESSAGES_SCHEMA = (
    "message_id bigint, device_id string, received_at timestamp_ntz, payload string"
)
MALFORMED_UPLOADS_SCHEMA = (
    f"{_UPLOAD_KEY_FIELDS}, device_id string, reason string, raw_text string"
)

READINGS_SCHEMA = f"id bigint, {_RECEIVED_READING_FIELDS}, is_valid boolean"
INGESTED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, {_UPLOAD_KEY_FIELDS}"
# Maps each uploaded record to its assigned id. A message with no readings has one row with nulls.
MESSAGE_LEDGER_SCHEMA = f"{_UPLOAD_KEY_FIELDS}, id bigint"
LOGGED_READINGS_SCHEMA = f"boot_id bigint, tick_ms bigint, {_READING_FIELDS}"

AUDIT_SCHEMA = (
    f"id bigint, original_id bigint, {_RECEIVED_READING_FIELDS}, {_REMOVAL_FIELDS}"
)
LINKED_AUDIT_SCHEMA = f"{AUDIT_SCHEMA}, duplicate_of bigint"
INGESTED_AUDIT_SCHEMA = f"{AUDIT_SCHEMA}, {_UPLOAD_KEY_FIELDS}"
LOGGED_AUDIT_SCHEMA = f"{LOGGED_READINGS_SCHEMA}, {_REMOVAL_FIELDS}"

DUMP_LINES_SCHEMA = "line_id bigint, file_name string, line string"
DUMP_READINGS_SCHEMA = f"line_id bigint, file_name string, id bigint, {_RECEIVED_READING_FIELDS}, bad_time boolean"

ALERTS_SCHEMA = (
    "telemetry_id bigint, device_id string, alert_type string, alert_message string, "
    "anomaly_score double"
)
TIMESTAMPED_ALERTS_SCHEMA = f"{ALERTS_SCHEMA}, date_time timestamp_ntz"
CYCLE_ALERTS_SCHEMA = f"{ALERTS_SCHEMA}, cycle_week date"
STATUS_REPORT_SCHEMA = (
    "line_no bigint, device_id string, state string, telemetry_id bigint, anomaly_score double, "
    "status string, alert_devices bigint, normal_devices bigint, unscored_devices bigint"
)

# A sensor's field is null in every node of a tree that does not predict that sensor. ``gain``
# is optional and holds the split's reduction in squared error during training.
TREE_NODES_TYPE = (
    "array<struct<feature string, cut double, low int, high int, rpm double, speed double, "
    "coolant_temp double, engine_load double, gain double>>"
)
TREES_SCHEMA = f"tree_id bigint, nodes {TREE_NODES_TYPE}"
THRESHOLDS_SCHEMA = "sensor string, threshold double"
