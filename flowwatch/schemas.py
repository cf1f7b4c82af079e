"""Column lists and schemas of every table the engine reads or writes.

Each schema is declared once here and used by readers (no inference), writers
(``DataFrame.to``) and the contract checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 flow columns of the UNSW-NB15 layout, in table order, with their types.
FLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("dur", T.DoubleType()),
    ("proto", T.StringType()),
    ("service", T.StringType()),
    ("state", T.StringType()),
    ("spkts", T.IntegerType()),
    ("dpkts", T.IntegerType()),
    ("sbytes", T.LongType()),
    ("dbytes", T.LongType()),
    ("rate", T.DoubleType()),
    ("sttl", T.IntegerType()),
    ("dttl", T.IntegerType()),
    ("sload", T.DoubleType()),
    ("dload", T.DoubleType()),
    ("sloss", T.IntegerType()),
    ("dloss", T.IntegerType()),
    ("sinpkt", T.DoubleType()),
    ("dinpkt", T.DoubleType()),
    ("sjit", T.DoubleType()),
    ("djit", T.DoubleType()),
    ("swin", T.IntegerType()),
    ("stcpb", T.LongType()),
    ("dtcpb", T.LongType()),
    ("dwin", T.IntegerType()),
    ("tcprtt", T.DoubleType()),
    ("synack", T.DoubleType()),
    ("ackdat", T.DoubleType()),
    ("smean", T.IntegerType()),
    ("dmean", T.IntegerType()),
    ("trans_depth", T.IntegerType()),
    ("response_body_len", T.IntegerType()),
    ("ct_srv_src", T.IntegerType()),
    ("ct_state_ttl", T.IntegerType()),
    ("ct_dst_ltm", T.IntegerType()),
    ("ct_src_dport_ltm", T.IntegerType()),
    ("ct_dst_sport_ltm", T.IntegerType()),
    ("ct_dst_src_ltm", T.IntegerType()),
    ("is_ftp_login", T.IntegerType()),
    ("ct_ftp_cmd", T.IntegerType()),
    ("ct_flw_http_mthd", T.IntegerType()),
    ("ct_src_ltm", T.IntegerType()),
    ("ct_srv_dst", T.IntegerType()),
    ("is_sm_ips_ports", T.IntegerType()),
    ("attack_cat", T.StringType()),
    ("label", T.IntegerType()),
]

FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]
FLOW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLOW_FIELDS])

CATEGORICAL_COLUMNS = ["proto", "service", "state"]

# The 39 numeric model inputs, dur through is_sm_ips_ports in table order.
NUMERIC_FEATURES = [n for n in FLOW_COLUMNS if n not in CATEGORICAL_COLUMNS + ["id", "attack_cat", "label"]]

# Numerics that serving-side cleaning turns from null or NaN into zero.
FILLED_NUMERICS = [
    "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sttl", "dttl",
    "sload", "dload", "sloss", "dloss", "sinpkt", "dinpkt", "sjit", "djit",
]

# Numerics left unfilled; a null or NaN in any of them makes a flow unscorable.
UNFILLED_NUMERICS = [n for n in NUMERIC_FEATURES if n not in FILLED_NUMERICS]

# Defaults for null categorical fields applied by serving-side cleaning.
CATEGORICAL_DEFAULTS = {"service": "-", "state": "UNKNOWN", "attack_cat": "Normal"}

# The wire record: the 45 flow columns plus the two envelope fields the producer adds.
WIRE_FIELDS = FLOW_FIELDS + [("log_id", T.StringType()), ("producer_timestamp", T.StringType())]
WIRE_COLUMNS = [name for name, _ in WIRE_FIELDS]
WIRE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WIRE_FIELDS])

# Raw topic records, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Flow columns carried unchanged from the wire record into both stores.
CARRIED_COLUMNS = [
    "log_id", "id", "ingestion_time", "producer_timestamp",
    "dur", "proto", "service", "state", "spkts", "dpkts", "sbytes",
    "dbytes", "rate", "sttl", "dttl", "sload", "dload",
    "attack_cat", "label",
]

# The 23 public columns of a classified flow, in store order.
CLASSIFIED_COLUMNS = CARRIED_COLUMNS + ["threat_label", "severity", "is_harmful", "alerted"]

_WIRE_TYPES = dict(WIRE_FIELDS)
_WIRE_TYPES["ingestion_time"] = T.TimestampType()
CLASSIFIED_FIELDS: list[tuple[str, T.DataType]] = [(n, _WIRE_TYPES[n]) for n in CARRIED_COLUMNS] + [
    ("threat_label", T.StringType()),
    ("severity", T.StringType()),
    ("is_harmful", T.BooleanType()),
    ("alerted", T.BooleanType()),
]
CLASSIFIED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLASSIFIED_FIELDS])

# The harmful store is a write log: every write carries a store sequence number.
HARMFUL_WRITE_SCHEMA = T.StructType(CLASSIFIED_SCHEMA.fields + [T.StructField("write_seq", T.LongType(), True)])

# Rows returned by the stream and backfill jobs: the store name, then a classified flow.
ROUTED_SCHEMA = T.StructType([T.StructField("store", T.StringType(), True)] + CLASSIFIED_SCHEMA.fields)

ROLLUP_KEY = ["rollup_hour", "protocol", "threat_label"]
ROLLUP_SCHEMA = T.StructType([
    T.StructField("rollup_hour", T.TimestampType(), True),
    T.StructField("protocol", T.StringType(), True),
    T.StructField("threat_label", T.StringType(), True),
    T.StructField("total_events", T.LongType(), True),
    T.StructField("total_bytes_sent", T.LongType(), True),
    T.StructField("total_bytes_recv", T.LongType(), True),
    T.StructField("avg_duration", T.DoubleType(), True),
])

# The reporting table's definition: text keys of at most 32 characters, a not-null
# key and event count, and byte totals stored as double precision.
ROLLUP_TEXT_LIMIT = 32
ROLLUP_TABLE_SCHEMA = T.StructType([
    T.StructField("rollup_hour", T.TimestampType(), False),
    T.StructField("protocol", T.StringType(), False),
    T.StructField("threat_label", T.StringType(), False),
    T.StructField("total_events", T.LongType(), False),
    T.StructField("total_bytes_sent", T.DoubleType(), True),
    T.StructField("total_bytes_recv", T.DoubleType(), True),
    T.StructField("avg_duration", T.DoubleType(), True),
])
ROLLUP_TABLE_DDL = (
    "rollup_hour TIMESTAMP NOT NULL, protocol VARCHAR(32) NOT NULL, "
    "threat_label VARCHAR(32) NOT NULL, total_events BIGINT NOT NULL, "
    "total_bytes_sent DOUBLE PRECISION, total_bytes_recv DOUBLE PRECISION, "
    "avg_duration DOUBLE PRECISION, PRIMARY KEY (rollup_hour, protocol, threat_label)"
)

ACK_SCHEMA = T.StructType([
    T.StructField("log_id", T.StringType(), True),
    T.StructField("acked_at", T.TimestampType(), True),
])

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType(), True),
    T.StructField("log_id", T.StringType(), True),
    T.StructField("attempted_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("detail", T.StringType(), True),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("cycle_rank", T.IntegerType(), True),
    T.StructField("log_id", T.StringType(), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])
