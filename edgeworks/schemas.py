"""Fixed schemas of the inputs and records the jobs work with.

Nothing is inferred from data: readers apply these schemas so that a malformed
file fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw access-log lines as a file reader hands them over, with their arrival order.
ACCESS_LINES = schema_of(("seq", LongType()), ("source_file", StringType()), ("value", StringType()))

# A parsed access record: time as yyyyMMddHHmm number, domain, bytes served.
ACCESS_RECORD = schema_of(("time", LongType()), ("domain", StringType()), ("traffic", DoubleType()))

# The record layout of a message-topic reader (same columns as Spark's Kafka source).
TOPIC_RECORDS = schema_of(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Text lines for word counting, with their arrival order.
WORD_LINES = schema_of(("line_id", LongType()), ("source_file", StringType()), ("value", StringType()))

# Card transactions in arrival order.
TRANSACTIONS = schema_of(
    ("txn_id", LongType()), ("account_id", LongType()), ("ts", TimestampType()), ("amount", DoubleType())
)

# The student table of the relational source.
STUDENTS = schema_of(("id", LongType()), ("name", StringType()), ("age", IntegerType()))

# The per-domain traffic table that jobs upsert into.
TRAFFIC_STORE = schema_of(("domain", StringType()), ("traffic", DoubleType()))

# Content of the key-value store's hashes: one row per (hash, field).
TRAFFIC_HASH = schema_of(("hash_name", StringType()), ("field", StringType()), ("value", StringType()))

# Fixed routing of domains to output routes.
ROUTE_RULES = schema_of(("domain", StringType()), ("route", IntegerType()))

TABLES = {
    "access_lines": ACCESS_LINES,
    "log_messages": TOPIC_RECORDS,
    "word_lines": WORD_LINES,
    "transactions": TRANSACTIONS,
    "students": STUDENTS,
    "traffic_store": TRAFFIC_STORE,
    "traffic_hash": TRAFFIC_HASH,
    "route_rules": ROUTE_RULES,
}

__all__ = [
    "ACCESS_LINES",
    "ACCESS_RECORD",
    "TOPIC_RECORDS",
    "WORD_LINES",
    "TRANSACTIONS",
    "STUDENTS",
    "TRAFFIC_STORE",
    "TRAFFIC_HASH",
    "ROUTE_RULES",
    "TABLES",
]
