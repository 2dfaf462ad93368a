"""Schemas and key columns shared by every job."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
AVG_PRICE = T.DecimalType(22, 8)
PRICE_MOVE = T.DecimalType(19, 4)

# The event key: one published row per key and record type.
EVENT_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
# A time series: one symbol on one venue on one business date.
SERIES_KEY = ["trade_dt", "symbol", "exchange"]

TRADE_COLUMNS = EVENT_KEY + ["arrival_tm", "trade_pr"]
QUOTE_COLUMNS = EVENT_KEY + ["arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size"]

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_dt", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_tm", T.TimestampNTZType()),
    T.StructField("event_seq_nb", T.IntegerType()),
    T.StructField("arrival_tm", T.TimestampNTZType()),
    T.StructField("trade_pr", PRICE),
])

QUOTE_SCHEMA = T.StructType([
    T.StructField("trade_dt", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_tm", T.TimestampNTZType()),
    T.StructField("event_seq_nb", T.IntegerType()),
    T.StructField("arrival_tm", T.TimestampNTZType()),
    T.StructField("bid_pr", PRICE),
    T.StructField("bid_size", T.IntegerType()),
    T.StructField("ask_pr", PRICE),
    T.StructField("ask_size", T.IntegerType()),
])

# Typed event columns produced by both feed decoders, in output order.
EVENT_FIELDS = [
    ("trade_dt", T.DateType()),
    ("rec_type", T.StringType()),
    ("symbol", T.StringType()),
    ("exchange", T.StringType()),
    ("event_tm", T.TimestampNTZType()),
    ("event_seq_nb", T.IntegerType()),
    ("arrival_tm", T.TimestampNTZType()),
    ("trade_pr", PRICE),
    ("bid_pr", PRICE),
    ("bid_size", T.IntegerType()),
    ("ask_pr", PRICE),
    ("ask_size", T.IntegerType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# The staging table: common events split by route T, Q or B.
STAGED_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("partition", T.StringType()), T.StructField("raw_line", T.StringType())]
)

# Staging rows as ingestion produces them, tagged with their feed line.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("line_id", T.LongType())]
    + list(STAGED_SCHEMA.fields)
)

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

JOB_STATUS_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_time", T.TimestampNTZType()),
])

# Published events of both types in one table, as the load jobs return them.
PUBLISHED_COLUMNS = [
    "rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "bid_pr", "bid_size", "ask_pr", "ask_size", "trade_pr",
]

ANALYTICAL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("trade_dt", T.DateType()),
    T.StructField("event_tm", T.TimestampNTZType()),
    T.StructField("event_seq_nb", T.IntegerType()),
    T.StructField("bid_pr", PRICE),
    T.StructField("bid_size", T.IntegerType()),
    T.StructField("ask_pr", PRICE),
    T.StructField("ask_size", T.IntegerType()),
    T.StructField("last_trade_pr", PRICE),
    T.StructField("last_mov_avg_pr", AVG_PRICE),
    T.StructField("close_pr", PRICE),
    T.StructField("bid_pr_mv", PRICE_MOVE),
    T.StructField("ask_pr_mv", PRICE_MOVE),
])
ANALYTICAL_COLUMNS = [f.name for f in ANALYTICAL_SCHEMA.fields]
