"""Declared schemas and the names shared by every job."""

from pyspark.sql import types as T

# The four interaction types the hourly fact counts, compared exactly.
EVENT_TYPES = ("click", "conversion", "qualified", "unqualified")

# Ids that are zero-filled before grouping; a null id and a real 0 share a row.
IDS = ["job_id", "publisher_id", "campaign_id", "group_id"]

# The six columns that key one row of the hourly fact.
KEY = IDS + ["Date", "Hour"]

# Additive measures of the fact; bid_set is derived from spend_hour / clicks.
ADDITIVE = ["spend_hour", "clicks", "conversion", "qualified", "unqualified"]

# Label written into the fact's ``sources`` column.
SOURCE_LABEL = "Cassandra"

# Cursor used before the first extraction and when no event time exists.
DEFAULT_CURSOR = "2000-01-01 00:00:00"

TRACKING = T.StructType(
    [
        T.StructField("create_time", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("custom_track", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("publisher_id", T.LongType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING.fields]

FACT = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("publisher_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Hour", T.IntegerType()),
        T.StructField("spend_hour", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("bid_set", T.DoubleType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("qualified", T.LongType()),
        T.StructField("unqualified", T.LongType()),
        T.StructField("sources", T.StringType()),
        T.StructField("company_id", T.LongType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# Warehouse copy of the fact: the same 14 columns, all text.
WAREHOUSE_RESULT = T.StructType([T.StructField(c, T.StringType()) for c in FACT_COLUMNS])

# Typed dimension schemas, used to conform reads from CSV, JDBC or Parquet.
_AUDIT = [
    T.StructField("id", T.LongType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("last_modified_date", T.TimestampType()),
    T.StructField("is_active", T.IntegerType()),
]


def _with_audit(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(_AUDIT) + [T.StructField(n, t) for n, t in fields])


_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

DIMENSIONS: dict[str, T.StructType] = {
    "job": _with_audit(
        ("title", _S), ("description", _S), ("company_id", _L), ("campaign_id", _L),
        ("group_id", _L), ("city", _S), ("country", _S),
    ),
    "company": _with_audit(
        ("name", _S), ("is_agree_conditon", _I), ("is_agree_sign_deal", _I), ("sign_deal_user", _S),
        ("billing_id", _L), ("manage_type", _I), ("customer_type", _I), ("status", _I),
        ("publisher_id", _L), ("flat_rate", _D), ("percentage_of_click", _D), ("logo", _S),
    ),
    "master_publisher": _with_audit(
        ("publisher_name", _S), ("email", _S), ("access_token", _S), ("publisher_type", _I),
        ("publisher_status", _I), ("publisher_frequency", _I), ("curency", _I), ("time_zone", _S),
        ("cpc_increment", _D), ("bid_reading", _I), ("min_bid", _D), ("max_bid", _D),
        ("countries", _S), ("data_sharing", _S),
    ),
    "job_group": _with_audit(
        ("name", _S), ("budget_group", _D), ("status", _I), ("company_id", _L),
        ("campaign_id", _L), ("number_of_pacing", _I),
    ),
    "campaign": _with_audit(
        ("name", _S), ("budget", _D), ("status", _I), ("company_id", _L), ("start_date", _TS), ("end_date", _TS),
    ),
    "application": _with_audit(
        ("first_name", _S), ("last_name", _S), ("phone_number", _S), ("city", _S),
        ("postal_code", _S), ("status", _I), ("cv_url", _S), ("is_review", _I), ("is_match", _I),
        ("is_contacted", _I), ("is_rejected", _I), ("score", _I), ("email", _S), ("job_id", _L),
        ("user_id", _L), ("conversation_id", _L), ("country", _S), ("is_notification_email", _I),
        ("is_notification_sms", _I), ("publisher_id", _L),
    ),
}
