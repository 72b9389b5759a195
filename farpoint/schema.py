"""Column names shared by the scoring jobs, the reports and the study."""

from pyspark.sql import types as T

FEATURES = [f"v{i}" for i in range(1, 29)]
TX_COLUMNS = ["id", "time", *FEATURES, "amount", "class"]
SCORED_COLUMNS = [*TX_COLUMNS, "cluster", "umbral"]
KEYED_COLUMNS = [*SCORED_COLUMNS, "batch_id"]
REPORT_COLUMNS = ["id", "amount", "class", "cluster", "umbral"]
LINE_ID_COLUMNS = ["topic", "day", "hour", "file_name", "line_no"]
MESSAGE_COLUMNS = ["msg_key", "msg_value", "msg_topic", "msg_partition", "msg_offset", "msg_ts"]

TX_TYPES = {"id": T.LongType(), "time": T.LongType(), "amount": T.DoubleType(), "class": T.IntegerType(),
            **{f: T.DoubleType() for f in FEATURES}}

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
])

KEYED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, TX_TYPES[c]) for c in TX_COLUMNS[1:]]
    + [T.StructField("cluster", T.IntegerType()), T.StructField("umbral", T.DoubleType()),
       T.StructField("batch_id", T.LongType())]
)
