"""Column names and schemas shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SENDER = "account_sender_name"

# File statuses recorded in the ledgers and the activity log.
SENT = "SENT"
PROCESSED = "PROCESSED"
ERROR = "ERROR"

TRANSACTION = build_schema(
    txn_id=LongType(),
    account_sender_name=StringType(),
    amount=DoubleType(),
    account_receiver_name=StringType(),
    sender_country=StringType(),
    booked_at=TimestampType(),
    memo=StringType(),
)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
STANDARD_HEADER = ",".join(TRANSACTION_COLUMNS)

# A transaction with the path and landing timestamp of its source file.
LANDED_TRANSACTION = build_schema(
    TRANSACTION, path=StringType(), landed_at=TimestampType()
)

MEASURES = build_schema(
    mean_amount=DoubleType(),
    std_amount=DoubleType(),
    sum_amount=DoubleType(),
    count_amount=LongType(),
)
SUMMARY = build_schema(build_schema(account_sender_name=StringType()), MEASURES)

LISTING = build_schema(
    path=StringType(), length=LongType(), modification_time=TimestampType()
)
LOG_LINE = build_schema(line_text=StringType())
