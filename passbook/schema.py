"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

#: A transaction line as stored after loading a statement.
POSTED_TXNS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("bank_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("debit", MONEY),
        T.StructField("credit", MONEY),
        T.StructField("balance", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

#: Counterparty details: one struct holding the union of the UPI, transfer,
#: ATM and cheque shapes.  A key that a shape lacks is null.
DETAIL_FIELDS = [
    "source",
    "sendTo",
    "banking_type",
    "transaction_id",
    "recipient_name",
    "bank_name",
    "ATM_Name",
    "Terminal_id",
    "Reference_id",
    "Location",
    "bank",
    "cheque_number",
]
RECIPIENT_DETAILS = T.StructType([T.StructField(f, T.StringType()) for f in DETAIL_FIELDS])

STATEMENT_ROWS = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("table_no", T.IntegerType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
