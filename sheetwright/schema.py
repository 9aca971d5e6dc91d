"""Tariff rule column definitions and table schemas."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten tariff rule columns, as named in worksheets and the target database.
COLUMNS = (
    "HTSNum",
    "Chapter99",
    "CountryofOrigin",
    "StartEffDate",
    "EndEffDate",
    "TariffType",
    "TariffGroup",
    "RequiredStatusCode",
    "ValidationLevel",
    "ExportDate",
)

# Spark tables use the same column names in lowercase.
FIELDS = tuple(name.lower() for name in COLUMNS)
FIELD_TO_COLUMN = dict(zip(FIELDS, COLUMNS))

DATE_FIELDS = ("starteffdate", "endeffdate", "exportdate")
RULE_KEY = ("htsnum", "chapter99", "countryoforigin", "tarifftype")
NON_KEY_FIELDS = tuple(name for name in FIELDS if name not in RULE_KEY)

# Unique key of a worksheet row. Sorting by it in ascending order gives submission order.
SHEET_ORDER = ("sheet_id", "row_no")

# Sentinel end date for rules that remain in effect indefinitely.
OPEN_END_DATE = "9999-12-31 23:59:59"

DATA_TAB = "InsertData"
RULES_TABLE = "[dbo].[tariff_rules]"

# A worksheet cell: text, number, timestamp or boolean, with at most one field set.
CELL_SCHEMA = StructType(
    [
        StructField("s", StringType()),
        StructField("n", DoubleType()),
        StructField("ts", TimestampNTZType()),
        StructField("b", BooleanType()),
    ]
)

SHEET_ROWS_SCHEMA = StructType(
    [
        StructField("sheet_id", LongType()),
        StructField("row_no", LongType()),
        StructField("work_item_id", LongType()),
        StructField("saved_at", TimestampNTZType()),
        *(StructField(name, CELL_SCHEMA) for name in FIELDS),
        StructField("notes", StringType()),
    ]
)

# Target table of the load scripts. ``work_item_id`` identifies the request that loaded the rule, if known.
TARIFF_RULES_SCHEMA = StructType(
    [
        *(
            StructField(
                name, TimestampNTZType() if name in DATE_FIELDS else StringType()
            )
            for name in FIELDS
        ),
        StructField("work_item_id", LongType()),
    ]
)
