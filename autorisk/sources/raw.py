"""Raw complaint records: the 49-field flat file plus two load columns.

The raw table is read with an explicit all-text schema (no inference pass) and
then typed by ``parse_complaint_dump``: text is trimmed, missing-value tokens
become nulls, numbers and dates are parsed with guards so that junk turns into
nulls instead of errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autorisk.functions.text import null_tokens, parse_double, parse_integer, parse_yyyymmdd

# The 49 fields of the public flat complaint file, in file order.
RAW_COLUMNS = [
    "CMPLID", "ODINO", "MFR_NAME", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FAILDATE", "FIRE",
    "INJURED", "DEATHS", "COMPDESC", "CITY", "STATE", "VIN", "DATEA", "LDATE", "MILES", "OCCURENCES",
    "CDESCR", "CMPL_TYPE", "POLICE_RPT_YN", "PURCH_DT", "ORIG_OWNER_YN", "ANTI_BRAKES_YN",
    "CRUISE_CONT_YN", "NUM_CYLS", "DRIVE_TRAIN", "FUEL_SYS", "FUEL_TYPE", "TRANS_TYPE", "VEH_SPEED",
    "DOT", "TIRE_SIZE", "LOC_OF_TIRE", "TIRE_FAIL_TYPE", "ORIG_EQUIP_YN", "MANUF_DT", "SEAT_TYPE",
    "RESTRAINT_TYPE", "DEALER_NAME", "DEALER_TEL", "DEALER_CITY", "DEALER_STATE", "DEALER_ZIP",
    "PROD_TYPE", "REPAIRED_YN", "MEDICAL_ATTN", "VEHICLES_TOWED_YN",
]
LOAD_COLUMNS = ["load_file", "loaded_at"]

ID_COLUMNS = {"CMPLID", "ODINO"}
INT_COLUMNS = {"YEARTXT": "int", "NUM_CYLS": "int", "FAILDATE": "bigint"}
DOUBLE_COLUMNS = {"INJURED", "DEATHS", "MILES", "OCCURENCES", "VEH_SPEED"}
DATE_COLUMNS = {"DATEA", "LDATE", "PURCH_DT", "MANUF_DT"}


def stored_schema() -> T.StructType:
    """Schema of the stored raw table: two long ids, text fields and the load columns."""
    fields = [
        T.StructField(name, T.LongType() if name in ID_COLUMNS else T.StringType(), True)
        for name in RAW_COLUMNS
    ]
    fields += [T.StructField("load_file", T.StringType(), True),
               T.StructField("loaded_at", T.TimestampNTZType(), True)]
    return T.StructType(fields)


def read_complaint_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored raw complaint table with its fixed schema."""
    return spark.read.schema(stored_schema()).parquet(path)


def parse_complaint_dump(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the raw records: trim, null tokens, guarded numbers and calendar dates; columns to `keep` stay as they are."""
    out = []
    for name in RAW_COLUMNS:
        col = F.col(name)
        if name in ID_COLUMNS:
            out.append(col.alias(name))
            continue
        text = null_tokens(col)
        if name in INT_COLUMNS:
            out.append(parse_integer(text, INT_COLUMNS[name]).alias(name))
        elif name in DOUBLE_COLUMNS:
            out.append(parse_double(text).alias(name))
        elif name in DATE_COLUMNS:
            out.append(parse_yyyymmdd(text).alias(name))
        else:
            out.append(text.alias(name))
    out += [F.col(c) for c in LOAD_COLUMNS + (keep or [])]
    return raw.select(*out)


def parsed_type_names() -> dict[str, str]:
    """Type name of every parsed column, as Spark prints it."""
    names = {}
    for name in RAW_COLUMNS:
        if name in ID_COLUMNS:
            names[name] = "bigint"
        elif name in INT_COLUMNS:
            names[name] = INT_COLUMNS[name]
        elif name in DOUBLE_COLUMNS:
            names[name] = "double"
        elif name in DATE_COLUMNS:
            names[name] = "date"
        else:
            names[name] = "string"
    names["load_file"] = "string"
    names["loaded_at"] = "timestamp"
    return names


def scan_raw_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated flat files into the 49 named text columns.

    Lines with fewer fields are padded with nulls; lines with more than 49 fields
    are dropped, as the flat-file loader skips them.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS]
                          + [T.StructField("_extra", T.StringType(), True)])
    # An empty 50th field must not read as a missing one.
    lines = (spark.read.option("sep", "\t").option("header", "false").option("quote", "").option("nullValue", "\u0000")
             .option("mode", "PERMISSIVE").schema(schema).csv(path))
    typed = lines.where(F.col("_extra").isNull()).drop("_extra").replace("", None)
    return typed.select(
        *[F.col(n).try_cast("bigint").alias(n) if n in ID_COLUMNS else F.col(n) for n in RAW_COLUMNS]
    )
