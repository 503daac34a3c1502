"""Declared schemas of the three input tables.

Types are fixed here and never inferred: money is ``decimal(12,2)`` so that
comparisons such as ``monthly_charge > 70.05`` are exact, and the text value
``'None'`` in ``offer`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# The 20 columns of one subscriber's state, in table order.
SUBSCRIBER_FIELDS = [
    ("customer_id", T.StringType()),
    ("customer_status", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("married", T.StringType()),
    ("number_of_dependents", T.IntegerType()),
    ("city", T.StringType()),
    ("number_of_referrals", T.IntegerType()),
    ("tenure_in_months", T.IntegerType()),
    ("offer", T.StringType()),
    ("phone_service", T.StringType()),
    ("internet_service", T.StringType()),
    ("internet_type", T.StringType()),
    ("premium_tech_support", T.StringType()),
    ("contract", T.StringType()),
    ("payment_method", T.StringType()),
    ("monthly_charge", MONEY),
    ("total_revenue", MONEY),
    ("churn_category", T.StringType()),
    ("churn_reason", T.StringType()),
]

# Delivery metadata that precedes the state columns in the change feed.
CHANGE_META_FIELDS = [
    ("change_id", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("source_system", T.StringType()),
]

REASON_FIELDS = [
    ("churn_reason", T.StringType()),
    ("churn_category", T.StringType()),
    ("category_description", T.StringType()),
    ("reason_code", T.IntegerType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBSCRIBER_SCHEMA = _struct(SUBSCRIBER_FIELDS)
CHANGE_SCHEMA = _struct(CHANGE_META_FIELDS + SUBSCRIBER_FIELDS)
REASON_SCHEMA = _struct(REASON_FIELDS)

SUBSCRIBER_COLUMNS = [name for name, _ in SUBSCRIBER_FIELDS]
CHANGE_COLUMNS = [name for name, _ in CHANGE_META_FIELDS + SUBSCRIBER_FIELDS]
REASON_COLUMNS = [name for name, _ in REASON_FIELDS]


class SchemaError(ValueError):
    """A table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType, *, lower_case_names: bool = True) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Column names are matched case-insensitively (``Customer_ID`` becomes
    ``customer_id``).  A missing column is an error, never a NULL column.  A
    column whose type differs is an error unless it is a lossless widening
    (a narrower integer or a decimal that fits), which is cast.  Values are
    never trimmed, recoded, filled or deduplicated.
    """
    by_name = {}
    for field in df.schema.fields:
        key = field.name.lower() if lower_case_names else field.name
        by_name[key] = field
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    columns = []
    for target in schema.fields:
        source = by_name[target.name]
        if source.dataType == target.dataType:
            columns.append(F.col(f"`{source.name}`").alias(target.name))
        elif _widens(source.dataType, target.dataType):
            columns.append(F.col(f"`{source.name}`").cast(target.dataType).alias(target.name))
        else:
            raise SchemaError(
                f"column {target.name} has type {source.dataType.simpleString()}, "
                f"expected {target.dataType.simpleString()}")
    return df.select(*columns)


_INT_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _widens(source: T.DataType, target: T.DataType) -> bool:
    if type(source) in _INT_WIDTH and type(target) in _INT_WIDTH:
        return _INT_WIDTH[type(source)] <= _INT_WIDTH[type(target)]
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        return (source.scale <= target.scale
                and source.precision - source.scale <= target.precision - target.scale)
    if type(source) in _INT_WIDTH and isinstance(target, T.DecimalType):
        digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INT_WIDTH[type(source)]]
        return target.precision - target.scale >= digits
    return False
