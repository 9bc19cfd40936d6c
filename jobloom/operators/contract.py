"""Output contracts: impose names, types and NOT NULL on a job's result.

The contract's fields bind to the result's columns by position, so a contract
can rename columns.  Types are checked on the Spark driver from the schemas alone,
before any data moves: a value must fit the declared type without loss
(integers of any width into integers, float into double, decimals into
decimals with as many digits on both sides of the point, any scalar but binary
into string).  Timestamps with and without time zone do not fit each other, as
local times inside a change of clocks would shift.  Narrowing integers are guarded against overflow
and NOT NULL fields, top-level and nested, are guarded against NULL; a guard
fails the job when the offending value is computed.  Everything is one
projection, so the plan keeps whole-stage code generation.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
INTEGRAL_RANGE = {
    ByteType: (-(2**7), 2**7 - 1),
    ShortType: (-(2**15), 2**15 - 1),
    IntegerType: (-(2**31), 2**31 - 1),
    LongType: (-(2**63), 2**63 - 1),
}


class ContractError(ValueError):
    """The result cannot satisfy the output contract."""


def as_struct_type(schema) -> StructType:
    """A ``StructType`` from a ``StructType``, its JSON dict or JSON text, or a DDL string."""
    if isinstance(schema, StructType):
        return schema
    if isinstance(schema, dict):
        return StructType.fromJson(schema)
    if isinstance(schema, str):
        text = schema.strip()
        if text.startswith("{"):
            return StructType.fromJson(json.loads(text))
        return StructType.fromDDL(text)
    raise TypeError(f"cannot read a schema from {type(schema).__name__}")


def _fits(source: DataType, target: DataType) -> bool:
    if source == target:
        return True
    if isinstance(target, INTEGRAL) and isinstance(source, INTEGRAL):
        return True
    if isinstance(target, DoubleType) and isinstance(source, FloatType):
        return True
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return target.scale >= source.scale and target.precision - target.scale >= source.precision - source.scale
    if isinstance(target, StringType) and not isinstance(source, (BinaryType, StructType, ArrayType, MapType)):
        return True
    if isinstance(target, StructType) and isinstance(source, StructType):
        return len(source.fields) == len(target.fields) and all(
            _fits(s.dataType, t.dataType) for s, t in zip(source.fields, target.fields)
        )
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        return _fits(source.elementType, target.elementType)
    if isinstance(target, MapType) and isinstance(source, MapType):
        return _fits(source.keyType, target.keyType) and _fits(source.valueType, target.valueType)
    return isinstance(target, BooleanType) and isinstance(source, BooleanType)


def _guard_null(value: Column, where: str) -> Column:
    return F.coalesce(value, F.raise_error(F.lit(f"output contract: NULL in required field {where}")))


def _conform(value: Column, source: DataType, target: DataType, where: str) -> Column:
    """Cast ``value`` from ``source`` to ``target``, guarding overflow and nested NOT NULL."""
    if isinstance(target, StructType):
        fields = []
        for s, t in zip(source.fields, target.fields):
            child = _conform(value.getField(s.name), s.dataType, t.dataType, f"{where}.{t.name}")
            if not t.nullable:
                child = _guard_null(child, f"{where}.{t.name}")
            fields.append(child.alias(t.name))
        return F.when(value.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, ArrayType):
        def element(x: Column) -> Column:
            e = _conform(x, source.elementType, target.elementType, f"{where}[]")
            return e if target.containsNull else _guard_null(e, f"{where}[]")
        return F.transform(value, element)
    if isinstance(target, MapType):
        def map_value(_k: Column, v: Column) -> Column:
            e = _conform(v, source.valueType, target.valueType, f"{where}{{}}")
            return e if target.valueContainsNull else _guard_null(e, f"{where}{{}}")
        keyed = F.transform_keys(value, lambda k, _v: _conform(k, source.keyType, target.keyType, where))
        return F.transform_values(keyed, map_value)
    if isinstance(target, INTEGRAL) and isinstance(source, INTEGRAL):
        lo, hi = INTEGRAL_RANGE[type(target)]
        slo, shi = INTEGRAL_RANGE[type(source)]
        if slo < lo or shi > hi:
            value = F.when(
                value.isNull() | value.between(lo, hi), value
            ).otherwise(F.raise_error(F.lit(f"output contract: value out of range in {where}")))
    if source == target:
        return value
    return value.cast(target)


def apply_contract(df: DataFrame, schema) -> DataFrame:
    """Bind ``schema`` to ``df`` by position and return the conforming projection.

    Raises :class:`ContractError` at once for a different column count or a
    type that does not fit; NULLs in NOT NULL fields and integer overflow fail
    when the rows are computed (for example during the write).
    """
    contract = as_struct_type(schema)
    fields = df.schema.fields
    if len(fields) != len(contract.fields):
        raise ContractError(
            f"output contract has {len(contract.fields)} fields but the result has {len(fields)} columns"
        )
    columns = []
    for position, (source, target) in enumerate(zip(fields, contract.fields)):
        if not _fits(source.dataType, target.dataType):
            raise ContractError(
                f"column {position} ({source.name}: {source.dataType.simpleString()}) does not fit "
                f"{target.name}: {target.dataType.simpleString()} without loss"
            )
        value = _conform(df[position], source.dataType, target.dataType, target.name)
        if not target.nullable:
            value = _guard_null(value, target.name)
        columns.append(value.alias(target.name))
    return df.select(*columns)


def required_fields(schema) -> list[StructField]:
    """The top-level NOT NULL fields of a contract."""
    return [f for f in as_struct_type(schema).fields if not f.nullable]
