"""Merge the schemas of Avro files with different writer schemas, following Avro's schema resolution rules."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from feedworks.frames import union_all
from feedworks.session import get_shuffle_partitions
from feedworks.sources.files import list_files, read_avro
from feedworks.sources.stores import open_range

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro type promotions. Each type can be promoted to any later type in its chain.
_TYPE_PROMOTIONS = (
    (IntegerType(), LongType(), FloatType(), DoubleType()),
    (StringType(), BinaryType()),
)
_MAGIC = b"Obj\x01"


class IncompatibleSchemaError(ValueError):
    """Raised when a field has different types in two schemas and neither can be promoted to the other."""


def resolve(one: DataType, other: DataType, field_path: str = "") -> DataType:
    """Return the common type that both types can be read as. All nested fields and values are nullable.

    Fields are matched by name, case-insensitively, and fields present on only one side are kept. An integer and a
    float resolve to double, and decimals of equal scale to the higher precision. Other logical types must match.
    """
    match one, other:
        case StructType(), StructType():
            fields: dict[str, StructField] = {}
            for field in (*one, *other):
                existing = fields.get(field.name.lower(), field)
                resolved = resolve(
                    existing.dataType,
                    field.dataType,
                    f"{field_path}.{field.name}".lstrip("."),
                )
                fields[field.name.lower()] = StructField(existing.name, resolved)
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(resolve(one.elementType, other.elementType, field_path))
        case MapType(), MapType():
            return MapType(
                one.keyType, resolve(one.valueType, other.valueType, field_path)
            )
        case DecimalType(), DecimalType() if one.scale == other.scale:
            return DecimalType(max(one.precision, other.precision), one.scale)
        case _ if one == other:
            return one
    for chain in _TYPE_PROMOTIONS:
        if one in chain and other in chain:
            wider_type = max(one, other, key=chain.index)
            return DoubleType() if wider_type == FloatType() else wider_type
    raise IncompatibleSchemaError(
        f"The field {field_path} is both {one.simpleString()} and {other.simpleString()}."
    )


def union_with_merged_schema(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames after casting them to the merged schema computed by ``resolve``."""
    dfs = list(dfs)
    schema = reduce(resolve, (df.schema for df in dfs), StructType())
    return union_all(
        df.select(*_promote_fields(F.struct("*"), df.schema, schema)) for df in dfs
    )


def read_with_merged_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each Avro file at ``paths`` with its writer schema and logical types, and union the results.

    Spark would apply one file's schema to all files and drop any extra fields. Instead, executors read the headers
    and each schema is scanned separately. Spark needs the paths on the driver to plan those scans, so they are
    collected, but only when the schemas differ.
    """

    @F.arrow_udf("string")
    def read_writer_schemas(locations: pa.Array) -> pa.Array:
        return pa.array(map(_read_writer_schema, locations.to_pylist()), pa.string())

    files_df = union_all(
        list_files(spark, path, recursive=False) for path in paths
    ).filter("size > 0")
    file_schemas_df = files_df.repartition(
        get_shuffle_partitions(spark), "location"
    ).select(read_writer_schemas("location").alias("schema"), "location")
    if file_schemas_df.select("schema").distinct().count() <= 1:
        return union_with_merged_schema([read_avro(spark, paths)])
    schema_groups = sorted(
        file_schemas_df.groupBy("schema").agg(F.collect_list("location")).collect()
    )
    return union_with_merged_schema(
        read_avro(spark, locations) for _, locations in schema_groups
    )


def _promote_fields(
    record: Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}

    def promote_field(field: StructField) -> Column:
        source = source_fields.get(field.name.lower())
        return (
            _promote_value(record[source.name], source.dataType, field.dataType)
            if source
            else F.lit(None).cast(field.dataType)
        )

    return [promote_field(field).alias(field.name) for field in target_schema]


def _promote_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    match target_type:
        case _ if source_type == target_type:
            return value
        case StructType():
            return F.when(
                value.isNotNull(),
                F.struct(*_promote_fields(value, source_type, target_type)),
            )
        case ArrayType():
            return F.transform(
                value,
                lambda x: _promote_value(
                    x, source_type.elementType, target_type.elementType
                ),
            )
        case MapType():
            return F.transform_values(
                value,
                lambda _, v: _promote_value(
                    v, source_type.valueType, target_type.valueType
                ),
            )
    return value.cast(target_type)


def _read_writer_schema(location: str) -> str:
    """Read the writer schema from an Avro file's header metadata, a map of string keys to bytes."""
    with open_range(location) as header:
        if header.read(len(_MAGIC)) == _MAGIC:
            while count := _read_long(header):
                if count < 0:
                    _read_long(header)
                for _ in range(abs(count)):
                    key, value = (header.read(_read_long(header)) for _ in range(2))
                    if key == b"avro.schema":
                        return value.decode()
    raise ValueError(f"Not an Avro file: {location}")


def _read_long(stream: BinaryIO) -> int:
    zigzag, shift, byte = 0, 0, 0x80
    while byte & 0x80:
        (byte,) = stream.read(1)
        zigzag = zigzag | (byte & 0x7F) << shift
        shift = shift + 7
    return zigzag >> 1 ^ -(zigzag & 1)
