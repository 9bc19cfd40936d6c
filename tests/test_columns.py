import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType
from pyspark.testing import assertDataFrameEqual

from jobloom.operators.columns import derive_column, drop_column, flatten_structs, rename_columns
from tests.fixtures import meter_readings


def test_derive_sees_previous_step(spark):
    readings = derive_column(meter_readings(spark).where("meter = 'B'"), "wh", "kwh * 1000")
    assert derive_column(readings, "wh_text", "concat(wh, ' Wh')").first().wh_text == "1000 Wh"


def test_derive_replaces_in_place(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    out = derive_column(df, "x", "x * 10")
    assert out.columns == ["x", "y"] and out.first().x == 10


def test_drop_picks_one_side_of_a_join(spark):
    a = spark.createDataFrame([(1, "x")], "id long, v string").alias("a")
    b = spark.createDataFrame([(1, "y")], "id long, w string").alias("b")
    joined = a.join(b, F.expr("a.id = b.id"))
    out = drop_column(joined, "b.id")
    assert out.columns == ["id", "v", "w"]


def test_drop_unknown_name_is_a_no_op(spark):
    df = spark.createDataFrame([(1,)], "id long")
    assert drop_column(df, "nope").columns == ["id"]


def test_rename_moves_each_name_once_along_a_chain(spark):
    df = meter_readings(spark).select("meter", "read_at", "kwh", "flags")
    out = rename_columns(df, {"meter": "read_at", "read_at": "kwh", "kwh": "total", "volts": "flags"})
    assert out.columns == ["read_at", "kwh", "total", "flags"]
    assert out.collect() == df.collect()


def test_rename_three_way_cycle(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "b", "b": "c", "c": "a"})
    assert out.columns == ["b", "c", "a"] and tuple(out.first()) == (1, 2, 3)


def test_rename_then_inverse_changes_nothing(spark):
    df = meter_readings(spark)
    mapping = {"meter": "kwh", "kwh": "read_at", "read_at": "hour"}
    inverse = {v: k for k, v in mapping.items()}
    assertDataFrameEqual(rename_columns(rename_columns(df, mapping), inverse), df)


@pytest.mark.parametrize("mapping", [{"meter": "kwh"}, {"meter": "x", "kwh": "x"}])
def test_rename_rejects_repeated_names(spark, mapping):
    with pytest.raises(ValueError):
        rename_columns(meter_readings(spark), mapping)


def test_rename_is_case_sensitive_and_handles_dots(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, A int")
    out = rename_columns(df, {"a.b": "ab", "a": "z"})
    assert out.columns == ["ab", "A"]


def test_flatten_lifts_one_level_and_omits_nested(spark):
    out = flatten_structs(meter_readings(spark))
    assert out.columns == ["meter", "read_at", "kwh", "place.street", "place.floor", "device.model"]
    parts = {r.kwh: tuple(r[3:]) for r in out.collect()}
    assert len(parts) == 7 and parts[7] == (None, None, "v2") and parts[9] == ("Elm", None, None)


def test_flatten_keeps_null_struct_rows_and_drops_maps(spark):
    schema = StructType([
        StructField("s", StructType([StructField("x", StringType()), StructField("m", MapType(StringType(), StringType()))])),
        StructField("m", MapType(StringType(), StringType())),
    ])
    df = spark.createDataFrame([(None, None), (("1", {"a": "b"}), {"k": "v"})], schema)
    out = flatten_structs(df)
    assert out.columns == ["s.x"]
    assert sorted(r[0] or "" for r in out.collect()) == ["", "1"]


def test_flatten_output_can_be_flattened_again(spark):
    once = flatten_structs(meter_readings(spark))
    assertDataFrameEqual(flatten_structs(once), once)


def test_flatten_rejects_a_generated_name_that_exists(spark):
    df = spark.createDataFrame([((1,), 2)], "s struct<x:int>, `s.x` int")
    with pytest.raises(ValueError):
        flatten_structs(df)
