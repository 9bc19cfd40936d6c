import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from jobloom.operators.contract import ContractError, apply_contract
from jobloom.sources.writers import write_output


def test_binds_by_position_and_renames(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    schema = StructType([StructField("id", LongType(), False), StructField("name", StringType())])
    out = apply_contract(df, schema)
    assert out.columns == ["id", "name"] and out.schema["id"].dataType == LongType()


def test_wrong_column_count_fails_at_once(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    with pytest.raises(ContractError):
        apply_contract(df, "x INT")


@pytest.mark.parametrize("ddl,schema", [("s string", "s BIGINT"), ("i int", "i DOUBLE"), ("d double", "d INT")])
def test_lossy_types_fail_at_once(spark, ddl, schema):
    with pytest.raises(ContractError):
        apply_contract(spark.createDataFrame([], ddl), schema)


def test_integer_accepted_as_string(spark):
    out = apply_contract(spark.createDataFrame([(7,)], "i int"), "s STRING")
    assert out.first().s == "7"


def test_null_in_required_field_fails_on_write(spark, workdir):
    df = spark.createDataFrame([(1,), (None,)], "x long")
    schema = StructType([StructField("x", LongType(), False)])
    with pytest.raises(Exception, match="NULL in required field x"):
        write_output(df, {"path": f"{workdir}/out", "schema": schema.jsonValue()})


def test_null_in_required_nested_field_fails(spark):
    df = spark.createDataFrame([((1,),), ((None,),)], "s struct<a:int>")
    schema = StructType([StructField("s", StructType([StructField("a", IntegerType(), False)]))])
    with pytest.raises(Exception, match="NULL in required field s.a"):
        apply_contract(df, schema).collect()


def test_integer_overflow_fails(spark):
    df = spark.createDataFrame([(2**40,)], "x long")
    with pytest.raises(Exception, match="out of range"):
        apply_contract(df, "x INT").collect()


def test_failed_overwrite_keeps_previous_target(spark, workdir):
    target = f"{workdir}/kept"
    spark.createDataFrame([(1,)], "x long").write.parquet(target)
    bad = spark.createDataFrame([(None,)], "x long")
    schema = StructType([StructField("x", LongType(), False)])
    with pytest.raises(Exception):
        write_output(bad, {"path": target, "mode": "overwrite", "schema": schema.jsonValue()})
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


@pytest.mark.parametrize(
    "ddl,schema", [("d double", "d FLOAT"), ("d decimal(10,4)", "d DECIMAL(10,2)"), ("d decimal(10,2)", "d DECIMAL(10,4)"), ("b binary", "b STRING")]
)
def test_narrowing_types_fail_at_once(spark, ddl, schema):
    with pytest.raises(ContractError):
        apply_contract(spark.createDataFrame([], ddl), schema)


def test_wider_types_keep_values(spark):
    df = spark.sql("SELECT CAST(1.5 AS FLOAT) AS f, CAST(1.25 AS DECIMAL(5,2)) AS d")
    assert apply_contract(df, "f DOUBLE, d DECIMAL(8,4)").selectExpr("f = 1.5 AND d = 1.25").first()[0]


@pytest.mark.parametrize("source, target", [("timestamp", "timestamp_ntz"), ("timestamp_ntz", "timestamp")])
def test_timestamps_with_and_without_zone_do_not_fit(spark, source, target):
    df = spark.sql(f"SELECT CAST('2024-03-31 02:30:00' AS {source}) AS t")
    with pytest.raises(ContractError):
        apply_contract(df, f"t {target}")
    assert apply_contract(df, f"t {source}").count() == 1


def test_overwrite_computes_its_result_once_and_keeps_the_target_on_any_failure(spark, workdir):
    target, seen = f"{workdir}/t", spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    df = spark.range(50).select(F.udf(count, "long")("id").alias("id"))
    output = {"path": target, "mode": "overwrite", "schema": "id long NOT NULL"}
    write_output(df, output)
    write_output(df, output)
    assert seen.value == 100
    with pytest.raises(Exception, match="broken"):
        write_output(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), {"path": target, "mode": "overwrite"})
    assert spark.read.parquet(target).count() == 50
