import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from jobloom.plans.jobs import run_job
from jobloom.plans.storage import EXACT_CSV, EXACT_CSV_READ, read_partitioned
from jobloom.sources.readers import read_inputs, read_source
from jobloom.sources.writers import OutputError, write_output

# Made-up rows with awkward text: padding, empty text, NULL, separators, quotes, accents.
ODD_TEXT = [
    (1, "  padded  "),
    (2, ""),
    (3, None),
    (4, 'quote " inside'),
    (5, "comma, semicolon; pipe |"),
    (6, "Ëlsa"),
    (7, "Élsa"),
]


def odd_df(spark):
    return spark.createDataFrame(ODD_TEXT, "id long, txt string")


def test_source_without_path_fails_before_reading(spark):
    with pytest.raises(KeyError):
        read_source(spark, {"alias": "x", "format": "parquet"})
    with pytest.raises(KeyError):
        read_source(spark, {"input": {}, "output": {}, "transformations": []})


def test_repeated_alias_is_rejected(spark, workdir):
    odd_df(spark).write.parquet(f"{workdir}/t")
    src = {"alias": "t", "format": "parquet", "path": f"{workdir}/t"}
    with pytest.raises(ValueError):
        read_inputs(spark, [src, dict(src)])


def test_unknown_format_fails(spark, workdir):
    odd_df(spark).write.parquet(f"{workdir}/t")
    with pytest.raises(Exception):
        read_source(spark, {"path": f"{workdir}/t", "format": "no_such_format"}).collect()


@pytest.mark.parametrize("sep", [",", ";", "|"])
def test_csv_round_trip_keeps_text_exactly(spark, workdir, sep):
    target = f"{workdir}/csv"
    write_output(odd_df(spark), {"path": target, "format": "csv", "options": {**EXACT_CSV, "header": True, "sep": sep}})
    back = read_source(spark, {"path": target, "format": "csv", "schema": "id BIGINT, txt STRING",
                               "options": {**EXACT_CSV_READ, "header": True, "sep": sep}})
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(odd_df(spark).collect(), key=lambda r: r.id)


def test_json_and_orc_and_xml_round_trips(spark, workdir):
    df = odd_df(spark)
    xml_read = {"rowTag": "row", "ignoreSurroundingSpaces": False}
    for fmt, options, read_options in (("json", {}, {}), ("orc", {}, {}), ("xml", {"rowTag": "row"}, xml_read)):
        target = f"{workdir}/{fmt}"
        write_output(df, {"path": target, "format": fmt, "options": options})
        back = read_source(spark, {"path": target, "format": fmt, "schema": "id BIGINT, txt STRING", "options": read_options})
        got = sorted(back.collect(), key=lambda r: r.id)
        assert [(r.id, r.txt) for r in got] == sorted(ODD_TEXT), fmt


def test_text_is_the_default_format(spark, workdir):
    target = f"{workdir}/text"
    spark.createDataFrame([("a",), ("",), ("  b\t",)], "value string").coalesce(1).write.text(target)
    back = read_source(spark, {"path": target})
    assert sorted(r.value for r in back.collect()) == ["", "  b\t", "a"]


def test_save_modes(spark, workdir):
    target = f"{workdir}/modes"
    df = odd_df(spark)
    write_output(df, {"path": target})
    with pytest.raises(AnalysisException):
        write_output(df, {"path": target})
    write_output(df.limit(1), {"path": target, "mode": "ignore"})
    assert spark.read.parquet(target).count() == 7
    write_output(df, {"path": target, "mode": "append"})
    assert spark.read.parquet(target).count() == 14
    write_output(df.limit(2), {"path": target, "mode": "overwrite"})
    assert spark.read.parquet(target).count() == 2


def test_empty_result_and_all_null_column_are_written(spark, workdir):
    df = spark.createDataFrame([(1, None)], "id long, n string")
    write_output(df.filter("id > 5"), {"path": f"{workdir}/empty"})
    assert spark.read.parquet(f"{workdir}/empty").count() == 0
    write_output(df, {"path": f"{workdir}/nulls"})
    assert spark.read.parquet(f"{workdir}/nulls").first().n is None


def test_partitioned_write_keeps_values_and_prunes(spark, workdir, capsys):
    target = f"{workdir}/parts"
    df = spark.createDataFrame([(1, "07", 2024), (2, "Maro ", None), (3, "maro", 2025)], "id long, city string, y int")
    write_output(df, {"path": target, "partitionBy": ["city", "y"]})
    back = read_partitioned(spark, target, df.schema, ["city", "y"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    back.filter(F.col("city") == "07").explain()
    assert "PartitionFilters: [isnotnull(city" in capsys.readouterr().out


def test_missing_partition_column_fails_before_writing(spark, workdir):
    with pytest.raises(OutputError):
        write_output(odd_df(spark), {"path": f"{workdir}/never", "partitionBy": "nope"})
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{workdir}/never")


def test_overwriting_an_input_is_refused(spark, workdir):
    target = f"{workdir}/input"
    odd_df(spark).write.parquet(target)
    df = spark.read.parquet(target).withColumn("u", F.upper("txt"))
    with pytest.raises(OutputError):
        write_output(df, {"path": target, "mode": "overwrite"})
    assert spark.read.parquet(target).count() == 7


def test_dynamic_partition_overwrite_replaces_only_written_days(spark, workdir):
    from jobloom.plans.storage import load_arrival_days

    rows = [(1, 10, "$1", "sold", "2024-01-01 10:00:00", "2024-01-01 10:00:05"),
            (2, 10, "$2", "sold", "2024-01-02 10:00:00", "2024-01-02 10:00:05"),
            (2, 10, "$2", "sold", "2024-01-02 10:00:00", "2024-01-02 10:00:05")]
    lv = spark.createDataFrame(rows, "change_id long, house_id long, money string, status string, changed_at string, loaded_at string") \
        .withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz")).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    target = f"{workdir}/days"
    load_arrival_days(lv, target)
    import datetime as dt
    load_arrival_days(lv, target, [dt.date(2024, 1, 2)])
    assert sorted(r.change_id for r in spark.read.parquet(target).collect()) == [1, 2]


def test_overwrite_guard_with_declared_input_globs(spark, workdir):
    from jobloom.plans.jobs import run_job

    target = f"{workdir}/globbed"
    odd_df(spark).write.parquet(f"{target}/part=1")
    job = {"input": {"alias": "t", "format": "parquet", "path": f"{target}/part=*"},
           "transformations": [], "output": {"path": target, "mode": "overwrite"}}
    with pytest.raises(OutputError):
        run_job(spark, job)
    assert spark.read.parquet(target).count() == 7


def test_source_alias_qualifies_columns(spark, workdir):
    odd_df(spark).write.parquet(f"{workdir}/aliased")
    df = read_source(spark, {"alias": "lv", "format": "parquet", "path": f"{workdir}/aliased"})
    assert df.select("lv.id").count() == 7


@pytest.mark.parametrize("case", ["glob", "folder above", "function"])
def test_overwriting_a_part_of_the_input_is_refused(spark, workdir, case):
    root, other = f"{workdir}/root", f"{workdir}/other"
    df = spark.createDataFrame([(1, "A"), (2, "B")], "id long, city string")
    df.write.partitionBy("city").parquet(root)
    df.write.parquet(other)
    source = {"glob": f"{root}/city=*", "folder above": root, "function": other}[case]
    job = {"input": {"alias": "a", "format": "parquet", "path": source}, "transformations": [],
           "output": {"path": f"{root}/city=B", "mode": "overwrite"}}
    functions = [lambda _: spark.read.parquet(f"{root}/city=B")] if case == "function" else []
    with pytest.raises(OutputError):
        run_job(spark, job, *functions)
    assert spark.read.parquet(root).count() == 2
    run_job(spark, {**job, "output": {"path": f"{workdir}/sibling", "mode": "overwrite"}})
    assert spark.read.parquet(f"{workdir}/sibling").count() == 2
