"""Queries whose result allows a choice (ties, estimates, JSON text), checked by
properties and by brute force on the same tables."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from jobloom.plans import derivations, described, reports, residents, storage, versions
from jobloom.plans.tables import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def comparable(df):
    """Maps cannot take part in set operations; compare them as sorted entry lists."""
    return df.select(*[
        F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
        for f in df.schema.fields
    ])


def same_multiset(a, b):
    a, b = comparable(a), comparable(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def contained(a, b):
    return comparable(a).exceptAll(comparable(b.select(*a.columns))).count() == 0


def test_latest_listing_per_house(spark, data_dir):
    lv = table(spark, data_dir, "listing_versions")
    out = versions.latest_listing_per_house(spark, data_dir)
    assert out.columns == lv.columns
    assert out.count() == out.select("house_id").distinct().count() == lv.select("house_id").distinct().count()
    best = lv.groupBy("house_id").agg(F.max("changed_at").alias("changed_at"))
    assert out.join(best, ["house_id", "changed_at"], "left_anti").count() == 0
    assert contained(out, lv)
    again = versions.dedupe(out, "house_id", "changed_at")
    assert same_multiset(again, out)


def test_latest_listing_keep_ties(spark, data_dir):
    lv = table(spark, data_dir, "listing_versions")
    best = lv.groupBy("house_id").agg(F.max("changed_at").alias("changed_at"))
    brute = lv.join(best, ["house_id", "changed_at"], "left_semi")
    assert same_multiset(versions.latest_listing_keep_ties(spark, data_dir), brute)


@pytest.mark.parametrize("name,pick", [("latest_person_version", F.max), ("first_person_version", F.min)])
def test_person_versions(spark, data_dir, name, pick):
    persons = table(spark, data_dir, "persons")
    out = getattr(versions, name)(spark, data_dir)
    assert out.count() == persons.select("id").distinct().count() == out.select("id").distinct().count()
    assert out.exceptAll(persons).count() == 0
    if name == "latest_person_version":
        best = persons.groupBy("id").agg(F.max("updated_at").alias("best"))
        check = out.join(best, "id").filter(~F.col("updated_at").eqNullSafe(F.col("best")))
    else:
        has_null = persons.groupBy("id").agg(F.min(F.col("updated_at").isNull().cast("int")).alias("_"),
                                             F.max(F.col("updated_at").isNull().cast("int")).alias("any_null"),
                                             pick("updated_at").alias("best"))
        expected = F.when(F.col("any_null") == 1, F.lit(None)).otherwise(F.col("best"))
        check = out.join(has_null, "id").filter(~F.col("updated_at").eqNullSafe(expected))
    assert check.count() == 0


def test_listing_dedupe_audit(spark, data_dir):
    lv = table(spark, data_dir, "listing_versions")
    out = versions.listing_dedupe_audit(spark, data_dir)
    assert same_multiset(out.drop("_rn", "keep_record"), lv)
    per_house = out.groupBy("house_id").agg(
        F.count("*").alias("n"), F.min("_rn").alias("lo"), F.max("_rn").alias("hi"),
        F.countDistinct("_rn").alias("d"), F.sum((F.col("keep_record") == "keep").cast("int")).alias("keeps"),
    )
    assert per_house.filter("lo != 1 OR hi != n OR d != n OR keeps != 1").count() == 0
    best = lv.groupBy("house_id").agg(F.max("changed_at").alias("changed_at"))
    kept = out.filter("keep_record = 'keep'").select("house_id", "changed_at")
    assert same_multiset(kept, best.select("house_id", "changed_at"))
    w = Window.partitionBy("house_id").orderBy(F.desc("changed_at"))
    ordered = out.withColumn("prev_at", F.lag("changed_at").over(w.orderBy("_rn"))).filter("prev_at < changed_at")
    assert ordered.count() == 0


def test_person_version_history(spark, data_dir):
    persons = table(spark, data_dir, "persons").filter("updated_at IS NOT NULL")
    out = versions.person_version_history(spark, data_dir)
    keys = persons.select("id", F.col("updated_at").alias("valid_from")).distinct()
    assert same_multiset(out.select("id", "valid_from"), keys)
    w = Window.partitionBy("id").orderBy("valid_from")
    brute = keys.withColumn("valid_to", F.lead("valid_from").over(w))
    assert same_multiset(out.select("id", "valid_from", "valid_to"), brute)
    assert out.filter(F.col("is_current") != F.col("valid_to").isNull()).count() == 0
    versions_rows = persons.select("id", F.col("updated_at").alias("valid_from"), "firstname", "lastname", "email")
    assert out.select("id", "valid_from", "firstname", "lastname", "email").exceptAll(versions_rows).count() == 0


def test_approx_houses_changed_per_month(spark, data_dir):
    out = reports.approx_houses_changed_per_month(spark, data_dir)
    lv = table(spark, data_dir, "listing_versions")
    exact = lv.groupBy(F.trunc(F.to_date("changed_at"), "month").cast("timestamp_ntz").alias("change_month")).agg(
        F.countDistinct("house_id").alias("exact"), F.countDistinct("change_id").alias("changes"))
    joined = out.join(exact, ["change_month", "changes"], "full")
    assert joined.count() == out.count() == exact.count()
    assert joined.filter(F.abs(F.col("houses_est") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_approx_price_quantiles_per_city(spark, data_dir):
    out = reports.approx_price_quantiles_per_city(spark, data_dir).collect()
    houses = table(spark, data_dir, "houses").select("city", reports.euro_price("asking_price").alias("p")).filter("p IS NOT NULL")
    prices = {}
    for r in houses.collect():
        prices.setdefault(r.city, []).append(r.p)
    assert {r.city for r in out} == set(prices)
    for r in out:
        values = sorted(prices[r.city])
        n = len(values)
        assert r.priced == n
        for q, got in ((0.5, r.p50_eur), (0.9, r.p90_eur)):
            assert got in values
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - q * n) for k in ranks) <= tolerance + 1


def test_listing_rename_swap_values(spark, data_dir):
    lv = table(spark, data_dir, "listing_versions")
    out = derivations.listing_rename_swap(spark, data_dir)
    assert out.columns[-2:] == ["loaded_at", "changed_at"] and out.columns[2] == "price_text"
    back = out.select(*[F.col(c) for c in out.columns]).toDF(*lv.columns[:11], "changed_at", "loaded_at")
    assert same_multiset(back, lv)


def test_listing_details_json_against_python(spark, data_dir):
    lv = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "details").distinct()
    got = {r.change_id: r for r in derivations.listing_details_json(spark, data_dir).distinct().collect()}
    for row in lv.collect():
        try:
            obj = json.loads(row.details) if row.details is not None else None
        except ValueError:
            obj = None
        r = got[row.change_id]
        if not isinstance(obj, dict):
            assert (r.area_m2, r.source, r.viewings, r.agent_office, r.summary) == (None,) * 5
            continue
        assert r.area_m2 == obj.get("area_m2") and r.source == obj.get("source")
        assert r.viewings == obj.get("viewings")
        assert r.agent_office == (obj.get("agent") or {}).get("office")
        summary = {k: v for k, v in (("house_id", row.house_id), ("area_m2", obj.get("area_m2")), ("source", obj.get("source"))) if v is not None}
        assert r.summary == json.dumps(summary, separators=(",", ":"), ensure_ascii=False)


def test_listing_price_per_m2(spark, data_dir):
    for r in derivations.listing_price_per_m2(spark, data_dir).collect():
        if r.price_amount is None or not r.area_m2:
            assert r.price_per_m2 is None
        else:
            assert abs(r.price_per_m2 - r.price_amount / r.area_m2) <= 0.005 + 1e-9


def test_feed_persons_upsert(spark, data_dir):
    out = residents.feed_persons_upsert(spark, data_dir)
    persons = table(spark, data_dir, "persons").filter("updated_at IS NOT NULL")
    assert out.count() == out.select("id").distinct().count()
    best = out.groupBy("id").agg(F.max("updated_at").alias("u"))
    person_best = persons.groupBy("id").agg(F.max("updated_at").alias("p"))
    assert out.join(person_best, "id").filter("updated_at < p").count() == 0
    assert set(r.origin for r in out.select("origin").distinct().collect()) <= {"feed", "persons"}
    assert best.count() >= person_best.count()


def test_feed_persons_reconcile_states(spark, data_dir):
    out = residents.feed_persons_reconcile(spark, data_dir)
    assert out.count() == out.select("id").distinct().count()
    persons_ids = table(spark, data_dir, "persons").select("id").distinct()
    missing = out.filter("state = 'missing'").select("id")
    new = out.filter("state = 'new'").select("id")
    assert new.join(persons_ids, "id").count() == 0
    assert missing.join(persons_ids, "id", "left_anti").count() == 0


def test_listing_flatten(spark, data_dir):
    out = derivations.listing_flatten(spark, data_dir)
    assert "rooms.bedrooms" in out.columns and "location.district" in out.columns
    assert "location.geo" not in out.columns and "tags" not in out.columns and "attrs" not in out.columns
    assert out.count() == table(spark, data_dir, "listing_versions").count()


def test_write_listing_parquet_round_trip(spark, data_dir):
    out = storage.write_listing_parquet(spark, data_dir)
    lv = table(spark, data_dir, "listing_versions")
    assert out.schema == lv.schema
    assert same_multiset(out, lv)


def test_job_result_without_write(spark, data_dir):
    out = described.job_result_without_write(spark, data_dir)
    assert "agent_note" not in out.columns and out.columns[-1] == "status_clean"
    assert out.count() == table(spark, data_dir, "listing_versions").count()
    assert not any(name.startswith("never_written") for name in os.listdir(spark.sparkContext.getCheckpointDir().replace("file:", "")))


def test_job_run_any_document(spark, data_dir):
    out = described.job_run_any_document(spark, data_dir)
    lv = table(spark, data_dir, "listing_versions")
    houses = table(spark, data_dir, "houses").select("house_id")
    assert out.agg(F.sum("changes")).first()[0] == lv.join(houses, "house_id", "left_semi").select("change_id").distinct().count()


def test_feed_persons_upsert_brute_force(spark, data_dir):
    out = residents.feed_persons_upsert(spark, data_dir)
    feed = residents.validate_feed_lines(table(spark, data_dir, "feed_lines")).filter("reason IS NULL")
    candidates = (
        table(spark, data_dir, "persons").select("id", "firstname", "lastname", "updated_at", F.lit("persons").alias("origin"))
        .unionByName(feed.select("id", "firstname", "lastname", "updated_at", F.lit("feed").alias("origin")))
        .filter("updated_at IS NOT NULL")
    )
    best = candidates.groupBy("id").agg(F.max("updated_at").alias("updated_at"))
    at_best = candidates.join(best, ["id", "updated_at"])
    expected = at_best.groupBy("id", "updated_at").agg(
        F.when(F.max((F.col("origin") == "feed").cast("int")) == 1, F.lit("feed")).otherwise(F.lit("persons")).alias("origin")
    )
    assert same_multiset(out.select("id", "updated_at", "origin"), expected)
    assert contained(out.select("id", "firstname", "lastname", "updated_at", "origin"),
                     at_best.select("id", "firstname", "lastname", "updated_at", "origin"))


def test_scan_listing_parquet_is_the_table(spark, data_dir):
    out = storage.scan_listing_parquet(spark, data_dir)
    assert same_multiset(out, table(spark, data_dir, "listing_versions"))


def test_feed_validation_splits_every_line_once(spark, data_dir, workdir):
    target = f"{workdir}/validated"
    lines = table(spark, data_dir, "feed_lines")
    valid = residents.validate_feed_to(spark, lines, target)
    quarantined = residents.feed_quarantine(spark, target)
    ids = lines.select("line_id").distinct()
    both = valid.select("line_id").unionByName(quarantined.select("line_id"))
    assert same_multiset(both, ids)
    assert quarantined.filter("reason IS NULL").count() == 0
    assert quarantined.select("line_id", "path", "line_no", "value").exceptAll(lines.select("line_id", "path", "line_no", "value")).count() == 0


def test_resident_id_validation_splits_every_house_once(spark, data_dir, workdir):
    from jobloom.functions.text import strip_ws

    target = f"{workdir}/houses_checked"
    houses = table(spark, data_dir, "houses")
    residents.write_validated(residents.check_resident_ids(houses), target,
                              ["house_id", "resident_key", "city"], ["house_id", "resident_id"])
    accepted = residents.read_outcome(spark, target, residents.ACCEPTED, ["house_id", "resident_key", "city"])
    rejected = residents.read_outcome(spark, target, residents.QUARANTINED, ["house_id", "resident_id", "reason"])
    assert same_multiset(accepted.select("house_id").unionByName(rejected.select("house_id")), houses.select("house_id"))
    blank = rejected.filter(F.col("resident_id").isNull() | (strip_ws("resident_id") == ""))
    assert blank.filter("reason != 'missing'").count() == 0
    assert rejected.exceptAll(blank).filter("reason != 'malformed'").count() == 0
