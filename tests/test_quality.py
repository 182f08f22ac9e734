import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.operators import quality as q
from lakeloom.plans import checks


def test_row_checks_fail_and_pass(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "zz")], "k int, v string")
    assert q.check_not_null(df, "v").count() == 1
    assert q.check_unique(df, "k").count() == 1
    assert q.check_unique(df.where("k = 2"), "k").count() == 0
    assert [r["value"] for r in q.check_accepted_values(df, "v", ["a"]).collect()] == ["zz"]
    assert q.check_between(df, "k", 1, 1).count() == 1
    assert q.check_between(df, "k", None, 5).count() == 0


def test_relationship_ignores_null_keys(spark):
    child = spark.createDataFrame([("a",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r["k"] for r in q.check_relationship(child, "k", parent, "k").collect()] == ["x"]


def test_freshness_exactly_seven_days_fails(spark):
    as_of = dt.datetime(2018, 10, 20)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=7),)], "_ingested_at timestamp_ntz")
    row = q.check_freshness(df, "_ingested_at", 7.0, as_of).collect()[0]
    assert row["age_days"] == 7.0 and row["passed"] is False
    newer = spark.createDataFrame([(as_of - dt.timedelta(days=6, hours=23),)], "_ingested_at timestamp_ntz")
    assert q.check_freshness(newer, "_ingested_at", 7.0, as_of).collect()[0]["passed"] is True
    empty = spark.createDataFrame([], "_ingested_at timestamp_ntz")
    assert q.check_freshness(empty, "_ingested_at", 7.0, as_of).collect()[0]["passed"] is False


def test_mean_null_passes(spark):
    empty = spark.createDataFrame([], "review_score int")
    assert q.check_mean_between(empty, "review_score", 3.5, 4.7).collect()[0]["passed"] is True


def test_schema_check_reorder_extra_retype(spark):
    expected = schemas.published_schema("dim_customer")
    reordered = schemas.struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reversed(expected.fields)))
    assert q.schema_problems(reordered, expected) == []
    extra = schemas.struct(schemas.GOLD["dim_customer"] + ", extra int")
    assert q.schema_problems(extra, expected) == [("extra", "extra", None, "int")]
    retyped = schemas.struct(schemas.GOLD["dim_customer"].replace("customer_city string", "customer_city int"))
    assert q.schema_problems(retyped, expected)[0][1] == "type"


def test_suite_has_61_checks_and_tags_exclude(spark):
    as_of = dt.datetime(2018, 10, 20)
    assert len(checks.suite(as_of)) == 61
    assert len(checks.suite(as_of, ("volume", "freshness"))) == 58


def test_gate_fails_on_bad_score_then_passes(spark):
    # Score 99 is a made-up bad value for the test.
    good = spark.createDataFrame([("r1", "o1", 4)], "review_id string, order_id string, review_score int")
    bad = good.unionByName(spark.createDataFrame([("r2", "o1", 99)], "review_id string, order_id string, review_score int"))
    rng = [c for c in checks.suite(dt.datetime(2018, 10, 20)) if c.model == "silver_order_reviews" and c.test == "between"]
    assert q.run_checks(spark, {"silver_order_reviews": bad}, rng).collect()[0]["passed"] is False
    assert q.run_checks(spark, {"silver_order_reviews": good}, rng).collect()[0]["passed"] is True


def test_fused_checks_one_pass(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    cs = [q.Check("t", "not_null", "a", measure=lambda: q.count_where(F.col("a").isNull())),
          q.Check("t", "not_null", "b", measure=lambda: q.count_where(F.col("b").isNull()))]
    rows = {r["column_name"]: r["failures"] for r in q.run_checks(spark, {"t": df}, cs).collect()}
    assert rows == {"a": 0, "b": 1}


def test_contracts_fail_as_a_whole(spark):
    good = spark.createDataFrame([("dim_date", "schema", True)], "dataset string, check string, passed boolean")
    checks.require_contracts(good)
    with pytest.raises(checks.ContractsFailed, match="no contracts"):
        checks.require_contracts(good.where("false"))
    with pytest.raises(checks.ContractsFailed, match="dim_date.row_count"):
        checks.require_contracts(good.unionByName(good.selectExpr("dataset", "'row_count' as check", "false as passed")))
    with pytest.raises(checks.ContractsFailed, match="silver_orders.freshness"):  # nothing was ever published
        checks.require_contracts(checks.verify_contracts(spark, {}))
