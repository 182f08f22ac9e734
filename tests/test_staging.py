import datetime as dt

from lakeloom.plans import staging


def test_conform_casts_leniently(spark):
    df = spark.createDataFrame(
        [("abc", "40.0", "bad", "2018-07-01T08:00:00.000000+02:00")],
        "price string, qty string, when string, arrived string",
    )
    out = staging.conform(
        df,
        [("price", "double", "price"), ("qty", "count", "qty"), ("when", "ts", "when"), ("arrived", "instant", "arrived")],
    ).collect()[0]
    assert out["price"] is None
    assert out["qty"] == 40
    assert out["when"] is None
    # The offset is applied: 08:00 at +02:00 is 06:00 UTC.
    assert out["arrived"] == dt.datetime(2018, 7, 1, 6, 0, 0)


def test_stg_products_renames_and_rounds(spark):
    df = spark.createDataFrame(
        [("p1", "cat", 40.0, 12.0, None, 500.0, 1.0, 2.0, 3.0, dt.datetime(2016, 1, 1), "2018-07-01T02:00:00+00:00", "f", "_reference")],
        "product_id string, product_category_name string, product_name_lenght double, product_description_lenght double, "
        "product_photos_qty double, product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double, updated_at timestamp_ntz, _ingested_at string, _source_file string, _batch_id string",
    )
    row = staging.stg_products(df).collect()[0]
    assert row["product_name_length"] == 40 and row["product_description_length"] == 12
    assert row["product_photos_qty"] is None
    assert "product_name_lenght" not in staging.stg_products(df).columns


def test_missing_column_becomes_typed_null(spark):
    df = spark.createDataFrame([("s1",)], "seller_id string")
    out = staging.stg_sellers(df)
    assert out.schema["_ingested_at"].dataType.simpleString() == "timestamp_ntz"
    assert out.collect()[0]["seller_city"] is None
