"""Reports on small sales tables, with results worked out by hand. Rows are made up for the test."""

import datetime as dt

from lakeloom.plans import reports

FACT = "customer_unique_id string, order_date date, price double"
DAILY = "order_date date, order_count long, order_item_count long, canceled_item_count long, revenue double"


def day(text):
    return dt.date.fromisoformat(text)


def test_cohorts_have_every_month(spark):
    rows = [("a", day("2018-01-31"), 1.0), ("a", day("2018-03-01"), 2.5), ("a", day("2018-03-02"), 0.5), ("b", day("2018-01-01"), 4.0),
            ("c", day("2018-03-31"), 8.0), (None, day("2018-05-01"), 9.0)]
    found = sorted(map(tuple, reports.customer_cohorts(spark.createDataFrame(rows, FACT)).collect()))
    january, march = day("2018-01-01"), day("2018-03-01")
    assert found == [(january, 0, 2, 2, 5.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 3.0), (march, 0, 1, 1, 8.0)]
    assert reports.customer_cohorts(spark.createDataFrame([], FACT)).count() == 0


def test_restated_days(spark):
    before = [(day("2018-01-01"), 1, 1, 0, 10.0), (day("2018-01-02"), 1, 1, 0, 10.0), (day("2018-01-03"), 1, 1, 0, 10.0), (day("2018-01-05"), 1, 2, 0, 10.0)]
    after = [(day("2018-01-01"), 1, 1, 0, 10.004), (day("2018-01-02"), 1, 1, 0, 10.005), (day("2018-01-04"), 2, 3, 1, 7.0), (day("2018-01-05"), 1, 2, 1, 10.0),
             (day("2018-01-06"), 1, 1, 0, 1.0)]
    first, second, none = (spark.createDataFrame(rows, DAILY) for rows in (before, after, []))
    found = {r["order_date"].day: tuple(r)[1:] for r in reports.restated_sales_days(first, second).collect()}
    assert found == {
        2: (1, 1, 1, 1, 0, 0, 10.0, 10.005), 3: (1, 0, 1, 0, 0, 0, 10.0, 0.0),
        4: (0, 2, 0, 3, 0, 1, 0.0, 7.0), 5: (1, 1, 2, 2, 0, 1, 10.0, 10.0),
    }
    assert reports.restated_sales_days(none, second).count() == 0
