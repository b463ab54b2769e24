"""Edge cases on small hand-made rows, with expectations worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmarts.functions.clock import clock_minutes
from sparkmarts.functions.text import clean_text
from sparkmarts.operators import attendance as at
from sparkmarts.operators import fraud as fr
from sparkmarts.operators import passengers as ps
from sparkmarts.operators import postings as po
from sparkmarts.operators import quality as q
from sparkmarts.operators import retail as rt
from sparkmarts.sources.messages import bad_message_reasons, parse_payment_messages, usable_events

ENRICHED = ("customer_id string, transaction_id string, amount double, customer_risk_score double, "
            "previous_fraud_count int, is_velocity_burst boolean")


def flagged_alerts(spark, rows):
    df = spark.createDataFrame(rows, ENRICHED)
    return fr.build_alerts(fr.add_rule_flags(df)).orderBy("transaction_id").collect()


def test_thresholds_are_strict(spark):
    rows = [("C", "t1", 8000.0, 0.7, 1, False), ("C", "t2", None, 0.1, 0, None)]
    out = fr.add_rule_flags(spark.createDataFrame(rows, ENRICHED)).orderBy("transaction_id").collect()
    assert [(r.high_amount_flag, r.high_customer_risk_flag, r.fraud_rule_triggered) for r in out] == [
        (False, False, False), (False, False, False)]


@pytest.mark.parametrize("row, reason, severity", [
    (("C", "a", 8000.01, 0.0, 0, False), "HIGH_AMOUNT", "HIGH"),
    (("C", "b", 10000.0, 0.0, 0, False), "EXTREME_AMOUNT", "CRITICAL"),
    (("C", "c", 9000.0, 0.9, 0, False), "HIGH_AMOUNT", "CRITICAL"),
    (("C", "d", 10.0, 0.71, 0, False), "HIGH_CUSTOMER_RISK", "HIGH"),
    (("C", "e", 10.0, 0.0, 2, True), "REPEAT_FRAUD_HISTORY", "MEDIUM"),
    (("C", "f", None, 0.0, 0, True), "VELOCITY_BURST", "MEDIUM"),
])
def test_alert_reason_and_severity(spark, row, reason, severity):
    (alert,) = flagged_alerts(spark, [row])
    assert (alert.alert_reason, alert.severity) == (reason, severity)
    assert alert.alert_key == f"C:{row[1]}"
    assert len(alert.alert_id) == 64


def test_unknown_customer_gets_defaults(spark):
    events = spark.createDataFrame([("CUST_1", "t"), (" cust_1", "u")], "customer_id string, transaction_id string")
    profiles = spark.createDataFrame([("CUST_1", None, None, None, None, None)],
                                     "customer_id string, customer_risk_score double, kyc_verified boolean, "
                                     "account_age_days int, previous_fraud_count int, avg_transaction_amount double")
    out = {r.transaction_id: r for r in fr.enrich_with_profiles(events, profiles).collect()}
    assert out["t"].has_profile and not out["u"].has_profile
    for r in out.values():
        assert (r.customer_risk_score, r.kyc_verified, r.account_age_days, r.previous_fraud_count,
                r.avg_transaction_amount) == (0.0, False, 0, 0, 0.0)


def _messages(spark, payloads):
    rows = [(i, dt.datetime(2026, 3, 1, 0, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id long, kafka_timestamp timestamp, payload string")


def test_parsing_keeps_broken_rows_and_types_strictly(spark):
    # Payloads made up for the test, including deliberately truncated and non-JSON ones.
    msgs = _messages(spark, [
        '{"transaction_id": "t", "customer_id": "C", "event_time": "2026-05-01T23:30:00-02:00", "amount": "12.5"}',
        '{"transaction_id": "t", "amou', "plain text", "", None,
        '{"transaction_id": 7, "customer_id": "C", "event_time": "2026-05-01T10:00:00Z", "is_international": "yes"}',
    ])
    parsed = parse_payment_messages(msgs).orderBy("message_id").collect()
    assert [r.corrupt for r in parsed] == [False, True, True, True, True, False]
    assert parsed[0].amount is None and parsed[0].transaction_id == "t"
    assert parsed[1].json_str.startswith('{"transaction_id"') and parsed[1].transaction_id is None
    assert parsed[5].transaction_id is None and parsed[5].is_international is None
    (event,) = usable_events(msgs).collect()
    assert event.bronze_date == dt.date(2026, 5, 2)
    reasons = {r.message_id: r.reason for r in bad_message_reasons(msgs).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "missing_transaction_id"}


def test_baseline_risk_score(spark):
    df = spark.createDataFrame([(1000.0, False, False, False), (20000.0, False, False, False),
                                (15000.0, True, True, True), (None, False, False, False)],
                               "amount double, is_international boolean, is_high_risk_merchant boolean, "
                               "is_velocity_burst boolean")
    assert [r[0] for r in df.select(fr.baseline_risk_score()).collect()] == [0.1, 0.38, 0.99, None]


def test_velocity_window_counts_distinct_and_spans_buckets(spark):
    # Payment rows made up for the test.
    base = dt.datetime(2026, 3, 1, 0, 58, 0)
    rows = [(1, "C", "a", base), (2, "C", "a", base),  # a re-delivery counts once
            (3, "C", "b", base + dt.timedelta(seconds=150)),
            (4, "C", "c", base + dt.timedelta(seconds=300)),  # crosses the hour bucket, window end inclusive
            (5, "D", "d", base + dt.timedelta(seconds=300))]
    df = spark.createDataFrame(rows, "message_id long, customer_id string, transaction_id string, event_time_ts timestamp")
    out = {r.message_id: (r.velocity_count, r.velocity_flag) for r in fr.velocity_counts(df).collect()}
    assert out == {1: (1, False), 2: (1, False), 3: (2, False), 4: (3, True), 5: (1, False)}


def test_digest_orders_by_severity_amount_key(spark):
    rows = [("C", f"t{i}", a, r, 0, False) for i, (a, r) in
            enumerate([(100.0, 0.95), (9000.0, 0.1), (12000.0, 0.1), (None, 0.8), (50.0, 0.75), (60.0, 0.99), (1.0, 0.8)])]
    alerts = fr.build_alerts(fr.add_rule_flags(spark.createDataFrame(rows, ENRICHED))).withColumn("d", F.lit(1))
    (digest,) = fr.alert_digest(alerts, ["d"]).collect()
    assert digest.alert_count == 7
    assert digest.top_keys == ["C:t2", "C:t0", "C:t5", "C:t1", "C:t4"]


def test_clean_text_and_tags(spark):
    df = spark.createDataFrame([("<b>C++</b> &amp; Café",), ("a<br>b",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_text(F.col("t"))).collect()] == ["c amp caf", "ab", ""]
    titles = spark.createDataFrame([("lead senior dev",), ("team leader",), ("sr dev",),
                                    ("machine learning data engineer",)], "t string")
    got = titles.select(po.seniority(F.col("t")), po.role_category(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("senior", "other"), ("lead", "other"), ("mid", "other"),
                                       ("mid", "data engineer")]
    skills = spark.createDataFrame([("PySpark, MySQL, Power-BI",), (None,)], "d string")
    assert [r[0] for r in skills.select(po.skills(F.col("d"))).collect()] == [["mysql"], []]
    assert [r[0] for r in skills.select(po.skills(clean_text(F.col("d")))).collect()] == [["mysql", "power bi"], []]


def test_relevance_uses_raw_title(spark):
    df = spark.createDataFrame([("Data-Engineer",), ("Metlife Agent",), (None,)], "job_title string")
    assert [r.job_title for r in po.relevant(df).collect()] == ["Metlife Agent"]


def test_first_per_key_ignores_partitioning(spark):
    rows = [("t", "c", 2, 0, "x"), ("t", "c", 1, 5, "y"), ("t", "c", 1, 3, "z")]
    df = spark.createDataFrame(rows, "clean_title string, clean_company string, response_id long, position int, location string")
    for parts in (1, 3):
        (r,) = po.first_per_key(df.repartition(parts), ["clean_title", "clean_company"],
                                ["response_id", "position"]).collect()
        assert r.location == "z"


def test_clock_and_attendance(spark):
    clocks = spark.createDataFrame([("9:05",), ("09:61",), ("25:10",), ("N/A",), ("09:30",), (" 9:05",)], "c string")
    assert [r[0] for r in clocks.select(clock_minutes(F.col("c"))).collect()] == [545, None, None, None, 570, None]
    log = spark.createDataFrame([(1, "d1", "09:00", "17:30", "Present"), (1, "d2", None, None, "Absent"),
                                 (2, "d1", "09:31", "09:30", "present"), (2, "d2", None, "10:00", " Absent")],
                                "employee_id long, date string, check_in string, check_out string, status string")
    kpis = {r.employee_id: (r.working_hours, r.is_late, r.is_absent) for r in at.employee_kpis(log).collect()}
    assert kpis == {1: (4.25, 0, 1), 2: (pytest.approx(-1 / 120), 1, 0)}


def test_time_order_check(spark):
    log = spark.createDataFrame([("22:00", "06:00"), ("09:00", "09:00"), ("bad", "17:00"), ("bad", None)],
                                "check_in string, check_out string")
    rows = {r.check: r.violations for r in q.report_from_counts(log, q.time_order_exprs("check_in", "check_out")).collect()}
    assert rows == {"unparsable_time": 1, "check_out_before_check_in": 1}


def test_gate_raises_first_failure(spark):
    empty = spark.createDataFrame([], "employee_id long, date string, check_in string, check_out string, status string")
    with pytest.raises(q.CheckFailed) as failure:
        q.assert_checks(at.gate_report(empty))
    assert failure.value.check == "not_empty"


def test_passenger_imputation_and_codes(spark):
    df = spark.createDataFrame([(1, 1.0, "S", "male"), (2, 2.0, "S", "female"), (3, 3.0, "C", "M"),
                                (4, 4.0, "C", "unknown"), (5, None, None, "female")],
                               "PassengerId long, Age double, Embarked string, Sex string")
    assert ps.exact_median(df, "Age") == 2.5
    assert ps.most_frequent(df, "Embarked") == "C"
    filled = ps.fill_value(ps.fill_value(df, "Age", 2.5), "Embarked", "C")
    coded = filled.select("PassengerId", "Age", ps.encode(F.col("Embarked"), ps.EMBARKED_CODES).alias("e"),
                          ps.encode(F.col("Sex"), ps.SEX_CODES).alias("s")).orderBy("PassengerId").collect()
    assert [(r.Age, r.e, r.s) for r in coded] == [(1.0, 0, 0), (2.0, 0, 1), (3.0, 1, None), (4.0, 1, None),
                                                  (2.5, 1, 1)]
    with pytest.raises(ValueError):
        ps.drop_columns(df, ["Name"])


def test_star_join_counts_distinct_transactions(spark):
    tx = spark.createDataFrame([(1, 1, 1, 1, 1, dt.date(2026, 1, 1)), (1, 1, 1, 1, 3, dt.date(2026, 1, 1)),
                                (2, 9, 1, 1, 1, dt.date(2026, 1, 1))],
                               "transaction_id long, customer_id long, product_id long, store_id long, quantity int, "
                               "transaction_date date")
    cust = spark.createDataFrame([(1, "a", "b", None, None, None, None), (1, "a", "b", "x", None, None, None)],
                                 "customer_id long, first_name string, last_name string, email string, phone string, "
                                 "city string, registration_date string")
    prod = spark.createDataFrame([(1, "p", "cat", 10.0)], "product_id long, product_name string, category string, price double")
    store = spark.createDataFrame([(1, "s", "loc")], "store_id long, store_name string, location string")
    sales = rt.star_join(tx, cust, prod, store)
    (row,) = rt.daily_sales(sales).collect()
    assert (row.number_of_transactions, row.total_sales_amount, row.average_transaction_value) == (1, 40.0, 20.0)


def test_confusion_counts_with_no_positives(spark):
    df = spark.createDataFrame([(False, 1), (False, 0)], "p boolean, label int")
    (r,) = fr.confusion_counts(df, F.col("p"), F.col("label")).collect()
    assert (r.tp, r.precision, r.recall, r.f1) == (0, 0.0, 0.0, 0.0)


def test_jobs_can_read_a_few_fields_of_usable_events(spark):
    # Made-up payments; the second has no customer.
    payloads = ['{"transaction_id": "t1", "customer_id": "c1", "event_time": "2026-03-01T00:00:00Z", "amount": 5.5, "city": "Rome"}',
                '{"transaction_id": "t2", "event_time": "2026-03-01T00:00:00Z", "amount": 7.0}']
    messages = spark.createDataFrame(list(enumerate(payloads)), "message_id long, payload string").withColumn("kafka_timestamp", F.current_timestamp())
    few = usable_events(messages, ["amount"])
    assert "city" not in few.columns
    assert few.select("message_id", "customer_id", "amount").collect() == usable_events(messages).select("message_id", "customer_id", "amount").collect() == [(0, "c1", 5.5)]
