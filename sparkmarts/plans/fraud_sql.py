"""Reference SQL (DuckDB dialect) stating what the fraud jobs return.

Views are named after the landed tables. The shared prefix parses each
payload with strict JSON types, derives the event instant and UTC date, and
enriches usable events with profile fields; each constant then selects one
job's result.
"""

_STRING = "CASE WHEN is_obj AND json_type(payload, '$.{f}') = 'VARCHAR' THEN json_extract_string(payload, '$.{f}') END AS {f}"
_DOUBLE = ("CASE WHEN is_obj AND json_type(payload, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
           "THEN CAST(json_extract(payload, '$.{f}') AS DOUBLE) END AS {f}")
_BOOL = ("CASE WHEN is_obj AND json_type(payload, '$.{f}') = 'BOOLEAN' "
         "THEN CAST(json_extract_string(payload, '$.{f}') AS BOOLEAN) END AS {f}")
_INT = ("CASE WHEN is_obj AND json_type(payload, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract_string(payload, '$.{f}') AS INTEGER) END AS {f}")
_FIELDS = [("transaction_id", _STRING), ("event_time", _STRING), ("customer_id", _STRING), ("account_id", _STRING),
           ("card_id", _STRING), ("merchant_id", _STRING), ("merchant_category", _STRING),
           ("transaction_type", _STRING), ("amount", _DOUBLE), ("currency", _STRING), ("country", _STRING),
           ("city", _STRING), ("device_id", _STRING), ("ip_address", _STRING), ("channel", _STRING),
           ("is_international", _BOOL), ("is_velocity_burst", _BOOL), ("is_high_risk_merchant", _BOOL),
           ("baseline_risk_score", _DOUBLE), ("fraud_label", _INT)]
_FIELD_SQL = ",\n    ".join(t.format(f=f) for f, t in _FIELDS)

PARSED_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT message_id, kafka_timestamp, payload,
         coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false) AS is_obj
  FROM payment_messages),
parsed AS (
  SELECT message_id, kafka_timestamp, payload AS json_str, NOT is_obj AS corrupt,
    {_FIELD_SQL}
  FROM raw),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
         THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_time_ts
  FROM parsed),
bronze AS (
  SELECT *, CAST(timezone('UTC', event_time_ts) AS DATE) AS bronze_date,
         (corrupt OR transaction_id IS NULL OR customer_id IS NULL OR event_time_ts IS NULL) AS is_bad
  FROM timed),
events AS (SELECT * FROM bronze WHERE NOT is_bad),
enriched AS (
  SELECT e.*,
    coalesce(p.customer_risk_score, 0.0) AS customer_risk_score,
    coalesce(p.kyc_verified, false) AS kyc_verified,
    coalesce(p.account_age_days, 0) AS account_age_days,
    coalesce(p.previous_fraud_count, 0) AS previous_fraud_count,
    coalesce(p.avg_transaction_amount, 0.0) AS avg_transaction_amount,
    p.home_country AS home_country,
    p.customer_id IS NOT NULL AS has_profile
  FROM events e LEFT JOIN customer_profiles p ON e.customer_id = p.customer_id),
silver AS (
  SELECT *,
    coalesce(amount > 8000, false) AS high_amount_flag,
    coalesce(customer_risk_score > 0.7, false) AS high_customer_risk_flag,
    (coalesce(amount > 8000, false) OR coalesce(customer_risk_score > 0.7, false)
     OR coalesce(previous_fraud_count >= 2, false) OR coalesce(is_velocity_burst, false)) AS fraud_rule_triggered
  FROM enriched),
alerts AS (
  SELECT *,
    customer_id || ':' || transaction_id AS alert_key,
    sha256(customer_id || ':' || transaction_id) AS alert_id,
    CASE WHEN coalesce(amount >= 10000, false) THEN 'EXTREME_AMOUNT'
         WHEN coalesce(amount > 8000, false) THEN 'HIGH_AMOUNT'
         WHEN customer_risk_score > 0.7 THEN 'HIGH_CUSTOMER_RISK'
         WHEN previous_fraud_count >= 2 THEN 'REPEAT_FRAUD_HISTORY'
         WHEN coalesce(is_velocity_burst, false) THEN 'VELOCITY_BURST'
         ELSE 'RULE_TRIGGERED' END AS alert_reason,
    CASE WHEN coalesce(amount >= 10000, false) OR customer_risk_score >= 0.9 THEN 'CRITICAL'
         WHEN coalesce(amount > 8000, false) OR customer_risk_score > 0.7 THEN 'HIGH'
         ELSE 'MEDIUM' END AS severity
  FROM silver WHERE fraud_rule_triggered)
"""

PARSE_JSON_EVENTS_SQL = PARSED_MESSAGES_SQL + f"""
SELECT message_id, {", ".join(f for f, _ in _FIELDS)}, json_str, kafka_timestamp, corrupt FROM parsed"""

EVENT_TIME_COLUMNS_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, event_time, event_time_ts, bronze_date FROM bronze WHERE NOT corrupt"""

BRONZE_BAD_MESSAGES_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, kafka_timestamp, json_str,
  CASE WHEN corrupt THEN 'not_json' WHEN transaction_id IS NULL THEN 'missing_transaction_id'
       WHEN customer_id IS NULL THEN 'missing_customer_id' ELSE 'bad_event_time' END AS reason
FROM bronze WHERE is_bad"""

LOOKUP_ENRICH_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, customer_id, customer_risk_score, kyc_verified, account_age_days, previous_fraud_count,
       avg_transaction_amount, has_profile FROM enriched"""

FRAUD_RULE_FLAGS_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, amount, customer_risk_score, previous_fraud_count, is_velocity_burst, high_amount_flag,
       high_customer_risk_flag, fraud_rule_triggered FROM silver"""

ALERT_FILTER_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, transaction_id, customer_id, amount, customer_risk_score, previous_fraud_count,
       is_velocity_burst FROM alerts"""

ALERT_REASON_SQL = PARSED_MESSAGES_SQL + "\nSELECT message_id, amount, customer_risk_score, alert_reason FROM alerts"

ALERT_SEVERITY_SQL = PARSED_MESSAGES_SQL + "\nSELECT message_id, amount, customer_risk_score, severity FROM alerts"

ALERT_IDENTITY_SQL = PARSED_MESSAGES_SQL + "\nSELECT message_id, alert_key, alert_id FROM alerts"

RISK_SIGNALS_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, country, home_country, merchant_category,
  coalesce(country IS NOT NULL AND home_country IS NOT NULL AND country <> home_country, false) AS derived_international,
  coalesce(merchant_category IN ('gaming', 'crypto_exchange', 'gift_cards', 'electronics', 'travel', 'wire_transfer'), false)
    AS derived_high_risk_merchant
FROM enriched"""

BASELINE_RISK_SCORE_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, amount,
  CASE WHEN amount IS NOT NULL AND is_international IS NOT NULL AND is_high_risk_merchant IS NOT NULL
            AND is_velocity_burst IS NOT NULL
       THEN CAST(round(least(0.08 + least(CAST(amount AS DECIMAL(38,6)) * CAST(0.00002 AS DECIMAL(10,5)), 0.30)
                      + CASE WHEN is_international THEN 0.20 ELSE 0 END
                      + CASE WHEN is_high_risk_merchant THEN 0.25 ELSE 0 END
                      + CASE WHEN is_velocity_burst THEN 0.30 ELSE 0 END, 0.99), 4) AS DOUBLE) END AS recomputed_score,
  baseline_risk_score AS given_score
FROM events"""

VELOCITY_CHECK_SQL = PARSED_MESSAGES_SQL + """
, points AS (SELECT DISTINCT customer_id, transaction_id, event_time_ts FROM events)
SELECT e.message_id, e.customer_id, e.event_time_ts,
       count(DISTINCT p.transaction_id) AS velocity_count,
       count(DISTINCT p.transaction_id) >= 3 AS velocity_flag
FROM events e JOIN points p
  ON p.customer_id = e.customer_id
 AND p.event_time_ts BETWEEN e.event_time_ts - INTERVAL 300 SECOND AND e.event_time_ts
GROUP BY e.message_id, e.customer_id, e.event_time_ts"""

FEED_COUNTERS_SQL = PARSED_MESSAGES_SQL + """
, hourly AS (
  SELECT date_trunc('hour', timezone('UTC', kafka_timestamp)) AS bucket_start,
         count(*) AS messages, count(*) FILTER (WHERE NOT is_bad) AS events,
         count(*) FILTER (WHERE NOT is_bad AND fraud_label = 1) AS fraud_events,
         count(*) FILTER (WHERE corrupt) AS errors
  FROM bronze GROUP BY 1)
SELECT bucket_start, messages, events, fraud_events, errors,
  CAST(sum(messages) OVER w AS BIGINT) AS cum_messages, CAST(sum(events) OVER w AS BIGINT) AS cum_events,
  CAST(sum(fraud_events) OVER w AS BIGINT) AS cum_fraud_events, CAST(sum(errors) OVER w AS BIGINT) AS cum_errors
FROM hourly WINDOW w AS (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""



def _half_up_mean(col: str, digits: int) -> str:
    # Mean rounded half away from zero, by integer division of micro-unit sums.
    units = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN sign({units}) * CAST((2 * abs({units}) * {10 ** digits} + {n} * 1000000) "
            f"// (2 * {n} * 1000000) AS DOUBLE) / {10 ** digits} END")


_CONFUSION = """
  count(*) AS n,
  count(*) FILTER (WHERE fraud_rule_triggered AND fraud_label = 1) AS tp,
  count(*) FILTER (WHERE fraud_rule_triggered AND fraud_label <> 1) AS fp,
  count(*) FILTER (WHERE NOT fraud_rule_triggered AND fraud_label = 1) AS fn,
  count(*) FILTER (WHERE NOT fraud_rule_triggered AND fraud_label <> 1) AS tn"""
_RATIOS = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1"""

FRAUD_RULE_QUALITY_SQL = PARSED_MESSAGES_SQL + f"""
, c AS (SELECT merchant_category, {_CONFUSION} FROM silver WHERE fraud_label IS NOT NULL GROUP BY merchant_category)
SELECT merchant_category, n, tp, fp, fn, tn, {_RATIOS} FROM c"""

ML_METRICS_SQL = PARSED_MESSAGES_SQL + f"""
, c AS (SELECT {_CONFUSION} FROM silver WHERE fraud_label IS NOT NULL)
SELECT n, tp, fp, fn, tn, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy, {_RATIOS} FROM c"""

DAILY_SUMMARY_SQL = PARSED_MESSAGES_SQL + f"""
SELECT bronze_date AS business_date, customer_id,
  count(*) AS txn_count,
  count(*) FILTER (WHERE fraud_rule_triggered) AS fraud_txn_count,
  CAST(round(sum(CAST(amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_amount,
  {_half_up_mean("amount", 2)} AS avg_amount,
  {_half_up_mean("customer_risk_score", 4)} AS avg_customer_risk_score,
  CAST(round(max(CAST(customer_risk_score AS DECIMAL(38,6))), 4) AS DOUBLE) AS max_customer_risk_score,
  count(*) FILTER (WHERE high_amount_flag) AS high_amount_txn_count,
  count(*) FILTER (WHERE high_customer_risk_flag) AS high_risk_txn_count
FROM silver GROUP BY bronze_date, customer_id"""

CUSTOMER_FRAUD_MART_SQL = PARSED_MESSAGES_SQL + f"""
SELECT bronze_date, customer_id,
  count(*) AS total_transactions,
  count(*) FILTER (WHERE fraud_rule_triggered) AS fraud_transactions,
  {_half_up_mean("amount", 2)} AS avg_transaction_amount,
  CAST(round(sum(CAST(amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_transaction_amount,
  {_half_up_mean("customer_risk_score", 4)} AS avg_customer_risk_score,
  max(customer_risk_score) AS max_customer_risk_score
FROM silver GROUP BY bronze_date, customer_id"""

REPLAY_DEDUP_SQL = PARSED_MESSAGES_SQL + """
SELECT transaction_id, message_id, customer_id, event_time_ts, amount, kafka_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, message_id) AS rn FROM events)
WHERE rn = 1"""


VELOCITY_CHECK_STREAM_SQL = PARSED_MESSAGES_SQL + """
, points AS (SELECT customer_id, transaction_id, event_time_ts, kafka_timestamp, message_id FROM events)
SELECT e.message_id, e.customer_id, e.event_time_ts,
       count(DISTINCT p.transaction_id) AS velocity_count,
       count(DISTINCT p.transaction_id) >= 3 AS velocity_flag
FROM events e JOIN points p
  ON p.customer_id = e.customer_id
 AND p.event_time_ts BETWEEN e.event_time_ts - INTERVAL 300 SECOND AND e.event_time_ts
 AND (p.kafka_timestamp < e.kafka_timestamp OR (p.kafka_timestamp = e.kafka_timestamp AND p.message_id <= e.message_id))
GROUP BY e.message_id, e.customer_id, e.event_time_ts"""


OFFSET_GAPS_SQL = """
WITH steps AS (
  SELECT *, partition_offset - lag(partition_offset) OVER (PARTITION BY topic_partition ORDER BY partition_offset) - 1 AS gap FROM payment_messages),
runs AS (
  SELECT *, count(*) FILTER (WHERE gap > 0) OVER (PARTITION BY topic_partition ORDER BY partition_offset) AS run FROM steps)
SELECT topic_partition, min(partition_offset) AS first_offset, max(partition_offset) AS last_offset, count(*) AS messages,
       greatest(coalesce(max(gap), 0), 0) AS missing_before, min(kafka_timestamp) AS first_received, max(kafka_timestamp) AS last_received
FROM runs GROUP BY topic_partition, run"""

LAYER_RECONCILIATION_SQL = PARSED_MESSAGES_SQL + """
, good AS (
  SELECT bronze_date, count(*) AS n, count(*) FILTER (WHERE fraud_rule_triggered) AS hits FROM silver GROUP BY ALL),
landed AS (
  SELECT bronze_date, count(*) AS bronze_rows, count(*) FILTER (WHERE is_bad) AS bad_rows FROM bronze GROUP BY ALL)
SELECT b.bronze_date, bronze_rows, bad_rows, coalesce(n, 0) AS silver_rows, coalesce(hits, 0) AS alert_rows,
       coalesce(n, 0) AS gold_transactions, coalesce(hits, 0) AS gold_rule_hits, true AS balanced
FROM landed b LEFT JOIN good g ON b.bronze_date IS NOT DISTINCT FROM g.bronze_date"""

#: Without ``updated_at``, which is the time of the refresh.
PROFILE_REFRESH_SQL = PARSED_MESSAGES_SQL + f"""
, payments AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, message_id) AS rn FROM events) WHERE rn = 1),
paid AS (
  SELECT customer_id, {_half_up_mean("amount", 2)} AS mean_amount, CAST(count(*) FILTER (WHERE fraud_label = 1) AS INTEGER) AS frauds
  FROM payments GROUP BY customer_id)
SELECT coalesce(p.customer_id, n.customer_id) AS customer_id, customer_risk_score, kyc_verified, account_age_days,
       coalesce(frauds, previous_fraud_count) AS previous_fraud_count, coalesce(mean_amount, avg_transaction_amount) AS avg_transaction_amount, home_country
FROM customer_profiles p FULL JOIN paid n ON p.customer_id = n.customer_id"""

TOPIC_LAG_SQL = """
SELECT topic_partition, count(*) AS messages, max(partition_offset) AS last_offset, max(kafka_timestamp) AS last_received,
       (max(epoch_us(max(kafka_timestamp))) OVER () - epoch_us(max(kafka_timestamp))) / 1e6 AS lag_seconds
FROM payment_messages GROUP BY topic_partition"""

HISTORY_FEATURES_SQL = PARSED_MESSAGES_SQL + """
, payments AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, message_id) AS rn FROM events) WHERE rn = 1)
SELECT p.transaction_id, any_value(p.customer_id) AS customer_id, any_value(p.event_time_ts) AS event_time_ts, count(h.transaction_id) AS prior_payments,
       avg(h.amount) AS prior_avg_amount, count(*) FILTER (WHERE h.fraud_label = 1) AS prior_fraud,
       (epoch_us(any_value(p.event_time_ts)) - epoch_us(max(h.event_time_ts))) / 1e6 AS seconds_since_last,
       any_value(p.card_id) IS NOT NULL AND count(*) FILTER (WHERE h.card_id = p.card_id) = 0 AS new_card,
       any_value(p.amount) AS amount, any_value(p.fraud_label) AS fraud_label
FROM payments p LEFT JOIN payments h ON h.customer_id = p.customer_id AND h.event_time_ts < p.event_time_ts
GROUP BY p.transaction_id"""

SCHEMA_DRIFT_SQL = """
WITH objects AS (
  SELECT kafka_timestamp, payload FROM payment_messages WHERE coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false)),
declared AS (
  SELECT unnest(['amount', 'baseline_risk_score', 'fraud_label']) AS field, 'number' AS json_type
  UNION ALL SELECT unnest(['is_international', 'is_velocity_burst', 'is_high_risk_merchant']), 'boolean'
  UNION ALL SELECT unnest(['transaction_id', 'event_time', 'customer_id', 'account_id', 'card_id', 'merchant_id', 'merchant_category',
                           'transaction_type', 'currency', 'country', 'city', 'device_id', 'ip_address', 'channel']), 'string'),
members AS (
  SELECT kafka_timestamp, payload, unnest(json_keys(payload)) AS field FROM objects),
found AS (
  SELECT kafka_timestamp, field, CASE json_type(payload, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
    ELSE 'number' END AS json_type FROM members
  UNION ALL SELECT kafka_timestamp, field, 'absent' FROM objects, declared WHERE NOT list_contains(json_keys(payload), field))
SELECT f.field, f.json_type, count(*) AS messages, count(*) / (SELECT count(*) FROM objects) AS share,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen, coalesce(any_value(d.json_type) = f.json_type, false) AS expected
FROM found f LEFT JOIN declared d ON d.field = f.field GROUP BY f.field, f.json_type"""
