"""Reference SQL (DuckDB dialect) for the order checks: each create looks up the
earliest pay of its order at or after its second."""

_STATUS = """
WITH ev AS (
    SELECT order_id, ts_s, trim(event_type, ' ') AS kind, nullif(trim(tx_id, ' '), '') AS tx FROM order_events
), creates AS (
    SELECT order_id, ts_s FROM ev WHERE kind = 'create'
), first_pay AS (
    SELECT c.order_id, c.ts_s,
           (SELECT min(p.ts_s) FROM ev p WHERE p.order_id = c.order_id AND p.kind = 'pay' AND p.ts_s >= c.ts_s) AS pay_s
    FROM creates c
), classified AS (
    SELECT order_id, ts_s, CASE WHEN pay_s < ts_s + 900 THEN pay_s END AS pay_s,
           CASE WHEN pay_s < ts_s + 900 THEN 'success' ELSE 'timeout' END AS status
    FROM first_pay
)
"""

ORDER_PAYMENT_STATUS_SQL = _STATUS + """
SELECT order_id, make_timestamp(ts_s * 1000000) AS create_ts, make_timestamp(pay_s * 1000000) AS pay_ts, status FROM classified
"""

ORDER_TIMEOUTS_SQL = _STATUS + """
SELECT order_id, make_timestamp(ts_s * 1000000) AS create_ts, make_timestamp((ts_s + 900) * 1000000) AS deadline_ts
FROM classified WHERE status = 'timeout'
"""

ORDER_LIFECYCLE_SQL = _STATUS + """
, with_tx AS (
    SELECT j.*, (SELECT min(p.tx) FROM ev p WHERE p.order_id = j.order_id AND p.kind = 'pay' AND p.ts_s = j.pay_s) AS tx
    FROM classified j
), with_receipt AS (
    SELECT w.*, (SELECT min(r.ts_s) FROM pay_receipts r
                 WHERE trim(r.tx_id, ' ') = w.tx AND r.ts_s BETWEEN w.pay_s - 5 AND w.pay_s + 5) AS receipt_s
    FROM with_tx w
)
SELECT order_id, make_timestamp(ts_s * 1000000) AS create_ts, status, make_timestamp(pay_s * 1000000) AS pay_ts,
       tx AS tx_id, make_timestamp(receipt_s * 1000000) AS receipt_ts, receipt_s IS NOT NULL AS reconciled
FROM with_receipt
"""
