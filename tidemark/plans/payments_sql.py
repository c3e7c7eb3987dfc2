"""Reference SQL (DuckDB dialect) for payment reconciliation."""

_SIDES = """
WITH pays AS (
    SELECT trim(tx_id, ' ') AS tx_id, order_id, ts_s AS pay_s FROM order_events
    WHERE trim(event_type, ' ') = 'pay' AND tx_id IS NOT NULL AND trim(tx_id, ' ') <> ''
), receipts AS (
    SELECT trim(tx_id, ' ') AS tx_id, pay_channel, ts_s AS receipt_s FROM pay_receipts
)
"""


def _reconcile(condition: str) -> str:
    return _SIDES + f"""
SELECT p.tx_id, p.order_id, make_timestamp(p.pay_s * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.receipt_s * 1000000) AS receipt_ts, 'matched' AS status
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND {condition}
UNION ALL
SELECT p.tx_id, p.order_id, make_timestamp(p.pay_s * 1000000), NULL, NULL, 'unmatched_pay'
FROM pays p WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE p.tx_id = r.tx_id AND {condition})
UNION ALL
SELECT r.tx_id, NULL, NULL, r.pay_channel, make_timestamp(r.receipt_s * 1000000), 'unmatched_receipt'
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.tx_id = r.tx_id AND {condition})
"""


RECONCILE_PAYMENTS_SQL = _reconcile("abs(p.pay_s - r.receipt_s) <= 5")
RECONCILE_BY_TX_ID_SQL = _reconcile("TRUE")

UNMATCHED_PAYMENTS_SQL = _SIDES + """
SELECT p.tx_id, p.order_id, make_timestamp(p.pay_s * 1000000) AS pay_ts FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE p.tx_id = r.tx_id AND abs(p.pay_s - r.receipt_s) <= 5)
"""

UNMATCHED_RECEIPTS_SQL = _SIDES + """
SELECT r.tx_id, r.pay_channel, make_timestamp(r.receipt_s * 1000000) AS receipt_ts FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.tx_id = r.tx_id AND abs(p.pay_s - r.receipt_s) <= 5)
"""

MATCH_PAYMENTS_SQL = _SIDES + """
SELECT p.tx_id, p.order_id, make_timestamp(p.pay_s * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.receipt_s * 1000000) AS receipt_ts
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND r.receipt_s BETWEEN p.pay_s - 30 AND p.pay_s + 30
"""
