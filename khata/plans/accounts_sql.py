"""Reference SQL for DuckDB of the statement, balance, margin and stock jobs.

Written the direct way, with one lookup per row instead of running totals, so
that it checks the jobs' own methods.
"""

from __future__ import annotations

from khata.plans.reference_sql import (CLOSING_STOCK_SNAPSHOT_SQL, INVENTORY_ENTRIES_SQL, INVOICE_LINE_LOAD_SQL, LEDGER_BALANCES_SQL,
                                       STOCK_MASTER_LOAD_SQL, _amt, _BILLS, _blank_null, _date,
                                       _ENTRIES, _LEDGERS, _qty, _rate, _strip)

_REVISION = "TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT)"
_COUNTED = f"""{_ENTRIES}, live AS (
  SELECT * FROM current WHERE NOT cancelled AND NOT optional
), moves AS (
  SELECT e.* EXCLUDE (cancelled), v.voucher_type, v.voucher_number FROM entries e JOIN live v USING (voucher_key)
), balances AS ({LEDGER_BALANCES_SQL})"""

LEDGER_STATEMENT_SQL = f"""
WITH {_COUNTED}
SELECT m.voucher_key, m.position, m.ledger_lower AS ledger, row_number() OVER w AS line_no, m.d AS date, m.voucher_type, m.voucher_number,
  amount_debit AS debit, amount_credit AS credit, CAST(coalesce(b.opening, 0) + sum(m.amount) OVER w AS DECIMAL(17,2)) AS balance
FROM moves m LEFT JOIN balances b USING (ledger_lower)
WINDOW w AS (PARTITION BY m.ledger_lower ORDER BY m.d NULLS LAST, m.voucher_key, m.position ROWS UNBOUNDED PRECEDING)
"""

TRIAL_BALANCE_SQL = f"""
WITH RECURSIVE {_LEDGERS}, balances AS ({LEDGER_BALANCES_SQL}), g AS (
  SELECT lower({_strip('name')}) AS grp, lower({_blank_null('parent')}) AS parent FROM ledger_groups
  QUALIFY row_number() OVER (PARTITION BY lower({_strip('name')}) ORDER BY {_REVISION} DESC NULLS LAST, guid) = 1
), own AS (
  SELECT lower(name) AS ledger_lower, lower(parent) AS grp FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY rev DESC NULLS LAST, guid DESC) = 1
), up AS (
  SELECT ledger_lower, g.grp, g.parent, [g.grp] AS met FROM own JOIN g USING (grp)
  UNION ALL
  SELECT u.ledger_lower, g.grp, g.parent, list_append(u.met, g.grp) FROM up u JOIN g ON g.grp = u.parent WHERE NOT list_contains(u.met, g.grp)
), belongs AS (
  SELECT grp, ledger_lower FROM up
  UNION ALL SELECT NULL, ledger_lower FROM own WHERE grp IS NULL OR grp NOT IN (SELECT grp FROM g)
), sums AS (
  SELECT grp, count(*) AS ledgers, sum(opening) AS opening, sum(debits) AS debits, sum(credits) AS credits
  FROM belongs JOIN balances USING (ledger_lower) GROUP BY 1
)
SELECT coalesce(g.grp, s.grp) AS "group", g.parent, coalesce(ledgers, 0) AS ledgers, coalesce(opening, 0) AS opening, coalesce(debits, 0) AS debits,
  coalesce(credits, 0) AS credits, coalesce(opening + credits - debits, 0) AS closing
FROM g FULL JOIN sums s ON s.grp = g.grp
"""

CREDIT_LIMIT_BREACHES_SQL = f"""
WITH {_COUNTED}, limits AS (
  SELECT lower({_strip('ledger_name')}) AS customer, max({_amt('credit_limit')}) AS credit_limit FROM credit_limits GROUP BY 1 HAVING max({_amt('credit_limit')}) > 0
), sales AS (
  SELECT voucher_key, lower(party) AS customer, d AS date FROM live WHERE lower(voucher_type) IN ('sales', 'invoice') AND d IS NOT NULL
), reached AS (
  SELECT s.voucher_key, s.customer, s.date, sum(m.amount) AS moved
  FROM sales s LEFT JOIN moves m ON m.ledger_lower = s.customer AND (m.d < s.date OR m.d = s.date AND m.voucher_key <= s.voucher_key)
  GROUP BY ALL
), owing AS (
  SELECT r.voucher_key, r.customer, r.date, -coalesce(b.opening, 0) - coalesce(r.moved, 0) AS owed, credit_limit
  FROM reached r JOIN limits USING (customer) LEFT JOIN balances b ON b.ledger_lower = r.customer
)
SELECT *, owed - credit_limit AS excess FROM owing WHERE owed > credit_limit
"""

_STOCK_LINES = f"""{_ENTRIES}, lines AS (
  SELECT i.*, lower(i.stock_item) AS item, v.d, lower(v.voucher_type) AS kind, v.doc_id, v.position AS row_no
  FROM ({INVENTORY_ENTRIES_SQL}) i JOIN current v USING (voucher_key) WHERE NOT v.cancelled AND NOT v.optional
)"""

ITEM_MARGIN_BY_MONTH_SQL = f"""
WITH {_STOCK_LINES}, costs AS (
  SELECT lower({_strip('stock_item')}) AS item, {_date('applicable_from')} AS since, {_rate('rate')} AS rate FROM item_rates WHERE kind = 'cost'
), sold AS (
  SELECT item, d, CASE WHEN kind IN ('sales', 'invoice') THEN 1 ELSE -1 END AS sign, abs(amount) AS amount, abs(billed_qty) AS qty,
    (SELECT rate FROM costs c WHERE c.item = l.item AND c.since <= l.d AND c.rate IS NOT NULL ORDER BY since DESC, rate DESC LIMIT 1) AS rate
  FROM lines l WHERE d IS NOT NULL AND kind IN ('sales', 'invoice', 'credit note', 'sales return')
), months AS (
  SELECT item AS stock_item, CAST(date_trunc('month', d) AS DATE) AS month, sum(sign * amount) AS revenue,
    CAST(round(coalesce(sum(CAST(sign * qty AS DECIMAL(17,4)) * CAST(rate AS DECIMAL(17,4))), 0), 2) AS DECIMAL(17,2)) AS cost,
    coalesce(sum(sign * amount) FILTER (qty IS NULL OR rate IS NULL), 0) AS uncosted_revenue
  FROM sold GROUP BY 1, 2
)
SELECT *, revenue - uncosted_revenue - cost AS margin FROM months
"""

STOCK_MOVEMENT_BY_MONTH_SQL = f"""
WITH {_STOCK_LINES}, moved AS (
  SELECT item, CAST(date_trunc('month', d) AS DATE) AS month, kind IN ('purchase', 'credit note', 'sales return') AS inward,
    coalesce(abs(billed_qty), 0) AS qty, abs(amount) AS value
  FROM lines WHERE d IS NOT NULL
    AND kind IN ('purchase', 'credit note', 'sales return', 'sales', 'invoice', 'debit note', 'purchase return')
), taken AS (
  SELECT lower(stock_item) AS item, CAST(date_trunc('month', as_of) AS DATE) AS month, sum(closing_qty) AS snapshot_qty, sum(closing_value) AS snapshot_value
  FROM ({CLOSING_STOCK_SNAPSHOT_SQL}) s GROUP BY ALL
), opening AS (
  SELECT item, sum(qty) AS opening FROM (
    SELECT lower({_strip('name')}) AS item, TRY_CAST({_qty('opening_balance', 1)} AS DECIMAL(17,4)) AS qty FROM stock_items
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY {_REVISION} DESC NULLS LAST, fetched_at DESC) = 1) GROUP BY 1
), months AS (SELECT item, month FROM moved UNION SELECT item, month FROM taken)
SELECT *, closing_qty - snapshot_qty AS difference FROM (
SELECT m.item AS stock_item, m.month, coalesce(a.iq, 0) AS inward_qty, coalesce(a.iv, 0) AS inward_value, coalesce(a.oq, 0) AS outward_qty,
  coalesce(a.ov, 0) AS outward_value,
  coalesce(o.opening, 0) + coalesce((SELECT sum(CASE WHEN inward THEN qty ELSE -qty END) FROM moved x WHERE x.item = m.item AND x.month <= m.month), 0) AS closing_qty,
  snapshot_qty, snapshot_value
FROM months m LEFT JOIN (
  SELECT item, month, sum(qty) FILTER (inward) AS iq, sum(value) FILTER (inward) AS iv, sum(qty) FILTER (NOT inward) AS oq, sum(value) FILTER (NOT inward) AS ov
  FROM moved GROUP BY 1, 2) a USING (item, month)
LEFT JOIN taken t USING (item, month) LEFT JOIN opening o USING (item)) q
"""

LANDED_PURCHASE_COST_SQL = f"""
WITH {_STOCK_LINES}, bought AS (
  SELECT *, coalesce(abs(billed_qty), 0) AS qty, abs(amount) AS value FROM lines WHERE kind = 'purchase'
), costs AS (
  SELECT DISTINCT doc_id, position AS row_no, entry, -{_amt('amount')} AS cost, lower({_strip('additional_allocation_type')}) AS way FROM purchase_costs
), shares AS (
  SELECT b.voucher_key, b.position, CASE way
      WHEN 'appropriate by quantity' THEN cost * qty::DOUBLE / nullif(sum(qty) OVER w, 0)
      WHEN 'appropriate by value' THEN cost * value::DOUBLE / nullif(sum(value) OVER w, 0) END AS share
  FROM bought b JOIN costs USING (doc_id, row_no) WINDOW w AS (PARTITION BY b.doc_id, b.row_no, entry)
), added AS (SELECT voucher_key, position, sum(share) AS share FROM shares GROUP BY 1, 2)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, item AS stock_item, sum(qty) AS qty, sum(value) AS goods_value, sum(coalesce(share, 0))::DOUBLE AS added_cost,
  (sum(value)::DOUBLE + sum(coalesce(share, 0))) / nullif(sum(qty), 0) AS unit_cost
FROM bought LEFT JOIN added USING (voucher_key, position) GROUP BY 1, 2
"""

BANK_RECONCILIATION_SQL = f"""
WITH {_COUNTED}, instruments AS (
  SELECT DISTINCT v.voucher_key, i.entry, i.line, lower({_strip('v.le[i.entry + 1].ledger_name')}) AS ledger, v.d, {_amt('i.amount')} AS amount, {_date('i.bankers_date')} AS cleared
  FROM bank_instruments i JOIN live v USING (doc_id, position) WHERE v.d IS NOT NULL
), ends AS (
  SELECT DISTINCT last_day(m) AS as_of, ledger FROM generate_series(DATE '2021-04-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(m), instruments
), open_ones AS (
  SELECT as_of, e.ledger, count(*) AS n, coalesce(-sum(amount) FILTER (amount < 0), 0) AS money_in, coalesce(sum(amount) FILTER (amount > 0), 0) AS money_out
  FROM ends e JOIN instruments i ON i.ledger = e.ledger AND i.d <= as_of AND (cleared IS NULL OR cleared > as_of) GROUP BY 1, 2
), booked AS (
  SELECT as_of, e.ledger, -(coalesce(any_value(b.opening), 0) + coalesce(sum(m.amount), 0)) AS book
  FROM ends e LEFT JOIN moves m ON m.ledger_lower = e.ledger AND m.d <= as_of LEFT JOIN balances b ON b.ledger_lower = e.ledger GROUP BY 1, 2
)
SELECT as_of, ledger, book AS book_balance, coalesce(n, 0) AS uncleared, coalesce(money_in, 0) AS uncleared_in, coalesce(money_out, 0) AS uncleared_out,
  book - coalesce(money_in, 0) + coalesce(money_out, 0) AS bank_balance
FROM booked LEFT JOIN open_ones USING (as_of, ledger)
"""

_SUPPLIED = f"""{_ENTRIES}, supplied AS (
  SELECT * FROM current WHERE voucher_type IN ('Sales', 'Invoice', 'Debit Note', 'Credit Note', 'Sales Return') AND NOT cancelled AND NOT optional
), invoice AS ({INVOICE_LINE_LOAD_SQL})"""

HSN_SALES_SUMMARY_SQL = f"""
WITH {_SUPPLIED}, signed AS (
  SELECT CAST(date_trunc('month', v.d) AS DATE) AS month, {_blank_null('m.hsn')} AS hsn, lower({_blank_null('i.uom')}) AS uom, i.qty, i.line_basic, i.line_tax,
    CASE WHEN v.voucher_type IN ('Credit Note', 'Sales Return') THEN -1 ELSE 1 END AS sign
  FROM invoice i JOIN supplied v ON v.voucher_key = i.invoice_id LEFT JOIN ({STOCK_MASTER_LOAD_SQL}) m ON m.item_id = i.sku_id
)
SELECT month, hsn, uom, count(*) AS lines, coalesce(sum(sign * abs(qty)), 0) AS qty, sum(sign * abs(line_basic)) AS taxable, sum(line_tax) AS tax,
  sum(sign * abs(line_basic)) + sum(line_tax) AS total
FROM signed GROUP BY 1, 2, 3
"""

GST_RETURN_RECONCILIATION_SQL = f"""
WITH {_SUPPLIED}, each AS (
  SELECT v.d, coalesce((SELECT sum(amount) FROM entries e WHERE e.voucher_key = v.voucher_key AND lower(gst_tax_type) = 'gst'), 0) AS ledger_tax,
    coalesce((SELECT sum(line_tax) FROM invoice i WHERE i.invoice_id = v.voucher_key), 0) AS line_tax
  FROM supplied v
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS vouchers, sum(ledger_tax) AS ledger_tax, sum(line_tax) AS line_tax,
  sum(ledger_tax - line_tax) AS difference, count(*) FILTER (ledger_tax <> line_tax) AS differing_vouchers
FROM each GROUP BY 1
"""

CUSTOMER_PAYMENT_DAYS_SQL = f"""
WITH {_BILLS}, own AS (
  SELECT ledger, bill_name, max(date) AS bill_date, max(credit_days) AS days FROM moves WHERE kind IN ('Opening', 'New Ref', 'Advance')
  GROUP BY 1, 2 HAVING sum(amount) < 0
), paid AS (
  SELECT m.*, o.bill_date, CASE WHEN o.days > 0 THEN bill_date + CAST(o.days AS INTEGER) END AS due FROM moves m JOIN own o USING (ledger, bill_name)
  WHERE kind = 'Agst Ref' AND amount > 0 AND m.date IS NOT NULL AND o.bill_date IS NOT NULL
)
SELECT ledger, count(DISTINCT bill_name) AS bills, count(*) AS payments, sum(amount) AS paid,
  sum(amount * (date - bill_date))::DOUBLE / sum(amount)::DOUBLE AS avg_days, coalesce(sum(amount) FILTER (date > due), 0) AS late_paid
FROM paid GROUP BY 1
"""

ACCOUNTS_SQL = {
    "hsn_sales_summary": HSN_SALES_SUMMARY_SQL,
    "gst_return_reconciliation": GST_RETURN_RECONCILIATION_SQL,
    "ledger_statement": LEDGER_STATEMENT_SQL,
    "trial_balance": TRIAL_BALANCE_SQL,
    "credit_limit_breaches": CREDIT_LIMIT_BREACHES_SQL,
    "item_margin_by_month": ITEM_MARGIN_BY_MONTH_SQL,
    "stock_movement_by_month": STOCK_MOVEMENT_BY_MONTH_SQL,
    "landed_purchase_cost": LANDED_PURCHASE_COST_SQL,
    "bank_reconciliation": BANK_RECONCILIATION_SQL,
}
