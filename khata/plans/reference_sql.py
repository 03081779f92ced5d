"""Reference SQL for DuckDB, written independently of the Spark jobs.

Each constant computes one job's result from the landed tables registered as
views under their own names (``vouchers``, ``opening_bills`` ...). The tests
run both and compare them row for row. The SQL follows the same business
rules as the jobs but is written the way a DuckDB user would write it:
list lambdas instead of array higher-order functions, window ``row_number``
instead of ``max_by``.
"""

from __future__ import annotations

# Units that may follow an amount after a slash, and the currency signs dropped.
_UNITS = "no|nos|pc|pcs|kg|ltr|mtr|unit|each"
_AMOUNT_RE = r"^(\(-\))?(\()?([+-]?(?:\d+(?:\.\d*)?|\.\d+))((?i:dr|cr))?(?:/(?i:" + _UNITS + r")?\.?)?(\))?$"


def _amt_value(x: str) -> str:
    """DuckDB expression reading accounting amount text ``x`` as DECIMAL(17,2); NULL when it is not readable."""
    re_ = _AMOUNT_RE.replace("'", "''")
    body = (
        "CASE WHEN regexp_full_match(t, '{re}') "
        "AND ((regexp_extract(t, '{re}', 2) <> '') = (regexp_extract(t, '{re}', 5) <> '')) THEN "
        "(CASE WHEN ((regexp_extract(t, '{re}', 1) <> '')::INT + (regexp_extract(t, '{re}', 2) <> '')::INT "
        "+ (lower(regexp_extract(t, '{re}', 4)) = 'cr')::INT) % 2 = 1 THEN -1 ELSE 1 END) "
        "* TRY_CAST(regexp_extract(t, '{re}', 3) AS DECIMAL(17,2)) END"
    ).format(re=re_)
    return f"list_transform([regexp_replace({x}, '[\\s,₹$€£¥]', '', 'g')], lambda t: {body})[1]"


def _amt(x: str) -> str:
    """DuckDB expression reading accounting amount text ``x`` as DECIMAL(17,2); unreadable is 0."""
    return f"coalesce({_amt_value(x)}, CAST(0 AS DECIMAL(17,2)))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _blank_null(x: str) -> str:
    return f"NULLIF({_strip(x)}, '')"


def _date(x: str) -> str:
    s = _strip(x)
    return (
        f"CAST(coalesce(try_strptime({s}, '%Y%m%d'), try_strptime({s}, '%Y-%m-%d'), "
        f"try_strptime({s}, '%d-%b-%Y'), try_strptime({s}, '%d/%m/%Y')) AS DATE)"
    )


def _flag(x: str) -> str:
    return f"coalesce(lower({_strip(x)}) IN ('yes', 'y', 'true', '1'), false)"


_SIGN_POS = "('Invoice', 'Sales', 'Debit Note')"
_SIGN_NEG = "('Purchase', 'Purchase Return', 'Credit Note', 'Sales Return')"
_LE_FIRST = "('Invoice', 'Sales', 'Credit Note', 'Sales Return', 'Purchase', 'Purchase Return', 'Debit Note')"

LANDED_VOUCHERS_SQL = f"""
WITH typed AS (
  SELECT *,
    {_date('vch_date')} AS d,
    {_blank_null('party_name')} AS party,
    TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) AS rev,
    {_flag('is_cancelled')} AS cancelled,
    {_flag('is_optional')} AS optional,
    coalesce(ledger_entries, []) AS le
  FROM vouchers
), amounts AS (
  SELECT *,
    list_transform(
      CASE WHEN voucher_type IN {_LE_FIRST}
        THEN list_concat(list_filter(le, lambda e: coalesce(e.list_tag, '') = 'LEDGERENTRIES.LIST'),
                         list_filter(le, lambda e: coalesce(e.list_tag, '') <> 'LEDGERENTRIES.LIST'))
        ELSE le END,
      lambda e: {{'amt': {_amt('e.amount')}, 'n15': substr(lower({_strip("coalesce(e.ledger_name, '')")}), 1, 15)}}
    ) AS cands,
    substr(lower({_strip("coalesce(party_name, '')")}), 1, 15) AS p15,
    list_concat(flatten(list_transform(le, lambda e: coalesce(e.bill_allocations, []))),
                coalesce(bill_allocations, [])) AS bills,
    coalesce(list_sum(list_transform(coalesce(inventory_entries, []), lambda e: {_amt('e.amount')})),
             0)::DECIMAL(17,2) AS inv,
    {_amt('amount')} AS header
  FROM typed
), resolved AS (
  SELECT *,
    coalesce(
      list_filter(cands, lambda c: contains(c.n15, p15))[1].amt,
      list_filter(cands, lambda c: abs(c.amt) = list_max(list_transform(cands, lambda z: abs(z.amt))))[1].amt,
      0) AS ledger_amt,
    coalesce({_amt("list_filter(bills, lambda b: b.amount IS NOT NULL AND b.amount <> '')[1].amount")}, 0) AS bill_amt
  FROM amounts
), totals AS (
  SELECT *,
    CAST(coalesce(NULLIF(ledger_amt, 0), NULLIF(bill_amt, 0), NULLIF(inv, 0), NULLIF(header, 0), 0) AS DECIMAL(17,2))
      AS total_u
  FROM resolved
), keyed AS (
  SELECT *,
    CASE WHEN inv <> 0 THEN inv ELSE total_u END AS subtotal_u,
    coalesce(strftime(d, '%Y-%m-%d'), '') AS iso,
    coalesce({_strip('party_name')}, '') AS party_t
  FROM totals
)
SELECT *,
  CASE
    WHEN coalesce({_blank_null('guid_attr')}, {_blank_null('guid')}) IS NOT NULL
      THEN coalesce({_blank_null('guid_attr')}, {_blank_null('guid')})
    WHEN {_blank_null('remote_id')} IS NOT NULL THEN {_blank_null('remote_id')}
    WHEN {_blank_null('voucher_number')} IS NOT NULL
      THEN voucher_type || '/' || {_blank_null('voucher_number')} || '/' || iso || '/' || party_t
    ELSE voucher_type || '/' || iso || '/' || party_t || '#'
      || substr(sha256(voucher_type || '|' || iso || '|' || party_t || '|' || CAST(total_u AS VARCHAR)), 1, 16)
  END AS voucher_key,
  CAST(CASE WHEN voucher_type IN {_SIGN_POS} THEN abs(total_u) WHEN voucher_type IN {_SIGN_NEG} THEN -abs(total_u)
       ELSE total_u END AS DECIMAL(17,2)) AS total,
  CAST(CASE WHEN voucher_type IN {_SIGN_POS} THEN abs(subtotal_u) WHEN voucher_type IN {_SIGN_NEG} THEN -abs(subtotal_u)
       ELSE subtotal_u END AS DECIMAL(17,2)) AS subtotal
FROM keyed
"""

VOUCHER_FACTS_SQL = f"""
WITH landed AS ({LANDED_VOUCHERS_SQL}), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY voucher_key
    ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) AS rn
  FROM landed
)
SELECT voucher_key, voucher_type, voucher_number, d AS date, party, rev AS revision,
  subtotal, CAST(total - subtotal AS DECIMAL(17,2)) AS tax, total,
  cancelled AS is_cancelled, optional AS is_optional, fetched_at
FROM ranked WHERE rn = 1
"""

_FACTS = f"facts AS ({VOUCHER_FACTS_SQL})"

VOUCHER_TYPE_TOTALS_SQL = f"""
WITH {_FACTS}
SELECT voucher_type, count(*) AS vouchers, CAST(sum(total) AS DECIMAL(17,2)) AS total
FROM facts GROUP BY voucher_type
"""

ZERO_AMOUNT_AUDIT_SQL = f"""
WITH {_FACTS}
SELECT voucher_type, count(*) AS vouchers, count(*) FILTER (WHERE total = 0) AS zero,
  count(*) FILTER (WHERE total <> 0) AS non_zero,
  CAST(coalesce(sum(total) FILTER (WHERE total <> 0), 0) AS DECIMAL(17,2)) AS non_zero_sum
FROM facts GROUP BY voucher_type
"""

NET_SALES_SQL = f"""
WITH {_FACTS}
SELECT
  CAST(coalesce(sum(total) FILTER (WHERE voucher_type IN ('Sales', 'Invoice')), 0) AS DECIMAL(17,2)) AS sales,
  CAST(coalesce(sum(total) FILTER (WHERE voucher_type IN ('Credit Note', 'Sales Return')), 0) AS DECIMAL(17,2))
    AS returns,
  CAST(coalesce(sum(total), 0) AS DECIMAL(17,2)) AS net,
  count(*) AS vouchers
FROM facts WHERE NOT is_cancelled
"""

SALES_BY_CUSTOMER_SQL = f"""
WITH {_FACTS}
SELECT party AS customer, count(DISTINCT voucher_key) AS invoices, CAST(sum(total) AS DECIMAL(17,2)) AS sales
FROM facts
WHERE NOT is_cancelled AND party IS NOT NULL AND date IS NOT NULL
  AND voucher_type IN ('Sales', 'Credit Note', 'Sales Return')
GROUP BY party
"""

CUSTOMER_TAX_SUMMARY_SQL = f"""
WITH {_FACTS}
SELECT party AS customer, count(*) AS vouchers, CAST(sum(subtotal) AS DECIMAL(17,2)) AS subtotal,
  CAST(sum(tax) AS DECIMAL(17,2)) AS tax, CAST(sum(total) AS DECIMAL(17,2)) AS total
FROM facts
WHERE voucher_type = 'Invoice' AND date >= DATE '2021-04-01' AND NOT is_cancelled
GROUP BY party
"""

DAILY_TAX_REPORT_SQL = f"""
WITH {_FACTS}
SELECT date, count(*) AS vouchers, CAST(sum(subtotal) AS DECIMAL(17,2)) AS taxable,
  CAST(sum(tax) AS DECIMAL(17,2)) AS tax, CAST(sum(total) AS DECIMAL(17,2)) AS gross
FROM facts
WHERE voucher_type IN ('Invoice', 'Sales') AND NOT is_cancelled AND date IS NOT NULL
GROUP BY date
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH {_FACTS}
SELECT party AS customer, count(DISTINCT voucher_key) AS vouchers
FROM facts WHERE party IS NOT NULL GROUP BY party HAVING count(DISTINCT voucher_key) >= 2
"""

TAX_IDENTITY_CHECK_SQL = f"""
WITH {_FACTS}
SELECT voucher_key, subtotal, tax, total, CAST(subtotal + tax AS DECIMAL(17,2)) AS sum,
  (subtotal + tax = total) AS matches
FROM facts WHERE voucher_type IN ('Credit Note', 'Sales Return')
"""

_BILLS = f"""
current AS (
  SELECT * FROM ({LANDED_VOUCHERS_SQL}) q
  QUALIFY row_number() OVER (
    PARTITION BY voucher_key ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) = 1
), bill_rows AS (
  SELECT voucher_key, d, cancelled, party,
    list_concat(
      flatten(list_transform(le, lambda e: list_transform(coalesce(e.bill_allocations, []),
        lambda b: {{'name': b.name, 'bill_type': b.bill_type, 'amount': b.amount, 'credit_period': b.credit_period,
                   'entry_ledger': e.ledger_name}}))),
      list_transform(coalesce(bill_allocations, []),
        lambda b: {{'name': b.name, 'bill_type': b.bill_type, 'amount': b.amount, 'credit_period': b.credit_period,
                   'entry_ledger': CAST(NULL AS VARCHAR)}})) AS bl
  FROM current
), bills AS (
  SELECT voucher_key, d, cancelled, (generate_subscripts(bl, 1) - 1) AS position, unnest(bl) AS b, party
  FROM bill_rows
), moves AS (
  SELECT ledger, bill_name, kind, amount, date, credit_days, bool_or(is_advance) AS is_advance FROM (
  SELECT {_strip('ledger_name')} AS ledger, {_strip('bill_name')} AS bill_name, 'Opening' AS kind,
    {_amt('opening_balance')} AS amount, {_date('bill_date')} AS date,
    TRY_CAST(regexp_extract(regexp_replace(credit_period, '[\\s,]', '', 'g'), '^[+-]?\\d+', 0) AS INTEGER)
      AS credit_days,
    {_flag('is_advance')} AS is_advance
  FROM opening_bills o
  WHERE {_amt('opening_balance')} <> 0) GROUP BY ALL
  UNION ALL
  SELECT coalesce({_blank_null('b.entry_ledger')}, party), {_blank_null('b.name')},
    coalesce({_blank_null('b.bill_type')}, 'New Ref'), {_amt('b.amount')}, d,
    TRY_CAST(regexp_extract(regexp_replace(b.credit_period, '[\\s,]', '', 'g'), '^[+-]?\\d+', 0) AS INTEGER),
    CAST(NULL AS BOOLEAN)
  FROM bills
  WHERE NOT cancelled AND coalesce({_blank_null('b.entry_ledger')}, party) IS NOT NULL
    AND {_blank_null('b.name')} IS NOT NULL
)"""

RECEIVABLES_SQL = f"""
WITH {_BILLS}, g AS (
  SELECT ledger, bill_name,
    sum(amount) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance', 'Agst Ref')) AS net,
    count(*) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance')) AS base_rows,
    coalesce(sum(amount) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance')), 0) AS base_sum,
    coalesce(sum(amount) FILTER (WHERE kind = 'Agst Ref'), 0) AS agst_sum,
    max(date) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance')) AS bill_date,
    max(credit_days) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance')) AS days,
    max(date) FILTER (WHERE kind = 'Agst Ref') AS last_adjusted_date,
    coalesce(bool_or(is_advance) FILTER (WHERE kind = 'Opening'), false) AS is_advance
  FROM moves WHERE date IS NULL OR date <= DATE '{{as_of}}'
  GROUP BY ledger, bill_name
)
SELECT ledger, bill_name, bill_date,
  CASE WHEN days > 0 THEN CAST(bill_date + days * INTERVAL 1 DAY AS DATE) END AS due_date,
  CAST(abs(base_sum) AS DECIMAL(17,2)) AS original_amount, CAST(abs(agst_sum) AS DECIMAL(17,2)) AS adjusted_amount,
  CAST(abs(net) AS DECIMAL(17,2)) AS pending_amount, 'New Ref' AS billtype, is_advance, last_adjusted_date
FROM g WHERE net < 0 AND base_rows > 0
"""

AGING_BUCKET_TOTALS_SQL = f"""
WITH r AS ({RECEIVABLES_SQL.replace('{as_of}', '2024-03-31')}), a AS (
  SELECT *, date_diff('day', due_date, DATE '2024-03-31') AS days_overdue FROM r WHERE pending_amount > 0
), b AS (
  SELECT *, CASE WHEN days_overdue IS NULL THEN 'No Due Date' WHEN days_overdue <= 0 THEN 'Not Due'
    WHEN days_overdue <= 30 THEN '0-30 Days' WHEN days_overdue <= 60 THEN '31-60 Days'
    WHEN days_overdue <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS bucket FROM a
)
SELECT bucket, count(*) AS bills, CAST(sum(pending_amount) AS DECIMAL(17,2)) AS pending FROM b GROUP BY bucket
"""

BILLS_OUTSTANDING_SQL = f"""
WITH {_BILLS}, g AS (
  SELECT ledger, bill_name,
    sum(amount) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance', 'Agst Ref')) AS net,
    max(abs(amount)) FILTER (WHERE kind = 'New Ref') AS largest_new,
    coalesce(sum(amount) FILTER (WHERE kind = 'Opening'), 0) AS opening_sum,
    coalesce(sum(amount) FILTER (WHERE kind = 'Agst Ref'), 0) AS agst_sum,
    min(date) FILTER (WHERE kind IN ('New Ref', 'Opening')) AS bill_date,
    max(credit_days) AS days,
    max(date) FILTER (WHERE kind = 'Agst Ref') AS last_adjusted_date,
    coalesce(bool_or(is_advance) FILTER (WHERE kind = 'Opening'), false) AS is_advance
  FROM moves GROUP BY ledger, bill_name
)
SELECT ledger, bill_name, bill_date,
  CASE WHEN days > 0 THEN CAST(bill_date + days * INTERVAL 1 DAY AS DATE) END AS due_date,
  CAST(net AS DECIMAL(17,2)) AS net_amount,
  CAST(coalesce(largest_new, abs(opening_sum) + abs(agst_sum)) AS DECIMAL(17,2)) AS original_amount,
  CAST(abs(agst_sum) AS DECIMAL(17,2)) AS adjusted_amount, CAST(abs(net) AS DECIMAL(17,2)) AS pending_amount,
  last_adjusted_date, is_advance
FROM g WHERE abs(net) > 0.01
"""

RECEIVABLES_JOB_SQL = RECEIVABLES_SQL.replace("WHERE date IS NULL OR date <= DATE '{as_of}'", "")

OPENING_BILL_LOAD_SQL = f"""
SELECT ledger, name, bill_date, opening_balance, bill_credit_period, is_advance FROM (
  SELECT {_strip('ledger_name')} AS ledger, {_strip('bill_name')} AS name, {_date('bill_date')} AS bill_date,
    {_amt('opening_balance')} AS opening_balance,
    coalesce(TRY_CAST(regexp_extract(regexp_replace(credit_period, '[\\s,]', '', 'g'), '^[+-]?\\d+', 0) AS INTEGER), 0)
      AS bill_credit_period,
    {_flag('is_advance')} AS is_advance,
    row_number() OVER (PARTITION BY {_strip('ledger_name')}, {_strip('bill_name')} ORDER BY src_row) AS rn
  FROM (SELECT *, row_number() OVER () AS src_row FROM opening_bills) o
) WHERE rn = 1
"""

LOAD_STATUS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY started_at DESC, doc_id DESC) AS rn FROM fetch_log
), ok AS (
  SELECT feed, max(finished_at) FILTER (WHERE status = 'ok') AS last_success FROM fetch_log GROUP BY feed
)
SELECT l.feed, l.started_at, l.status, l.rows_fetched,
  epoch(l.finished_at) - epoch(l.started_at) AS duration_s, l.error, ok.last_success,
  (ok.last_success IS NULL OR ok.last_success < TIMESTAMPTZ '2024-04-06 00:00:00+00' - INTERVAL 180 MINUTE) AS stale
FROM latest l JOIN ok USING (feed) WHERE rn = 1
"""

def _pct(num: str, den: str) -> str:
    """DuckDB: 100 x num / den rounded to 2 places, halves away from zero, on whole cents; NULL when den is 0."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(CAST(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DECIMAL(18,0))"
        " * 0.01 AS DECIMAL(10,2)) END"
    )


def _title(x: str) -> str:
    """DuckDB: trimmed lower-case text with each letter that follows a non-letter upper-cased; blank is NULL."""
    chars = f"string_split(lower({_strip(x)}), '')"
    return (
        f"NULLIF(array_to_string(list_transform({chars}, lambda ch, i: CASE WHEN i = 1 "
        f"OR NOT regexp_matches({chars}[i - 1], '\\pL') THEN upper(ch) ELSE ch END), ''), '')"
    )


def _coord(x: str) -> str:
    return f"CASE WHEN upper({_strip(x)}) <> 'NA' THEN TRY_CAST({_strip(x)} AS DOUBLE) END"


EFFECTIVE_TAX_RATE_SQL = f"""
WITH {_FACTS}, g AS (
  SELECT party AS customer, CAST(sum(subtotal) AS DECIMAL(17,2)) AS subtotal, CAST(sum(tax) AS DECIMAL(17,2)) AS tax
  FROM facts WHERE voucher_type = 'Invoice' AND subtotal > 0 AND NOT is_cancelled GROUP BY party
)
SELECT customer, subtotal, tax, {_pct('tax', 'subtotal')} AS rate FROM g
"""

LARGEST_INVOICES_SQL = f"""
WITH {_FACTS}
SELECT voucher_key, party, date, subtotal, tax, total, {_pct('tax', 'subtotal')} AS tax_pct
FROM facts WHERE voucher_type IN ('Sales', 'Invoice') AND NOT is_cancelled
ORDER BY total DESC, voucher_key ASC LIMIT 20
"""

DAILY_VOUCHER_SUMMARY_SQL = f"""
WITH current AS (
  SELECT * FROM ({LANDED_VOUCHERS_SQL}) q
  QUALIFY row_number() OVER (
    PARTITION BY voucher_key ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) = 1
), m AS (
  SELECT d, voucher_type, cancelled,
    coalesce(NULLIF(header, 0),
             list_filter(list_transform(bills, lambda b: {_amt('b.amount')}), lambda x: x <> 0)[1],
             list_sum(list_transform(cands, lambda c: c.amt)), 0) AS mirror
  FROM current
)
SELECT d AS date, voucher_type, count(*) AS vouchers, CAST(sum(abs(mirror)) AS DECIMAL(17,2)) AS amount
FROM m WHERE NOT cancelled AND d IS NOT NULL GROUP BY d, voucher_type
"""

AGE_BILLS_SQL = f"""
WITH r AS ({RECEIVABLES_SQL.replace('{as_of}', '2024-03-31')}), a AS (
  SELECT *, CAST(date_diff('day', due_date, DATE '2024-03-31') AS INTEGER) AS days_overdue
  FROM r WHERE pending_amount > 0
)
SELECT ledger, bill_name, due_date, pending_amount, days_overdue,
  CASE WHEN days_overdue IS NULL THEN 'No Due Date' WHEN days_overdue <= 0 THEN 'Not Due'
    WHEN days_overdue <= 30 THEN '0-30 Days' WHEN days_overdue <= 60 THEN '31-60 Days'
    WHEN days_overdue <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS bucket,
  original_amount, adjusted_amount, last_adjusted_date
FROM a
"""

LEDGER_AGING_SUMMARY_SQL = f"""
WITH a AS ({AGE_BILLS_SQL})
SELECT ledger, count(*) AS bills,
  CAST(sum(original_amount) AS DECIMAL(17,2)) AS original_total,
  CAST(sum(adjusted_amount) AS DECIMAL(17,2)) AS adjusted_total,
  CAST(sum(pending_amount) AS DECIMAL(17,2)) AS pending_total,
  max(last_adjusted_date) AS last_adjusted,
  CAST(coalesce(sum(pending_amount) FILTER (WHERE bucket IN ('Not Due', 'No Due Date')), 0) AS DECIMAL(17,2))
    AS not_due,
  CAST(coalesce(sum(pending_amount) FILTER (WHERE bucket = '0-30 Days'), 0) AS DECIMAL(17,2)) AS d0_30,
  CAST(coalesce(sum(pending_amount) FILTER (WHERE bucket = '31-60 Days'), 0) AS DECIMAL(17,2)) AS d31_60,
  CAST(coalesce(sum(pending_amount) FILTER (WHERE bucket = '61-90 Days'), 0) AS DECIMAL(17,2)) AS d61_90,
  CAST(coalesce(sum(pending_amount) FILTER (WHERE bucket = '90+ Days'), 0) AS DECIMAL(17,2)) AS d90_plus
FROM a GROUP BY ledger
"""

LEDGER_OPENING_BALANCES_SQL = f"""
SELECT ledger, CAST(sum(opening_balance) AS DECIMAL(17,2)) AS opening_total, count(*) AS bills
FROM ({OPENING_BILL_LOAD_SQL}) b GROUP BY ledger
"""

REBASE_OPENING_BALANCES_SQL = f"""
WITH cur AS (
  SELECT guid, {_strip('name')} AS name, {_amt('opening_balance')} AS master_balance
  FROM ledgers
  QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) DESC NULLS LAST, fetched_at DESC) = 1
), sums AS ({LEDGER_OPENING_BALANCES_SQL})
SELECT guid, name, CAST(coalesce(s.opening_total, 0) AS DECIMAL(17,2)) AS opening_balance, master_balance
FROM cur LEFT JOIN sums s ON s.ledger = cur.name
"""

PINCODE_LOAD_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS src_row FROM postal_codes), t AS (
  SELECT {_strip('pincode')} AS pincode, {_title('district')} AS district, {_title('statename')} AS state,
    {_coord('latitude')} AS latitude, {_coord('longitude')} AS longitude,
    row_number() OVER (PARTITION BY {_strip('pincode')} ORDER BY src_row) AS rn
  FROM src
)
SELECT pincode, district, state, latitude, longitude FROM t WHERE rn = 1
"""

PINCODE_COMPLETENESS_SQL = f"""
SELECT state, count(*) AS codes, count(*) FILTER (WHERE district IS NULL) AS null_district,
  count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
  count(*) FILTER (WHERE longitude IS NULL) AS null_longitude
FROM ({PINCODE_LOAD_SQL}) p GROUP BY state
"""

NEAREST_PINCODES_SQL = f"""
SELECT pincode, district, state, sqrt((latitude - 19.07) ** 2 + (longitude - 72.88) ** 2) AS distance
FROM ({PINCODE_LOAD_SQL}) p WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY distance, pincode LIMIT 10
"""

_CURRENT = f"""
current AS (
  SELECT * FROM ({LANDED_VOUCHERS_SQL}) q
  QUALIFY row_number() OVER (
    PARTITION BY voucher_key ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) = 1
)"""

_ENTRIES = f"""
{_CURRENT}, e AS (
  SELECT voucher_key, d, cancelled, CAST(generate_subscripts(le, 1) - 1 AS INTEGER) AS position, unnest(le) AS x
  FROM current
), t AS (
  SELECT voucher_key, d, cancelled, position, {_blank_null('x.ledger_name')} AS ledger, x.list_tag AS tag,
    {_amt('x.amount')} AS amount, {_flag('x.is_party_ledger')} AS is_party_ledger,
    {_flag('x.is_deemed_positive')} AS is_deemed_positive, {_blank_null('x.gst_tax_type')} AS gst_tax_type
  FROM e
), paired AS (
  SELECT *, CASE WHEN tag IN ('LEDGERENTRIES.LIST', 'ALLLEDGERENTRIES.LIST') THEN
    row_number() OVER (PARTITION BY voucher_key, ledger, amount, tag ORDER BY position) END AS k
  FROM t WHERE ledger IS NOT NULL
), entries AS (
  SELECT voucher_key, d, cancelled, position, ledger, lower(ledger) AS ledger_lower, amount,
    CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(17,2)) AS amount_debit,
    CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(17,2)) AS amount_credit,
    is_party_ledger, is_deemed_positive, gst_tax_type
  FROM paired
  QUALIFY k IS NULL OR position = min(position) OVER (PARTITION BY voucher_key, ledger, amount, k)
)"""

ACCOUNTING_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT * EXCLUDE (d, cancelled) FROM entries
"""

GST_OUTPUT_SUMMARY_SQL = f"""
WITH {_ENTRIES}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, ledger, gst_tax_type, count(DISTINCT voucher_key) AS vouchers,
  count(*) AS entries, CAST(sum(amount_credit) AS DECIMAL(17,2)) AS credits,
  CAST(sum(amount_debit) AS DECIMAL(17,2)) AS debits,
  CAST(sum(amount_credit) - sum(amount_debit) AS DECIMAL(17,2)) AS net_tax
FROM entries WHERE gst_tax_type IS NOT NULL AND NOT cancelled AND d IS NOT NULL
GROUP BY 1, 2, 3
"""

_STOCK_GROUPS = f"""
sg AS (
  SELECT name, NULLIF({_strip('parent')}, '') AS parent FROM (
    SELECT {_strip('name')} AS name, parent,
      row_number() OVER (PARTITION BY {_strip('name')}
        ORDER BY TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) DESC NULLS LAST) AS rn
    FROM stock_groups) WHERE rn = 1
), roots AS (
  SELECT name, parent, (parent IS NULL OR parent NOT IN (SELECT name FROM sg)) AS is_root FROM sg
)"""

_ITEMS = f"""
items AS (
  SELECT guid AS item_id, {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent FROM stock_items
  QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) DESC NULLS LAST, fetched_at DESC) = 1
)"""


def _brand_chain(steps: int = 10) -> str:
    """DuckDB: each item's group and the groups up to ``steps`` parents above it, as left joins."""
    joins = "\n".join(
        f"  LEFT JOIN roots g{i} ON g{i}.name = g{i - 1}.parent AND NOT g{i - 1}.is_root" for i in range(1, steps + 1)
    )
    first_root = " ".join(f"WHEN g{i}.is_root THEN g{i}.name" for i in range(steps + 1))
    return (
        f"SELECT i.item_id, i.name, i.parent AS group_name,\n"
        f"  CASE WHEN i.parent IS NOT NULL THEN coalesce(CASE {first_root} END, i.parent) END AS brand\n"
        f"FROM items i LEFT JOIN roots g0 ON g0.name = i.parent\n{joins}"
    )


ITEM_BRANDS_SQL = f"""
WITH {_STOCK_GROUPS}, {_ITEMS}
{_brand_chain()}
"""

ITEMS_PER_BRAND_SQL = f"""
SELECT brand, count(DISTINCT item_id) AS items FROM ({ITEM_BRANDS_SQL}) b GROUP BY brand
"""

GROUP_ROOTS_SQL = f"""
WITH RECURSIVE {_STOCK_GROUPS}, walk(start, cur, parent, depth, seen) AS (
  SELECT name, name, parent, 0, [name] FROM sg
  UNION ALL
  SELECT w.start, n.name, n.parent, w.depth + 1, list_append(w.seen, n.name)
  FROM walk w JOIN sg n ON n.name = w.parent
  WHERE NOT list_contains(w.seen, n.name)
), ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1
)
SELECT start AS name,
  CASE WHEN parent IS NULL THEN cur WHEN list_contains(seen, parent) THEN NULL ELSE parent END AS root,
  CAST(CASE WHEN parent IS NULL THEN depth WHEN list_contains(seen, parent) THEN NULL ELSE depth + 1 END AS INTEGER)
    AS depth
FROM ends
"""

FLAG_BRANDS_SQL = f"""
WITH {_STOCK_GROUPS}
SELECT name, parent, parent IS NULL AS is_brand FROM sg
"""

ORPHAN_ITEMS_SQL = f"""
WITH {_ITEMS}
SELECT item_id, name, parent FROM items
WHERE parent IS NOT NULL AND parent NOT IN (SELECT {_strip('name')} FROM stock_groups)
"""

ROOT_CHILDREN_SQL = f"""
WITH g AS (
  SELECT DISTINCT {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent FROM ledger_groups
)
SELECT r.name AS root, c.name AS child
FROM (SELECT DISTINCT name FROM g WHERE parent IS NULL) r LEFT JOIN g c ON c.parent = r.name
"""


def _profile(table: str, date_col: str | None, has_revision: bool) -> str:
    d = _date(date_col) if date_col else "CAST(NULL AS DATE)"
    r = "TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT)" if has_revision else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, min({d}) AS first_date, max({d}) AS last_date, "
        f"max({r}) AS max_revision FROM {table}"
    )


TABLE_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("vouchers", "vch_date", True),
    _profile("ledgers", None, True),
    _profile("stock_items", None, True),
    _profile("opening_bills", "bill_date", False),
    _profile("closing_stock", "as_of", False),
])

DAILY_LOAD_VOLUME_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS load_date, count(*) AS rows, count(DISTINCT voucher_key) AS vouchers
FROM ({LANDED_VOUCHERS_SQL}) l GROUP BY 1 ORDER BY 1 DESC LIMIT 7
"""

_LEDGER_ROOTS = f"""
{_STOCK_GROUPS.replace('stock_groups', 'ledger_groups')}, walk(start, cur, parent, depth, seen) AS (
  SELECT name, name, parent, 0, [name] FROM sg
  UNION ALL
  SELECT w.start, n.name, n.parent, w.depth + 1, list_append(w.seen, n.name)
  FROM walk w JOIN sg n ON n.name = w.parent
  WHERE NOT list_contains(w.seen, n.name)
), ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1
), group_root AS (
  SELECT start AS name,
    CASE WHEN parent IS NULL THEN cur WHEN list_contains(seen, parent) THEN NULL ELSE parent END AS root
  FROM ends
)"""

_LEDGERS = f"""
cur_ledgers AS (
  SELECT guid, {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent,
    TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) AS rev,
    coalesce(TRY_CAST(regexp_extract(regexp_replace(credit_period, '[\\s,]', '', 'g'), '^[+-]?\\d+', 0) AS INTEGER), 0)
      AS credit_period,
    {_amt('opening_balance')} AS master_opening
  FROM ledgers
  QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) DESC NULLS LAST, fetched_at DESC) = 1
)"""

CASH_FLOW_BY_MONTH_SQL = f"""
WITH RECURSIVE {_LEDGER_ROOTS}, {_LEDGERS}, {_ENTRIES}, cash AS (
  SELECT lower(l.name) AS ledger_lower, min(r.root) AS kind
  FROM cur_ledgers l JOIN group_root r ON r.name = l.parent
  WHERE r.root IN ('Bank Accounts', 'Cash-in-Hand') GROUP BY 1
)
SELECT CAST(date_trunc('month', e.d) AS DATE) AS month, min(e.ledger) AS ledger, c.kind,
  count(DISTINCT e.voucher_key) AS vouchers,
  CAST(sum(e.amount_debit) AS DECIMAL(17,2)) AS receipts, CAST(sum(e.amount_credit) AS DECIMAL(17,2)) AS payments,
  CAST(sum(e.amount_debit) - sum(e.amount_credit) AS DECIMAL(17,2)) AS net
FROM entries e JOIN cash c USING (ledger_lower)
WHERE NOT e.cancelled AND e.d IS NOT NULL
GROUP BY date_trunc('month', e.d), e.ledger_lower, c.kind
"""

CUSTOMER_CREDIT_EXPOSURE_SQL = f"""
WITH {_LEDGERS}, a AS ({AGE_BILLS_SQL}), per AS (
  SELECT ledger, count(*) AS bills, CAST(sum(pending_amount) AS DECIMAL(17,2)) AS pending,
    CAST(coalesce(sum(pending_amount) FILTER (WHERE days_overdue > 0), 0) AS DECIMAL(17,2)) AS overdue,
    max(days_overdue) AS max_days_overdue, min(due_date) AS oldest_due_date
  FROM a GROUP BY ledger
), m AS (
  SELECT lower(name) AS lname, parent, credit_period FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY rev DESC NULLS LAST, guid DESC) = 1
)
SELECT per.ledger, m.parent AS ledger_group, m.credit_period, bills, pending, overdue,
  {_pct('overdue', 'pending')} AS overdue_pct, max_days_overdue, oldest_due_date
FROM per LEFT JOIN m ON m.lname = lower(per.ledger)
"""

def _int(x: str) -> str:
    return f"TRY_CAST(regexp_extract(regexp_replace({x}, '[\\s,]', '', 'g'), '^[+-]?\\d+', 0) AS INTEGER)"


_QTY = r"^([+-]?\d+(?:\.\d+)?|[+-]?\.\d+)?\s*([^/]*)"


def _qty(x: str, group: int) -> str:
    t = f"replace({_strip(x)}, ',', '')"
    return f"regexp_extract({t}, '{_QTY}', {group})"


def _rate(x: str) -> str:
    t = f"regexp_replace(split_part({x}, '/', 1), '[\\s,]', '', 'g')"
    return f"CASE WHEN {t} <> '' THEN TRY_CAST({t} AS DECIMAL(17,4)) END"


def _discount(x: str) -> str:
    t = f"regexp_extract(replace({x}, ',', ''), '[+-]?\\d+(?:\\.\\d+)?', 0)"
    return f"CASE WHEN {t} <> '' THEN TRY_CAST({t} AS DECIMAL(17,2)) END"


PARTY_DETAILS_SQL = f"""
WITH {_CURRENT}
SELECT voucher_key, party, {_blank_null('party_gstin')} AS gstin, {_blank_null('party_pincode')} AS pincode,
  coalesce({_blank_null('party_city')}, {_blank_null('buyer_state')}) AS city
FROM current
"""

_KEY_SOURCE = f"""CASE
    WHEN coalesce({_blank_null('guid_attr')}, {_blank_null('guid')}) IS NOT NULL THEN 'guid'
    WHEN {_blank_null('remote_id')} IS NOT NULL THEN 'remote_id'
    WHEN {_blank_null('voucher_number')} IS NOT NULL THEN 'natural'
    ELSE 'hash' END"""

VOUCHER_KEYS_SQL = f"""
SELECT DISTINCT doc_id, position, voucher_key, {_KEY_SOURCE} AS key_source FROM ({LANDED_VOUCHERS_SQL}) l
"""

DEDUP_VOUCHERS_SQL = f"""
SELECT voucher_key, doc_id, position, copies FROM (
  SELECT voucher_key, doc_id, position, count(*) OVER (PARTITION BY voucher_key) AS copies,
    row_number() OVER (PARTITION BY voucher_key ORDER BY fetched_at DESC, doc_id DESC, position ASC) AS rn
  FROM ({LANDED_VOUCHERS_SQL}) l
) WHERE rn = 1
"""

DEDUP_ENTRIES_SQL = f"""
WITH {_ENTRIES}
SELECT voucher_key, min(position) AS position, ledger, amount, count(*) AS copies
FROM t WHERE ledger IS NOT NULL GROUP BY voucher_key, ledger, amount
"""

BILL_ALLOCATIONS_SQL = f"""
WITH {_BILLS}
SELECT * FROM (
  SELECT voucher_key, CAST(position AS INTEGER) AS position,
    coalesce({_blank_null('b.entry_ledger')}, party) AS ledger, {_blank_null('b.name')} AS name,
    coalesce({_blank_null('b.bill_type')}, 'New Ref') AS bill_type, {_amt('b.amount')} AS amount,
    {_int('b.credit_period')} AS bill_credit_period
  FROM bills
) WHERE ledger IS NOT NULL AND name IS NOT NULL
"""

COST_CENTRE_ALLOCATIONS_SQL = f"""
WITH {_CURRENT}, e AS (
  SELECT voucher_key, CAST(generate_subscripts(le, 1) - 1 AS INTEGER) AS entry_position, unnest(le) AS x FROM current
), c AS (
  SELECT voucher_key, entry_position, {_blank_null('x.ledger_name')} AS ledger,
    CAST(generate_subscripts(coalesce(x.cost_centre_allocations, []), 1) - 1 AS INTEGER) AS position,
    unnest(coalesce(x.cost_centre_allocations, [])) AS a
  FROM e
)
SELECT voucher_key, entry_position, position, ledger, {_blank_null('a.category')} AS category,
  {_blank_null('a.cost_centre')} AS cost_centre, {_amt('a.amount')} AS amount
FROM c WHERE {_blank_null('a.cost_centre')} IS NOT NULL
"""

INVENTORY_ENTRIES_SQL = f"""
WITH {_CURRENT}, i AS (
  SELECT voucher_key, CAST(generate_subscripts(coalesce(inventory_entries, []), 1) - 1 AS INTEGER) AS position,
    unnest(coalesce(inventory_entries, [])) AS x
  FROM current
)
SELECT voucher_key, position, {_blank_null('x.stock_item')} AS stock_item, {_blank_null('x.godown')} AS godown,
  TRY_CAST({_qty('x.billed_qty', 1)} AS DECIMAL(17,4)) AS billed_qty,
  TRY_CAST({_qty('x.actual_qty', 1)} AS DECIMAL(17,4)) AS actual_qty,
  {_blank_null(_qty('x.billed_qty', 2))} AS uom, {_rate('x.rate')} AS rate, {_amt('x.amount')} AS amount,
  {_discount('x.discount')} AS discount
FROM i WHERE {_blank_null('x.stock_item')} IS NOT NULL
"""

BATCH_ALLOCATIONS_SQL = f"""
WITH {_CURRENT}, i AS (
  SELECT voucher_key, CAST(generate_subscripts(coalesce(inventory_entries, []), 1) - 1 AS INTEGER) AS line_position,
    unnest(coalesce(inventory_entries, [])) AS x
  FROM current
), b AS (
  SELECT voucher_key, line_position, {_blank_null('x.stock_item')} AS stock_item,
    {_blank_null('x.godown')} AS line_godown,
    CAST(generate_subscripts(coalesce(x.batch_allocations, []), 1) - 1 AS INTEGER) AS position,
    unnest(coalesce(x.batch_allocations, [])) AS y
  FROM i
)
SELECT voucher_key, line_position, position, stock_item, coalesce({_blank_null('y.godown')}, line_godown) AS godown,
  {_blank_null('y.batch_name')} AS batch_name, TRY_CAST({_qty('y.billed_qty', 1)} AS DECIMAL(17,4)) AS billed_qty,
  {_amt('y.amount')} AS amount, {_date('y.mfd_on')} AS mfd_on, {_date('y.expiry_date')} AS expiry_date
FROM b WHERE {_blank_null('y.batch_name')} IS NOT NULL
"""

def _rha(num: str, den: str) -> str:
    """DuckDB: whole-cent integers ``num / den`` rounded half away from zero, as DECIMAL(17,2) money."""
    q = f"((2 * abs({num}) + abs({den})) // (2 * abs({den})))"
    return f"CAST(CAST(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(17,2))"


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


LEDGER_BALANCES_SQL = f"""
WITH {_LEDGERS}, {_ENTRIES}, names AS (
  SELECT lower(name) AS ledger_lower, name, master_opening FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY rev DESC NULLS LAST, guid DESC) = 1
), bills AS (
  SELECT lower(ledger) AS ledger_lower, sum(opening_total) AS bills FROM ({LEDGER_OPENING_BALANCES_SQL}) o GROUP BY 1
), moves AS (
  SELECT ledger_lower, sum(amount_debit) AS debits, sum(amount_credit) AS credits FROM entries GROUP BY 1
), j AS (
  SELECT n.ledger_lower, n.name, CAST(coalesce(b.bills, n.master_opening, 0) AS DECIMAL(17,2)) AS opening,
    CAST(coalesce(m.debits, 0) AS DECIMAL(17,2)) AS debits, CAST(coalesce(m.credits, 0) AS DECIMAL(17,2)) AS credits
  FROM names n LEFT JOIN bills b USING (ledger_lower) LEFT JOIN moves m USING (ledger_lower)
)
SELECT *, CAST(credits - debits AS DECIMAL(17,2)) AS net, CAST(opening + credits - debits AS DECIMAL(17,2)) AS closing
FROM j
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH {_CURRENT}, r AS (
  SELECT party, d, rev, voucher_key, {_blank_null('party_gstin')} AS gstin, {_blank_null('party_pincode')} AS pincode,
    coalesce({_blank_null('party_city')}, {_blank_null('buyer_state')}) AS city
  FROM current
  WHERE voucher_type IN ('Sales', 'Invoice', 'Receipt', 'Credit Note', 'Sales Return', 'Debit Note') AND party IS NOT NULL
), o AS (
  -- an unreadable date or revision orders before every known one
  SELECT *, (coalesce(d, DATE '0001-01-01'), coalesce(rev, -9223372036854775807), voucher_key) AS ord FROM r
)
SELECT party AS customer_id, party AS name,
  arg_max(gstin, ord) FILTER (WHERE gstin IS NOT NULL) AS gstin,
  arg_max(pincode, ord) FILTER (WHERE pincode IS NOT NULL) AS pincode,
  arg_max(city, ord) FILTER (WHERE city IS NOT NULL) AS city
FROM o GROUP BY party
"""

_LINES = f"""
{_CURRENT}, il AS (
  SELECT voucher_key, CAST(total - subtotal AS DECIMAL(17,2)) AS vtax,
    CAST(generate_subscripts(coalesce(inventory_entries, []), 1) - 1 AS INTEGER) AS position,
    unnest(coalesce(inventory_entries, [])) AS x
  FROM current
), lt AS (
  SELECT voucher_key, vtax, position, {_blank_null('x.stock_item')} AS stock_item,
    TRY_CAST({_qty('x.billed_qty', 1)} AS DECIMAL(17,4)) AS qty, {_blank_null(_qty('x.billed_qty', 2))} AS uom,
    {_rate('x.rate')} AS rate, {_discount('x.discount')} AS discount, {_amt('x.amount')} AS basic
  FROM il WHERE {_blank_null('x.stock_item')} IS NOT NULL
), ls AS (
  SELECT *, sum(basic) OVER (PARTITION BY voucher_key) AS s FROM lt
), item_versions AS (
  SELECT guid AS item_id, lower({_strip('name')}) AS name_lower,
    TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) AS rev
  FROM stock_items
  QUALIFY row_number() OVER (
    PARTITION BY guid
    ORDER BY TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) DESC NULLS LAST, fetched_at DESC) = 1
), sku AS (
  SELECT name_lower, item_id AS sku_id FROM item_versions
  QUALIFY row_number() OVER (PARTITION BY name_lower ORDER BY rev DESC NULLS LAST, item_id DESC) = 1
), lines AS (
  SELECT voucher_key AS invoice_id, position, sku.sku_id, stock_item AS sku_name, qty, uom, rate, discount,
    basic AS line_basic,
    CASE WHEN s <> 0 THEN {_rha(f"{_cents('basic')} * {_cents('vtax')}", _cents('s'))}
      ELSE CAST(0 AS DECIMAL(17,2)) END AS line_tax,
    CASE WHEN s <> 0 THEN {_rha(f"{_cents('basic')} * ({_cents('s')} + {_cents('vtax')})", _cents('s'))}
      ELSE basic END AS line_total
  FROM ls LEFT JOIN sku ON sku.name_lower = lower(ls.stock_item)
)"""

INVOICE_LINE_LOAD_SQL = f"""
WITH {_LINES}
SELECT * FROM lines
"""

TOP_SELLING_ITEMS_SQL = f"""
WITH {_LINES}, {_FACTS}
SELECT sku_name, CAST(coalesce(sum(qty), 0) AS DECIMAL(17,4)) AS qty,
  CAST(coalesce(sum(line_total), 0) AS DECIMAL(17,2)) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM lines
WHERE invoice_id IN (SELECT voucher_key FROM facts
                     WHERE NOT is_cancelled AND voucher_type IN ('Sales', 'Invoice') AND date IS NOT NULL)
GROUP BY sku_name ORDER BY revenue DESC, sku_name ASC LIMIT 20
"""

CUSTOMER_LINE_SUMMARY_SQL = f"""
WITH {_LINES}, {_FACTS}
SELECT f.party AS customer, count(DISTINCT l.invoice_id) AS invoices, count(*) AS lines,
  CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(17,2)) AS line_total
FROM facts f JOIN lines l ON l.invoice_id = f.voucher_key
WHERE NOT f.is_cancelled AND f.date IS NOT NULL
GROUP BY f.party
"""

RECEIVABLES_TREND_SQL = f"""
WITH {_BILLS}, m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, kind, amount FROM moves
  WHERE kind <> 'On Account' AND date IS NOT NULL
), monthly AS (
  SELECT month,
    abs(coalesce(sum(amount) FILTER (WHERE kind IN ('Opening', 'New Ref', 'Advance') AND amount < 0), 0)) AS billed,
    coalesce(sum(amount) FILTER (WHERE kind = 'Agst Ref' AND amount > 0), 0) AS collected,
    sum(amount) AS net
  FROM m GROUP BY month
), months AS (
  SELECT CAST(unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m
), full_months AS (
  SELECT months.month, CAST(coalesce(billed, 0) AS DECIMAL(17,2)) AS billed,
    CAST(coalesce(collected, 0) AS DECIMAL(17,2)) AS collected, CAST(coalesce(net, 0) AS DECIMAL(17,2)) AS net
  FROM months LEFT JOIN monthly USING (month)
)
SELECT *, CAST(sum(-net) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(17,2))
  AS balance
FROM full_months
"""

SALES_AMOUNTS_SQL = f"""
SELECT voucher_key, voucher_type, subtotal, tax, total FROM ({VOUCHER_FACTS_SQL}) f
"""

ASSIGN_CUSTOMER_GROUPS_SQL = f"""
WITH {_LEDGERS}, cust AS (SELECT customer_id FROM ({CUSTOMER_DIMENSION_SQL}) c), by_name AS (
  SELECT name, parent FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY rev DESC NULLS LAST, guid ASC) = 1
)
SELECT customer_id, parent AS ledger_group_name FROM cust LEFT JOIN by_name ON by_name.name = cust.customer_id
"""

SALES_BY_LEDGER_GROUP_SQL = f"""
WITH {_FACTS}, g AS ({ASSIGN_CUSTOMER_GROUPS_SQL})
SELECT g.ledger_group_name, count(DISTINCT f.party) AS customers, count(DISTINCT f.voucher_key) AS invoices,
  CAST(coalesce(sum(f.total), 0) AS DECIMAL(17,2)) AS sales
FROM facts f LEFT JOIN g ON g.customer_id = f.party
WHERE NOT f.is_cancelled AND f.date IS NOT NULL AND f.voucher_type IN ('Sales', 'Credit Note', 'Sales Return')
GROUP BY g.ledger_group_name
"""

CUSTOMER_GEOGRAPHY_SQL = f"""
SELECT c.customer_id, c.pincode, p.district, p.state
FROM ({CUSTOMER_DIMENSION_SQL}) c LEFT JOIN ({PINCODE_LOAD_SQL}) p ON p.pincode = {_strip('c.pincode')}
WHERE c.pincode IS NOT NULL
"""

UNPARSED_LINES_SQL = f"""
WITH {_CURRENT}, i AS (
  SELECT voucher_key, CAST(generate_subscripts(coalesce(inventory_entries, []), 1) - 1 AS INTEGER) AS position,
    unnest(coalesce(inventory_entries, [])) AS x
  FROM current
)
SELECT voucher_key, position, x.billed_qty AS raw_qty, x.rate AS raw_rate FROM i
WHERE {_blank_null('x.stock_item')} IS NOT NULL
  AND (TRY_CAST({_qty('x.billed_qty', 1)} AS DECIMAL(17,4)) IS NULL
       OR ({_rate('x.rate')} IS NULL AND coalesce({_strip('x.rate')}, '') <> ''))
"""

INVOICES_WITHOUT_LINES_SQL = f"""
WITH {_LINES}, {_FACTS}
SELECT voucher_key, date, party, total FROM facts
WHERE voucher_type IN ('Sales', 'Invoice') AND NOT is_cancelled
  AND date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
  AND voucher_key NOT IN (SELECT invoice_id FROM lines)
"""

ORPHAN_LINES_SQL = f"""
WITH landed AS ({LANDED_VOUCHERS_SQL}), {_FACTS}, l AS (
  SELECT voucher_key, CAST(generate_subscripts(coalesce(inventory_entries, []), 1) - 1 AS INTEGER) AS position,
    {_strip('unnest(coalesce(inventory_entries, [])).stock_item')} AS stock_item
  FROM landed
)
SELECT voucher_key, position, min(stock_item) AS stock_item FROM l
WHERE stock_item <> '' AND voucher_key NOT IN (SELECT voucher_key FROM facts WHERE date IS NOT NULL)
GROUP BY voucher_key, position
"""

DAYS_SALES_OUTSTANDING_SQL = f"""
WITH t AS ({RECEIVABLES_TREND_SQL}), {_FACTS}, s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(total) AS sales FROM facts
  WHERE voucher_type IN ('Sales', 'Invoice') AND NOT is_cancelled AND date IS NOT NULL GROUP BY 1
), b AS (
  SELECT t.month, coalesce(lag(t.balance, 1) OVER (ORDER BY t.month), 0) + t.balance AS both_months,
    CAST(coalesce(s.sales, 0) AS DECIMAL(17,2)) AS sales
  FROM t LEFT JOIN s USING (month)
)
SELECT month, {_rha(_cents('both_months'), '2')} AS avg_receivables, sales,
  CASE WHEN sales <> 0 THEN CAST({_rha(f"3000 * {_cents('both_months')}", f"2 * {_cents('sales')}")} AS DECIMAL(10,2))
  END AS dso
FROM b
"""

def _amt_unreadable(x: str) -> str:
    t = f"regexp_replace({x}, '[\\s,₹$€£¥]', '', 'g')"
    return f"CASE WHEN {x} IS NULL OR lower(replace({t}, '|', '')) IN ('', 'null', 'none') THEN false ELSE {_amt_value(x)} IS NULL END"


CLEAN_AMOUNTS_SQL = f"""
WITH e AS (
  SELECT doc_id, position, CAST(generate_subscripts(ledger_entries, 1) - 1 AS INTEGER) AS entry,
    unnest(ledger_entries).amount AS raw
  FROM vouchers
)
SELECT DISTINCT doc_id, position, entry, raw, {_amt('raw')} AS amount, {_amt_unreadable('raw')} AS unreadable FROM e
"""


def _date5(x: str) -> str:
    s = _strip(x)
    return (
        f"CAST(coalesce(try_strptime({s}, '%Y%m%d'), try_strptime({s}, '%Y-%m-%d'), try_strptime({s}, '%d-%b-%Y'), "
        f"try_strptime({s}, '%d/%m/%Y'), try_strptime({s}, '%d-%m-%Y')) AS DATE)"
    )


CLEAN_DATES_SQL = f"""
SELECT DISTINCT doc_id, position, vch_date AS raw, {_date5('vch_date')} AS date,
  make_date(year({_date5('vch_date')} - INTERVAL 3 MONTH), 4, 1) AS fiscal_year_start,
  {_date5('vch_date')} IS NULL AS unreadable
FROM vouchers
"""

GROUP_PATHS_SQL = f"""
WITH RECURSIVE g AS (
  SELECT {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent FROM ledger_groups
), p(name, depth, path) AS (
  SELECT name, 0, name FROM g WHERE parent IS NULL
  UNION ALL
  SELECT n.name, p.depth + 1, p.path || ' > ' || n.name FROM p JOIN g n ON n.parent = p.name WHERE p.depth < 10
)
SELECT name, CAST(depth AS INTEGER) AS depth, path, repeat('  ', depth) || name AS label FROM p
"""

INFER_LEDGER_GROUPS_SQL = f"""
WITH {_LEDGERS}, parents AS (
  SELECT DISTINCT parent AS name FROM cur_ledgers WHERE parent IS NOT NULL
), same_name AS (
  SELECT name, parent FROM cur_ledgers QUALIFY row_number() OVER (PARTITION BY name ORDER BY guid) = 1
)
SELECT p.name, s.parent FROM parents p LEFT JOIN same_name s USING (name)
"""

OVERDUE_CONCENTRATION_SQL = f"""
WITH a AS ({AGE_BILLS_SQL}), b AS (
  SELECT bucket, sum(pending_amount) AS amount FROM a GROUP BY bucket
), o AS (
  SELECT ledger, sum(pending_amount) AS amount FROM a
  WHERE bucket IN ('0-30 Days', '31-60 Days', '61-90 Days', '90+ Days') GROUP BY ledger
), top AS (
  SELECT * FROM o ORDER BY amount DESC, ledger ASC LIMIT 10
)
SELECT 'bucket' AS kind, bucket AS name, CAST(amount AS DECIMAL(17,2)) AS amount,
  {_pct('amount', '(SELECT sum(amount) FROM b)')} AS share
FROM b
UNION ALL
SELECT 'ledger', ledger, CAST(amount AS DECIMAL(17,2)), {_pct('amount', '(SELECT sum(amount) FROM o)')} FROM top
"""

SALES_LINE_DETAIL_SQL = f"""
WITH {_LINES}, {_FACTS}, c AS ({CUSTOMER_DIMENSION_SQL})
SELECT l.invoice_id AS voucher_key, f.date, c.name AS customer, l.position, l.sku_name, l.qty, l.rate, l.line_total
FROM lines l JOIN facts f ON f.voucher_key = l.invoice_id LEFT JOIN c ON c.customer_id = f.party
WHERE f.date IS NOT NULL
"""

GROUP_CUSTOMER_SALES_SQL = f"""
WITH {_FACTS}, g AS ({ASSIGN_CUSTOMER_GROUPS_SQL}), c AS ({CUSTOMER_DIMENSION_SQL}), s AS (
  SELECT party AS customer_id, count(DISTINCT voucher_key) AS invoices, CAST(sum(total) AS DECIMAL(17,2)) AS sales
  FROM facts
  WHERE NOT is_cancelled AND voucher_type IN ('Sales', 'Credit Note', 'Sales Return') AND date >= DATE '2021-04-01'
  GROUP BY party
)
SELECT g.customer_id, c.gstin, c.city, s.invoices, s.sales
FROM g JOIN s USING (customer_id) LEFT JOIN c USING (customer_id)
WHERE g.ledger_group_name = 'Debtors - Punjab'
"""

FILTER_BY_BRANDS_SQL = f"""
WITH r AS ({GROUP_ROOTS_SQL}), {_ITEMS}, kept AS (
  SELECT name, root FROM r WHERE lower({_strip('root')}) IN ('aravel brand', 'bhoomi tools')
)
SELECT 'group' AS kind, name, root FROM kept
UNION ALL
SELECT 'item', i.name, k.root FROM items i JOIN kept k ON k.name = i.parent
"""

DELETE_BRAND_SUBTREES_SQL = f"""
WITH r AS ({GROUP_ROOTS_SQL}), b AS ({ITEM_BRANDS_SQL}), {_STOCK_GROUPS}, removed AS (
  SELECT name FROM r WHERE root IN (SELECT name FROM sg WHERE parent IS NULL AND name IN ('Aravel Brand'))
)
SELECT 'group' AS kind, name FROM sg WHERE name NOT IN (SELECT name FROM removed)
UNION ALL
SELECT 'item', name FROM b
WHERE (group_name IS NULL OR group_name NOT IN (SELECT name FROM removed))
  AND (brand IS NULL OR brand NOT IN ('Aravel Brand'))
"""

UPSERT_ITEMS_KEEP_KNOWN_SQL = f"""
WITH v AS (
  SELECT guid, name, parent, NULLIF({_strip('base_units')}, '') AS uom, NULLIF({_strip('hsn_code')}, '') AS hsn,
    (coalesce(TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT), -9223372036854775807), fetched_at) AS o
  FROM stock_items
), last AS (
  SELECT guid, {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent FROM v
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY o DESC) = 1
), known AS (
  SELECT guid, arg_max(uom, o) FILTER (WHERE uom IS NOT NULL) AS base_units,
    arg_max(hsn, o) FILTER (WHERE hsn IS NOT NULL) AS hsn_code
  FROM v GROUP BY guid
)
SELECT guid, name, parent, base_units, hsn_code FROM last JOIN known USING (guid)
"""

CLOSING_STOCK_SNAPSHOT_SQL = f"""
WITH t AS (
  SELECT {_date('as_of')} AS as_of, {_blank_null('stock_item')} AS stock_item, closing_balance, closing_value,
    closing_rate, coalesce(batches, []) AS batches
  FROM (SELECT DISTINCT * FROM closing_stock) c
), plain AS (
  SELECT as_of, stock_item, CAST(NULL AS VARCHAR) AS godown,
    TRY_CAST({_qty('closing_balance', 1)} AS DECIMAL(17,4)) AS qty, {_amt('closing_value')} AS value,
    {_rate('closing_rate')} AS rate
  FROM t WHERE len(batches) = 0
), batched AS (
  SELECT as_of, stock_item, {_blank_null('b.godown')} AS godown,
    TRY_CAST({_qty('b.billed_qty', 1)} AS DECIMAL(17,4)) AS qty, {_amt('b.value')} AS value,
    CAST(NULL AS DECIMAL(17,4)) AS rate
  FROM (SELECT as_of, stock_item, unnest(batches) AS b FROM t WHERE len(batches) > 0) x
)
SELECT as_of, stock_item, godown, CAST(sum(qty) AS DECIMAL(17,4)) AS closing_qty,
  CAST(sum(value) AS DECIMAL(17,2)) AS closing_value, CAST(max(rate) AS DECIMAL(17,4)) AS closing_rate
FROM (SELECT * FROM plain UNION ALL SELECT * FROM batched) u
GROUP BY as_of, stock_item, godown
"""

LEDGER_MASTER_LOAD_SQL = f"""
WITH {_LEDGERS}, cust AS (SELECT customer_id FROM ({CUSTOMER_DIMENSION_SQL}) c), exact AS (
  SELECT name, parent FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY rev DESC NULLS LAST, guid ASC) = 1
), loose AS (
  SELECT lower(name) AS lname, parent FROM cur_ledgers
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY rev DESC NULLS LAST, guid ASC) = 1
)
SELECT customer_id, coalesce(e.parent, l.parent) AS ledger_group_name
FROM cust LEFT JOIN exact e ON e.name = cust.customer_id LEFT JOIN loose l ON l.lname = lower(cust.customer_id)
"""

STOCK_MASTER_LOAD_SQL = f"""
WITH b AS ({ITEM_BRANDS_SQL}), v AS (
  SELECT guid, name, parent, NULLIF({_strip('base_units')}, '') AS uom,
    coalesce(
      NULLIF({_strip("list_filter(coalesce(hsn_details, []), lambda x: coalesce(" + _strip('x') + ", '') <> '')[1]")}, ''),
      NULLIF({_strip('hsn_code')}, '')) AS hsn,
    (coalesce(TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT), -9223372036854775807), fetched_at) AS o
  FROM stock_items
), last AS (
  SELECT guid, {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent FROM v
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY o DESC) = 1
), known AS (
  SELECT guid, arg_max(uom, o) FILTER (WHERE uom IS NOT NULL) AS uom,
    arg_max(hsn, o) FILTER (WHERE hsn IS NOT NULL) AS hsn
  FROM v GROUP BY guid
)
SELECT last.guid AS item_id, last.name, last.parent AS parent_name, b.brand, known.uom, known.hsn
FROM last JOIN known USING (guid) LEFT JOIN b ON b.item_id = last.guid
"""

ITEM_CATALOG_EXPORT_SQL = f"""
SELECT brand, name, item_id AS sku, uom, hsn, parent_name AS parent_group
FROM ({STOCK_MASTER_LOAD_SQL}) m WHERE parent_name IS NOT NULL
"""

_CUTOFF = "TIMESTAMPTZ '2023-04-01 00:00:00+00'"

UPSERT_VOUCHERS_SQL = f"""
WITH l AS ({LANDED_VOUCHERS_SQL}), t AS (
  SELECT voucher_key, rev, total, cancelled, fetched_at FROM l WHERE fetched_at < {_CUTOFF}
  QUALIFY row_number() OVER (
    PARTITION BY voucher_key ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) = 1
), b AS (
  SELECT voucher_key, rev, total, cancelled, fetched_at FROM l WHERE fetched_at >= {_CUTOFF}
  QUALIFY row_number() OVER (PARTITION BY voucher_key ORDER BY fetched_at DESC, doc_id DESC, position DESC) = 1
), first_landing AS (
  SELECT voucher_key, min(fetched_at) FILTER (WHERE fetched_at < {_CUTOFF}) AS early,
    min(fetched_at) FILTER (WHERE fetched_at >= {_CUTOFF}) AS late
  FROM l GROUP BY voucher_key
)
SELECT voucher_key,
  CASE WHEN b.voucher_key IS NOT NULL THEN b.rev ELSE t.rev END AS revision,
  CASE WHEN b.voucher_key IS NOT NULL THEN b.total ELSE t.total END AS total,
  CASE WHEN b.voucher_key IS NOT NULL THEN b.cancelled ELSE t.cancelled END AS is_cancelled,
  coalesce(f.early, f.late) AS created_at,
  CASE WHEN b.voucher_key IS NOT NULL THEN b.fetched_at ELSE t.fetched_at END AS updated_at
FROM t FULL JOIN b USING (voucher_key) JOIN first_landing f USING (voucher_key)
"""

MERGE_COUNTS_SQL = f"""
WITH l AS ({LANDED_VOUCHERS_SQL}), target AS (
  SELECT DISTINCT voucher_key FROM l WHERE fetched_at < {_CUTOFF}
), batch AS (
  SELECT DISTINCT voucher_key FROM l WHERE fetched_at >= {_CUTOFF}
)
SELECT 'vouchers' AS merge, count(*) FILTER (WHERE voucher_key NOT IN (SELECT voucher_key FROM target)) AS inserted,
  count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM target)) AS updated
FROM batch
UNION ALL
SELECT 'postal_codes', count(DISTINCT pincode), 0 FROM ({PINCODE_LOAD_SQL}) p
"""

def _facts_of(rows: str) -> str:
    """The voucher-facts SQL over ``rows`` (a query with the voucher table's columns) instead of the whole table."""
    return VOUCHER_FACTS_SQL.replace("  FROM vouchers\n", f"  FROM ({rows}) vouchers\n", 1)


_EARLY_ROWS = f"SELECT * FROM vouchers WHERE fetched_at < {_CUTOFF}"

EXPORT_STREAM_INGEST_SQL = _facts_of(
    "SELECT * FROM vouchers WHERE doc_id IN (SELECT doc_id FROM fetch_log WHERE feed = 'vouchers' AND status = 'ok')"
)

MONTHLY_RECONCILIATION_SQL = f"""
WITH loaded AS ({_facts_of(_EARLY_ROWS)}), source AS ({VOUCHER_FACTS_SQL}), a AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, voucher_type, count(*) AS n, sum(total) AS t
  FROM loaded WHERE date IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, voucher_type, count(*) AS n, sum(total) AS t
  FROM source WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT month, voucher_type, coalesce(a.n, 0) AS loaded_count, coalesce(b.n, 0) AS source_count,
  CAST(coalesce(a.t, 0) AS DECIMAL(17,2)) AS loaded_total, CAST(coalesce(b.t, 0) AS DECIMAL(17,2)) AS source_total,
  CAST(coalesce(b.t, 0) - coalesce(a.t, 0) AS DECIMAL(17,2)) AS diff
FROM a FULL JOIN b USING (month, voucher_type)
"""

COMPARE_EXTRACTS_SQL = f"""
WITH l AS ({_facts_of(_EARLY_ROWS)}), r AS ({VOUCHER_FACTS_SQL}), j AS (
  SELECT voucher_key, l.voucher_key IS NOT NULL AS in_l, r.voucher_key IS NOT NULL AS in_r,
    concat_ws(',',
      CASE WHEN l.revision IS DISTINCT FROM r.revision THEN 'revision' END,
      CASE WHEN l.total IS DISTINCT FROM r.total THEN 'total' END,
      CASE WHEN l.party IS DISTINCT FROM r.party THEN 'party' END,
      CASE WHEN l.date IS DISTINCT FROM r.date THEN 'date' END,
      CASE WHEN l.is_cancelled IS DISTINCT FROM r.is_cancelled THEN 'is_cancelled' END) AS changed
  FROM l FULL JOIN r USING (voucher_key)
)
SELECT voucher_key,
  CASE WHEN NOT in_r THEN 'left_only' WHEN NOT in_l THEN 'right_only' ELSE 'changed' END AS status,
  CASE WHEN in_l AND in_r THEN changed END AS changed
FROM j WHERE NOT in_l OR NOT in_r OR changed <> ''
"""

REPLACE_CHILDREN_SQL = f"""
WITH target AS ({BILL_ALLOCATIONS_SQL.replace("FROM vouchers", f"FROM ({_EARLY_ROWS}) vouchers", 1)}),
batch AS ({BILL_ALLOCATIONS_SQL}),
reloaded AS (SELECT DISTINCT voucher_key FROM ({LANDED_VOUCHERS_SQL}) l WHERE fetched_at >= {_CUTOFF})
SELECT voucher_key, position, ledger, name, bill_type, amount FROM target
WHERE voucher_key NOT IN (SELECT voucher_key FROM reloaded)
UNION ALL
SELECT voucher_key, position, ledger, name, bill_type, amount FROM batch
WHERE voucher_key IN (SELECT voucher_key FROM reloaded)
"""

DELETE_DATE_RANGE_SQL = f"""
WITH {_FACTS}, removed AS (SELECT voucher_key FROM facts), counts AS (
  SELECT 'voucher_facts' AS table_name, count(*) AS rows_before,
    count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed)) AS rows_removed FROM facts
  UNION ALL
  SELECT 'accounting_entries', count(*), count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed))
  FROM ({ACCOUNTING_ENTRIES_SQL}) x
  UNION ALL
  SELECT 'inventory_entries', count(*), count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed))
  FROM ({INVENTORY_ENTRIES_SQL}) x
  UNION ALL
  SELECT 'bill_allocations', count(*), count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed))
  FROM ({BILL_ALLOCATIONS_SQL}) x
  UNION ALL
  SELECT 'cost_centre_allocations', count(*), count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed))
  FROM ({COST_CENTRE_ALLOCATIONS_SQL}) x
  UNION ALL
  SELECT 'batch_allocations', count(*), count(*) FILTER (WHERE voucher_key IN (SELECT voucher_key FROM removed))
  FROM ({BATCH_ALLOCATIONS_SQL}) x
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM counts
"""

COST_CATEGORY_ALLOCATIONS_SQL = f"""
WITH {_CURRENT}, e AS (
  SELECT voucher_key, cancelled, unnest(le) AS x FROM current
), c AS (
  SELECT cancelled, {_blank_null('x.ledger_name')} AS ledger, unnest(coalesce(x.cost_centre_allocations, [])) AS a FROM e
)
SELECT ledger, CAST(NULL AS VARCHAR) AS stock_item, {_blank_null('a.category')} AS category,
  {_blank_null('a.cost_centre')} AS cost_centre, CAST(sum({_amt('a.amount')}) AS DECIMAL(17,2)) AS amount,
  count(*) AS entries
FROM c WHERE NOT cancelled AND {_blank_null('a.cost_centre')} IS NOT NULL
GROUP BY 1, 3, 4
"""

SALES_INGEST_JOB_SQL = f"""
WITH {_FACTS}
SELECT voucher_key AS invoice_id, voucher_type AS vchtype, date, coalesce(party, 'UNKNOWN') AS customer_id,
  CAST(NULL AS VARCHAR) AS sp_id, subtotal, tax, total, CAST(0 AS DECIMAL(17,2)) AS roundoff
FROM facts WHERE date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31'
"""

SALES_BACKFILL_JOB_SQL = f"""
WITH {_FACTS}, inv AS (
  SELECT voucher_key AS invoice_id, voucher_type AS vchtype, date, coalesce(party, 'UNKNOWN') AS customer_id,
    subtotal, tax, total
  FROM facts
), earlier AS (
  SELECT * FROM inv WHERE date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31'
), batch AS (
  SELECT * FROM inv WHERE date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31'
)
SELECT * FROM earlier
WHERE NOT (date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31') AND invoice_id NOT IN (SELECT invoice_id FROM batch)
UNION ALL
SELECT * FROM batch
"""


def _mirror_headers(rows: str) -> str:
    """DuckDB: the mirror's header table (current versions with the mirror amount) over ``rows``."""
    return f"""
SELECT voucher_key AS guid, rev AS alter_id, voucher_type, voucher_number, d AS date, party AS party_name,
  CAST(coalesce(NULLIF(header, 0),
           list_filter(list_transform(bills, lambda b: {_amt('b.amount')}), lambda x: x <> 0)[1],
           list_sum(list_transform(cands, lambda c: c.amt)), 0) AS DECIMAL(17,2)) AS amount,
  cancelled AS is_cancelled
FROM ({LANDED_VOUCHERS_SQL.replace("  FROM vouchers", f"  FROM ({rows}) vouchers", 1)}) q
QUALIFY row_number() OVER (
  PARTITION BY voucher_key ORDER BY rev DESC NULLS LAST, fetched_at DESC, doc_id DESC, position ASC) = 1
"""


MIRROR_TRANSACTION_SYNC_SQL = f"""
WITH earlier AS ({_mirror_headers(_EARLY_ROWS)}), cur AS ({_mirror_headers("SELECT * FROM vouchers")}), failed AS (
  SELECT DISTINCT CAST(unnest(generate_series(window_from::TIMESTAMP, window_to::TIMESTAMP, INTERVAL 1 DAY)) AS DATE)
    AS date
  FROM (SELECT window_from, window_to FROM fetch_log WHERE feed = 'vouchers' GROUP BY ALL
        HAVING NOT bool_or(coalesce(status, '') = 'ok'))
), fresh AS (
  SELECT * FROM cur WHERE date BETWEEN DATE '2021-04-01' AND DATE '2024-03-31' AND date NOT IN (SELECT date FROM failed)
), kept AS (
  SELECT * FROM earlier
  WHERE NOT (date IS NOT NULL AND date BETWEEN DATE '2021-04-01' AND DATE '2024-03-31'
             AND date NOT IN (SELECT date FROM failed))
)
SELECT * FROM kept WHERE guid NOT IN (SELECT guid FROM fresh)
UNION ALL
SELECT * FROM fresh
"""

RECONCILE_LOAD_SQL = f"""
WITH counts AS (
  SELECT
    (SELECT count(DISTINCT voucher_key) FROM ({LANDED_VOUCHERS_SQL}) l WHERE d IS NOT NULL) AS processed_headers,
    (SELECT count(*) FROM ({VOUCHER_FACTS_SQL}) f WHERE date IS NOT NULL) AS stored_headers,
    (SELECT count(*) FROM ({INVENTORY_ENTRIES_SQL}) i
     WHERE voucher_key IN (SELECT voucher_key FROM ({VOUCHER_FACTS_SQL}) f WHERE date IS NOT NULL)) AS processed_lines,
    (SELECT count(*) FROM ({INVOICE_LINE_LOAD_SQL}) x
     WHERE invoice_id IN (SELECT voucher_key FROM ({VOUCHER_FACTS_SQL}) f WHERE date IS NOT NULL)) AS stored_lines
)
SELECT *, processed_headers = stored_headers AND processed_lines = stored_lines AS matches FROM counts
"""

UPSERT_GROUPS_BY_GUID_OR_NAME_SQL = f"""
WITH src AS (
  SELECT NULLIF({_strip('guid')}, '') AS guid, {_strip('name')} AS name, NULLIF({_strip('parent')}, '') AS parent,
    TRY_CAST(regexp_replace(alter_id, '[\\s,]', '', 'g') AS BIGINT) AS alter_id, row_number() OVER () AS o
  FROM stock_groups
), last_g AS (
  SELECT guid, name, parent, alter_id, o FROM src WHERE guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY o DESC) = 1
), gr AS (
  SELECT l.*, f.first_o FROM last_g l
  JOIN (SELECT guid, min(o) AS first_o FROM src WHERE guid IS NOT NULL GROUP BY guid) f USING (guid)
), kept AS (
  SELECT * FROM gr QUALIFY row_number() OVER (PARTITION BY name ORDER BY first_o) = 1
), n AS (
  SELECT name, parent AS n_parent, alter_id AS n_alter, o AS n_o FROM src WHERE guid IS NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY o DESC) = 1
)
SELECT kept.guid, name,
  CASE WHEN n.n_o IS NOT NULL AND (kept.o IS NULL OR n.n_o > kept.o) THEN n.n_parent ELSE kept.parent END AS parent,
  CASE WHEN n.n_o IS NOT NULL AND (kept.o IS NULL OR n.n_o > kept.o) THEN n.n_alter ELSE kept.alter_id END AS alter_id
FROM kept FULL JOIN n USING (name)
"""

INVENTORY_ACCOUNTING_ENTRIES_SQL = f"""
WITH {_CURRENT}
SELECT DISTINCT v.voucher_key, c.entry, {_blank_null('c.ledger_name')} AS ledger, {_amt('c.amount')} AS amount,
  {_blank_null('c.additional_allocation_type')} AS allocation_type
FROM purchase_costs c JOIN current v USING (doc_id, position) WHERE NOT v.cancelled AND NOT v.optional
"""

REFERENCE_SQL = {
    "voucher_facts": VOUCHER_FACTS_SQL,
    "voucher_type_totals": VOUCHER_TYPE_TOTALS_SQL,
    "zero_amount_audit": ZERO_AMOUNT_AUDIT_SQL,
    "net_sales": NET_SALES_SQL,
    "sales_by_customer": SALES_BY_CUSTOMER_SQL,
    "customer_tax_summary": CUSTOMER_TAX_SUMMARY_SQL,
    "daily_tax_report": DAILY_TAX_REPORT_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "tax_identity_check": TAX_IDENTITY_CHECK_SQL,
    "opening_bill_load": OPENING_BILL_LOAD_SQL,
    "load_status": LOAD_STATUS_SQL,
    "effective_tax_rate": EFFECTIVE_TAX_RATE_SQL,
    "largest_invoices": LARGEST_INVOICES_SQL,
    "daily_voucher_summary": DAILY_VOUCHER_SUMMARY_SQL,
    "ledger_opening_balances": LEDGER_OPENING_BALANCES_SQL,
    "rebase_opening_balances": REBASE_OPENING_BALANCES_SQL,
    "pincode_load": PINCODE_LOAD_SQL,
    "pincode_completeness": PINCODE_COMPLETENESS_SQL,
    "nearest_pincodes": NEAREST_PINCODES_SQL,
    "accounting_entries": ACCOUNTING_ENTRIES_SQL,
    "item_brands": ITEM_BRANDS_SQL,
    "items_per_brand": ITEMS_PER_BRAND_SQL,
    "group_roots": GROUP_ROOTS_SQL,
    "flag_brands": FLAG_BRANDS_SQL,
    "orphan_items": ORPHAN_ITEMS_SQL,
    "root_children": ROOT_CHILDREN_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "daily_load_volume": DAILY_LOAD_VOLUME_SQL,
    "gst_output_summary": GST_OUTPUT_SUMMARY_SQL,
    "cash_flow_by_month": CASH_FLOW_BY_MONTH_SQL,
    "party_details": PARTY_DETAILS_SQL,
    "voucher_keys": VOUCHER_KEYS_SQL,
    "dedup_vouchers": DEDUP_VOUCHERS_SQL,
    "dedup_entries": DEDUP_ENTRIES_SQL,
    "bill_allocations": BILL_ALLOCATIONS_SQL,
    "cost_centre_allocations": COST_CENTRE_ALLOCATIONS_SQL,
    "inventory_entries": INVENTORY_ENTRIES_SQL,
    "batch_allocations": BATCH_ALLOCATIONS_SQL,
    "ledger_balances": LEDGER_BALANCES_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "invoice_line_load": INVOICE_LINE_LOAD_SQL,
    "top_selling_items": TOP_SELLING_ITEMS_SQL,
    "customer_line_summary": CUSTOMER_LINE_SUMMARY_SQL,
    "sales_amounts": SALES_AMOUNTS_SQL,
    "assign_customer_groups": ASSIGN_CUSTOMER_GROUPS_SQL,
    "sales_by_ledger_group": SALES_BY_LEDGER_GROUP_SQL,
    "customer_geography": CUSTOMER_GEOGRAPHY_SQL,
    "unparsed_lines": UNPARSED_LINES_SQL,
    "invoices_without_lines": INVOICES_WITHOUT_LINES_SQL,
    "orphan_lines": ORPHAN_LINES_SQL,
    "clean_amounts": CLEAN_AMOUNTS_SQL,
    "clean_dates": CLEAN_DATES_SQL,
    "group_paths": GROUP_PATHS_SQL,
    "infer_ledger_groups": INFER_LEDGER_GROUPS_SQL,
    "sales_line_detail": SALES_LINE_DETAIL_SQL,
    "group_customer_sales": GROUP_CUSTOMER_SALES_SQL,
    "filter_by_brands": FILTER_BY_BRANDS_SQL,
    "delete_brand_subtrees": DELETE_BRAND_SUBTREES_SQL,
    "upsert_items_keep_known": UPSERT_ITEMS_KEEP_KNOWN_SQL,
    "closing_stock_snapshot": CLOSING_STOCK_SNAPSHOT_SQL,
    "ledger_master_load": LEDGER_MASTER_LOAD_SQL,
    "stock_master_load": STOCK_MASTER_LOAD_SQL,
    "item_catalog_export": ITEM_CATALOG_EXPORT_SQL,
    "monthly_reconciliation": MONTHLY_RECONCILIATION_SQL,
    "compare_extracts": COMPARE_EXTRACTS_SQL,
    "cost_category_allocations": COST_CATEGORY_ALLOCATIONS_SQL,
    "reconcile_load": RECONCILE_LOAD_SQL,
    "upsert_groups_by_guid_or_name": UPSERT_GROUPS_BY_GUID_OR_NAME_SQL,
    "inventory_accounting_entries": INVENTORY_ACCOUNTING_ENTRIES_SQL,
}
