"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a complete query over views named like the feed tables
(``inbox_files``, ``txn_lines``, ``terminal_rows``, ``blacklist_rows``,
``bank_clients``, ``bank_accounts``, ``bank_cards``).  They are written for
clarity on a single machine, with one plain window per card, and serve as an
independent statement of the results the Spark jobs must produce.

The acceptance fixpoint of transaction files with repeated ids is unrolled into
three rounds, which is exact while no chain of such files depending on each
other is longer than three.
"""

from __future__ import annotations

# Shared CTE chain: manifest, checked lines, verdicts, fact, dimension, blacklist,
# owners and per-card context.
WAREHOUSE_CTES = r"""
WITH
m0 AS (
  SELECT *, CASE
      WHEN regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx') THEN 'passport_blacklist'
      WHEN regexp_full_match(file_name, 'terminals_[0-9]{8}\.xlsx') THEN 'terminals'
      WHEN regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt') THEN 'transactions' END AS kind
  FROM inbox_files
),
m AS (
  SELECT file_id, inbox, file_name, delivered_at, kind,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.(txt|xlsx)$', 1), '%d%m%Y') AS DATE) AS file_date,
         CASE kind WHEN 'passport_blacklist' THEN 0 WHEN 'terminals' THEN 1 ELSE 2 END AS kind_rank
  FROM m0 WHERE kind IS NOT NULL
),
mo AS (
  SELECT *, coalesce(strftime(file_date, '%Y-%m-%d'), '9999-12-31') || '|' || kind_rank || '|'
            || strftime(delivered_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || file_id AS okey
  FROM m
),
tl0 AS (
  SELECT l.file_id, mo.file_date, mo.delivered_at, mo.okey,
         l.transaction_id AS raw_transaction_id, l.transaction_date AS raw_transaction_date,
         l.amount AS raw_amount, l.card_num AS raw_card_num, l.oper_type AS raw_oper_type,
         l.oper_result AS raw_oper_result, l.terminal AS raw_terminal,
         CASE WHEN NOT regexp_full_match(coalesce(l.transaction_id, ''), '\s*') THEN l.transaction_id END AS transaction_id,
         CASE WHEN regexp_full_match(coalesce(l.transaction_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(l.transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS transaction_date,
         replace(replace(l.amount, ' ', ''), ',', '.') AS amount_text,
         regexp_full_match(coalesce(l.amount, ''), '\s*') AS amount_blank,
         CASE WHEN NOT regexp_full_match(coalesce(l.card_num, ''), '\s*') THEN l.card_num END AS card_num,
         CASE WHEN NOT regexp_full_match(coalesce(l.oper_type, ''), '\s*') THEN l.oper_type END AS oper_type,
         CASE WHEN NOT regexp_full_match(coalesce(l.oper_result, ''), '\s*') THEN l.oper_result END AS oper_result,
         CASE WHEN NOT regexp_full_match(coalesce(l.terminal, ''), '\s*') THEN l.terminal END AS terminal
  FROM txn_lines l JOIN mo ON l.file_id = mo.file_id AND mo.kind = 'transactions'
),
tl1 AS (
  SELECT *,
    CASE WHEN NOT amount_blank AND regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(round(try_cast(amount_text AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount
  FROM tl0
),
tl AS (
  SELECT *, (amount_blank OR amount IS NOT NULL) AS amount_ok,
    CASE WHEN transaction_id IS NULL THEN 0
         WHEN transaction_date IS NULL THEN 1
         WHEN NOT (amount_blank OR amount IS NOT NULL) THEN 2
         WHEN length(transaction_id) > 20 OR coalesce(length(card_num) > 30, false)
              OR coalesce(length(oper_type) > 20, false) OR coalesce(length(oper_result) > 20, false)
              OR coalesce(length(terminal) > 10, false) THEN 3 END AS line_rank
  FROM tl1
),
tf AS (
  SELECT mo.file_id, mo.file_name, mo.file_date, mo.okey, min(tl.line_rank) AS local_rank
  FROM mo LEFT JOIN tl ON tl.file_id = mo.file_id
  WHERE mo.kind = 'transactions'
  GROUP BY mo.file_id, mo.file_name, mo.file_date, mo.okey
),
dup AS (
  SELECT tl.file_id, tl.transaction_id, tf.okey
  FROM tl JOIN tf USING (file_id)
  WHERE tl.transaction_id IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2
),
holders AS (
  SELECT DISTINCT tl.file_id, tl.transaction_id, tl.okey
  FROM tl WHERE tl.transaction_id IN (SELECT transaction_id FROM dup)
),
cand AS (
  SELECT file_id, okey FROM tf
  WHERE local_rank IS NULL AND file_date IS NOT NULL AND file_id IN (SELECT file_id FROM dup)
),
a0 AS (
  SELECT file_id FROM tf
  WHERE local_rank IS NULL AND file_date IS NOT NULL AND file_id NOT IN (SELECT file_id FROM dup)
),
a1 AS (
  SELECT file_id FROM a0 UNION
  SELECT c.file_id FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM dup d WHERE d.file_id = c.file_id AND NOT EXISTS (
      SELECT 1 FROM holders h JOIN a0 x ON h.file_id = x.file_id
      WHERE h.transaction_id = d.transaction_id AND h.okey < d.okey))
),
a2 AS (
  SELECT file_id FROM a0 UNION
  SELECT c.file_id FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM dup d WHERE d.file_id = c.file_id AND NOT EXISTS (
      SELECT 1 FROM holders h JOIN a1 x ON h.file_id = x.file_id
      WHERE h.transaction_id = d.transaction_id AND h.okey < d.okey))
),
a3 AS (
  SELECT file_id FROM a0 UNION
  SELECT c.file_id FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM dup d WHERE d.file_id = c.file_id AND NOT EXISTS (
      SELECT 1 FROM holders h JOIN a2 x ON h.file_id = x.file_id
      WHERE h.transaction_id = d.transaction_id AND h.okey < d.okey))
),
unresolved AS (
  SELECT d.file_id, d.transaction_id FROM dup d WHERE NOT EXISTS (
    SELECT 1 FROM holders h JOIN a3 x ON h.file_id = x.file_id
    WHERE h.transaction_id = d.transaction_id AND h.okey < d.okey)
),
tlr AS (
  SELECT tl.*, coalesce(tl.line_rank, CASE WHEN u.file_id IS NOT NULL THEN 4 END) AS reason_rank
  FROM tl LEFT JOIN unresolved u ON u.file_id = tl.file_id AND u.transaction_id = tl.transaction_id
),
tverdict AS (
  SELECT tf.file_id, tf.file_name, tf.okey, tf.file_date,
         coalesce(min(tlr.reason_rank), CASE WHEN tf.file_date IS NULL THEN 5 END) AS rank,
         count(tlr.reason_rank) AS bad_lines
  FROM tf LEFT JOIN tlr ON tlr.file_id = tf.file_id
  GROUP BY tf.file_id, tf.file_name, tf.okey, tf.file_date
),
tv AS (
  SELECT file_id, 'transactions' AS kind, file_name, file_date, okey, rank IS NULL AS accepted,
         ['bad_id', 'bad_time', 'bad_amount', 'too_long', 'repeated_new_id', 'bad_date'][rank + 1] AS reason,
         bad_lines
  FROM tverdict
),
fact AS (
  SELECT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type,
         amount AS amt, oper_result, terminal, delivered_at AS load_dt, file_id, file_date
  FROM tlr WHERE file_id IN (SELECT file_id FROM tv WHERE accepted)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY okey) = 1
),
trow AS (
  SELECT r.file_id, mo.file_date, mo.delivered_at, mo.okey,
         CASE WHEN NOT regexp_full_match(coalesce(r.terminal_id, ''), '\s*') THEN r.terminal_id END AS terminal_id,
         CASE WHEN NOT regexp_full_match(coalesce(r.terminal_type, ''), '\s*') THEN r.terminal_type END AS terminal_type,
         CASE WHEN NOT regexp_full_match(coalesce(r.terminal_city, ''), '\s*') THEN r.terminal_city END AS terminal_city,
         CASE WHEN NOT regexp_full_match(coalesce(r.terminal_address, ''), '\s*') THEN r.terminal_address END AS terminal_address
  FROM terminal_rows r JOIN mo ON r.file_id = mo.file_id AND mo.kind = 'terminals'
),
tconf AS (
  SELECT file_id FROM trow WHERE terminal_id IS NOT NULL
  GROUP BY file_id, terminal_id
  HAVING count(DISTINCT {'t': terminal_type, 'c': terminal_city, 'a': terminal_address}) > 1
),
termv AS (
  SELECT file_id, kind, file_name, file_date, okey,
    CASE WHEN any_blank THEN 'bad_id' WHEN any_long THEN 'too_long'
         WHEN file_id IN (SELECT file_id FROM tconf) THEN 'conflict'
         WHEN file_date IS NULL THEN 'bad_date' END AS reason
  FROM (
    SELECT mo.file_id, mo.kind, mo.file_name, mo.file_date, mo.okey,
      coalesce(bool_or(r.terminal_id IS NULL AND r.file_id IS NOT NULL), false) AS any_blank,
      coalesce(bool_or(coalesce(length(r.terminal_id) > 10, false) OR coalesce(length(r.terminal_type) > 20, false)
               OR coalesce(length(r.terminal_city) > 100, false) OR coalesce(length(r.terminal_address) > 255, false)), false) AS any_long
    FROM mo LEFT JOIN trow r ON r.file_id = mo.file_id
    WHERE mo.kind = 'terminals'
    GROUP BY mo.file_id, mo.kind, mo.file_name, mo.file_date, mo.okey
  )
),
brow AS (
  SELECT b.file_id, mo.file_date, mo.delivered_at, mo.okey,
         CASE WHEN NOT regexp_full_match(coalesce(b.passport, ''), '\s*') THEN b.passport END AS passport_num,
         CAST(b.entry_date AS DATE) AS entry_dt
  FROM blacklist_rows b JOIN mo ON b.file_id = mo.file_id AND mo.kind = 'passport_blacklist'
),
blv AS (
  SELECT file_id, kind, file_name, file_date, okey,
    CASE WHEN any_blank THEN 'bad_id' WHEN any_notime THEN 'bad_time' WHEN any_long THEN 'too_long'
         WHEN file_date IS NULL THEN 'bad_date' END AS reason
  FROM (
    SELECT mo.file_id, mo.kind, mo.file_name, mo.file_date, mo.okey,
      coalesce(bool_or(r.passport_num IS NULL AND r.file_id IS NOT NULL), false) AS any_blank,
      coalesce(bool_or(r.entry_dt IS NULL AND r.file_id IS NOT NULL), false) AS any_notime,
      coalesce(bool_or(coalesce(length(r.passport_num) > 20, false)), false) AS any_long
    FROM mo LEFT JOIN brow r ON r.file_id = mo.file_id
    WHERE mo.kind = 'passport_blacklist'
    GROUP BY mo.file_id, mo.kind, mo.file_name, mo.file_date, mo.okey
  )
),
refv AS (
  SELECT file_id, kind, file_name, file_date, okey, reason IS NULL AS accepted, reason FROM termv
  UNION ALL
  SELECT file_id, kind, file_name, file_date, okey, reason IS NULL AS accepted, reason FROM blv
),
lst AS (
  SELECT DISTINCT file_id, okey, delivered_at, terminal_id, terminal_type, terminal_city, terminal_address
  FROM trow WHERE file_id IN (SELECT file_id FROM termv WHERE reason IS NULL)
),
lseq AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(terminal_type) OVER w AS p_type, lag(terminal_city) OVER w AS p_city, lag(terminal_address) OVER w AS p_address
  FROM lst WINDOW w AS (PARTITION BY terminal_id ORDER BY okey)
),
lchg AS (
  SELECT *, CASE WHEN pos = 1 THEN 'inserted'
                 WHEN terminal_type IS DISTINCT FROM p_type OR terminal_city IS DISTINCT FROM p_city
                      OR terminal_address IS DISTINCT FROM p_address THEN 'updated' END AS change
  FROM lseq
),
dim AS (
  SELECT l.terminal_id, l.terminal_type, l.terminal_city, l.terminal_address,
         (SELECT delivered_at FROM lchg f WHERE f.terminal_id = l.terminal_id AND f.pos = 1) AS create_dt,
         (SELECT arg_max(delivered_at, okey) FROM lchg c WHERE c.terminal_id = l.terminal_id AND c.change IS NOT NULL) AS update_dt
  FROM lchg l
  QUALIFY row_number() OVER (PARTITION BY l.terminal_id ORDER BY l.okey DESC) = 1
),
bl AS (
  SELECT passport_num, entry_dt, delivered_at AS load_dt
  FROM brow WHERE file_id IN (SELECT file_id FROM blv WHERE reason IS NULL)
  QUALIFY row_number() OVER (PARTITION BY passport_num, entry_dt ORDER BY okey) = 1
),
own AS (
  SELECT c.card_num, a.account_num, a.valid_to, k.client_id,
         k.last_name || ' ' || k.first_name || ' ' || k.patronymic AS fio,
         k.passport_num, k.passport_valid_to, k.phone
  FROM bank_cards c JOIN bank_accounts a ON c.account_num = a.account_num
  JOIN bank_clients k ON a.client = k.client_id
),
ctx AS (
  SELECT f.trans_id, f.trans_date, f.card_num, f.amt, f.oper_result, f.terminal, d.terminal_city,
    lag(f.trans_id) OVER w AS id1, lag(f.trans_id, 3) OVER w AS id3,
    lag(f.trans_date) OVER w AS dt1, lag(f.trans_date, 3) OVER w AS dt3,
    lag(d.terminal_city) OVER w AS city1,
    lag(f.amt) OVER w AS amt1, lag(f.amt, 2) OVER w AS amt2, lag(f.amt, 3) OVER w AS amt3,
    lag(f.oper_result) OVER w AS r1, lag(f.oper_result, 2) OVER w AS r2, lag(f.oper_result, 3) OVER w AS r3
  FROM fact f LEFT JOIN dim d ON f.terminal = d.terminal_id
  WINDOW w AS (PARTITION BY f.card_num ORDER BY f.trans_date ASC NULLS LAST, f.trans_id)
),
hops AS (
  SELECT * FROM ctx
  WHERE terminal_city IS NOT NULL AND city1 IS NOT NULL AND terminal_city <> city1
    AND trans_date - dt1 <= INTERVAL 60 MINUTE
),
bursts AS (
  SELECT * FROM ctx
  WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
    AND amt < amt1 AND amt1 < amt2 AND amt2 < amt3 AND trans_date - dt3 <= INTERVAL 20 MINUTE
),
owned AS (
  SELECT f.trans_id, f.trans_date, o.* FROM fact f JOIN own o ON f.card_num = o.card_num
),
report AS (
  SELECT o.trans_id, o.trans_date AS event_dt, o.passport_num AS passport, o.fio, o.phone, o.client_id, 'passport' AS event_type
  FROM owned o JOIN bl b ON b.passport_num = o.passport_num AND b.entry_dt <= CAST(o.trans_date AS DATE)
  UNION ALL
  SELECT o.trans_id, o.trans_date, o.passport_num, o.fio, o.phone, o.client_id, 'passport'
  FROM owned o WHERE o.passport_valid_to < CAST(o.trans_date AS DATE) AND NOT EXISTS (
    SELECT 1 FROM bl b WHERE b.passport_num = o.passport_num AND b.entry_dt <= CAST(o.trans_date AS DATE))
  UNION ALL
  SELECT o.trans_id, o.trans_date, o.passport_num, o.fio, o.phone, o.client_id, 'contract'
  FROM owned o WHERE o.valid_to < CAST(o.trans_date AS DATE)
  UNION ALL
  SELECT o.trans_id, o.trans_date, o.passport_num, o.fio, o.phone, o.client_id, 'city'
  FROM owned o WHERE o.trans_id IN (SELECT trans_id FROM hops)
  UNION ALL
  SELECT o.trans_id, o.trans_date, o.passport_num, o.fio, o.phone, o.client_id, 'amount'
  FROM owned o WHERE o.trans_id IN (SELECT trans_id FROM bursts)
)
"""

_REPORT_COLUMNS = (
    "event_dt, passport, fio, phone, event_type, TIMESTAMP '2024-06-01 00:00:00' AS report_dt"
)

FRAUD_REPORT_SQL = WAREHOUSE_CTES + f"SELECT {_REPORT_COLUMNS} FROM report"

FRAUD_REPORT_DEDUPE_SQL = WAREHOUSE_CTES + (
    f"SELECT {_REPORT_COLUMNS} FROM report "
    "QUALIFY row_number() OVER (PARTITION BY trans_id, event_type ORDER BY event_dt) = 1"
)

RULE_SQL = {
    code: WAREHOUSE_CTES + f"SELECT {_REPORT_COLUMNS} FROM report WHERE event_type = '{code}'"
    for code in ("passport", "contract", "city", "amount")
}

LOAD_TRANSACTION_FILES_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, load_dt FROM fact"
)

LOAD_TERMINAL_FILES_SQL = WAREHOUSE_CTES + (
    "SELECT terminal_id, terminal_type, terminal_city, terminal_address, create_dt, update_dt FROM dim"
)

LOAD_BLACKLIST_FILES_SQL = WAREHOUSE_CTES + "SELECT passport_num, entry_dt, load_dt FROM bl"

VALIDATE_TRANSACTION_FILES_SQL = WAREHOUSE_CTES + (
    "SELECT file_id, accepted, reason, bad_lines FROM tv"
)

VALIDATE_REFERENCE_FILES_SQL = WAREHOUSE_CTES + "SELECT file_id, kind, accepted, reason FROM refv"

FILE_MANIFEST_SQL = WAREHOUSE_CTES + (
    "SELECT file_id, inbox, file_name, kind, file_date, delivered_at, "
    "row_number() OVER (ORDER BY okey) AS seq FROM mo"
)

CARD_OWNER_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, card_num, account_num, valid_to, client_id, passport_num, "
    "passport_valid_to, fio, phone FROM owned"
)

TERMINAL_LOOKUP_SQL = WAREHOUSE_CTES + "SELECT trans_id, terminal, terminal_city FROM ctx"

PREVIOUS_TRANSACTION_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, card_num, trans_date, terminal_city, dt1 AS prev_dt, city1 AS prev_city FROM ctx"
)

TRANSACTION_SEQUENCE_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, card_num, row_number() OVER (PARTITION BY card_num "
    "ORDER BY trans_date ASC NULLS LAST, trans_id) AS rn FROM fact"
)

TRANSACTION_LOOKBACK_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, card_num, dt1 AS dt_1, amt1 AS amt_1, r1 AS result_1, "
    "lag(trans_date, 2) OVER w AS dt_2, amt2 AS amt_2, r2 AS result_2, "
    "dt3 AS dt_3, amt3 AS amt_3, r3 AS result_3 FROM ctx "
    "WINDOW w AS (PARTITION BY card_num ORDER BY trans_date ASC NULLS LAST, trans_id)"
)

BLACKLIST_MATCH_SQL = WAREHOUSE_CTES + (
    "SELECT o.trans_id, o.passport_num, b.entry_dt FROM owned o LEFT JOIN bl b "
    "ON b.passport_num = o.passport_num AND b.entry_dt <= CAST(o.trans_date AS DATE)"
)

CITY_HOP_PAIRS_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, id1 AS prev_trans_id, card_num, city1 AS prev_city, terminal_city, "
    "CAST(epoch(trans_date) - epoch(dt1) AS DOUBLE) AS gap_seconds FROM hops"
)

AMOUNT_GUESS_BURSTS_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, id3 AS first_trans_id, card_num, amt3 AS first_amt, amt AS success_amt, "
    "CAST(epoch(trans_date) - epoch(dt3) AS DOUBLE) AS span_seconds FROM bursts"
)

FRAUD_DAILY_COUNTS_SQL = WAREHOUSE_CTES + (
    "SELECT CAST(event_dt AS DATE) AS event_day, event_type, count(*) AS hits, "
    "count(DISTINCT passport) AS clients FROM report GROUP BY ALL"
)

CLIENT_FRAUD_SUMMARY_SQL = WAREHOUSE_CTES + (
    "SELECT client_id, "
    "count(DISTINCT trans_id) FILTER (WHERE event_type = 'passport') AS passport_hits, "
    "count(DISTINCT trans_id) FILTER (WHERE event_type = 'contract') AS contract_hits, "
    "count(DISTINCT trans_id) FILTER (WHERE event_type = 'city') AS city_hits, "
    "count(DISTINCT trans_id) FILTER (WHERE event_type = 'amount') AS amount_hits, "
    "count(DISTINCT trans_id) AS flagged, max(event_dt) AS last_event "
    "FROM report GROUP BY client_id"
)

ORPHAN_TRANSACTIONS_SQL = WAREHOUSE_CTES + (
    "SELECT * FROM (SELECT f.trans_id, "
    "(f.card_num IS NULL OR f.card_num NOT IN (SELECT card_num FROM bank_cards)) AS unknown_card, "
    "(f.card_num IN (SELECT card_num FROM bank_cards) AND f.trans_id NOT IN (SELECT trans_id FROM owned)) AS broken_owner, "
    "(f.terminal IS NULL OR f.terminal NOT IN (SELECT terminal_id FROM dim)) AS unknown_terminal "
    "FROM fact f) WHERE unknown_card OR broken_owner OR unknown_terminal"
)

LATE_TRANSACTIONS_SQL = WAREHOUSE_CTES + (
    "SELECT trans_id, trans_date, file_date, CAST(file_date - CAST(trans_date AS DATE) AS INTEGER) AS days_late "
    "FROM fact WHERE CAST(trans_date AS DATE) < file_date"
)

REDELIVERED_FILES_SQL = WAREHOUSE_CTES + (
    "SELECT inbox, file_name, count(*) AS deliveries, min(delivered_at) AS first_at, "
    "max(delivered_at) AS last_at FROM m GROUP BY ALL HAVING count(*) >= 2"
)

QUARANTINE_BAD_LINES_SQL = WAREHOUSE_CTES + (
    "SELECT file_id, raw_transaction_id AS transaction_id, raw_transaction_date AS transaction_date, "
    "raw_amount AS amount, raw_card_num AS card_num, raw_oper_type AS oper_type, "
    "raw_oper_result AS oper_result, raw_terminal AS terminal, "
    "['bad_id', 'bad_time', 'bad_amount', 'too_long', 'repeated_new_id'][reason_rank + 1] AS reason "
    "FROM tlr WHERE reason_rank IS NOT NULL"
)

TERMINAL_CHANGES_SQL = WAREHOUSE_CTES + (
    "SELECT file_id, terminal_id, change, "
    "CASE WHEN change = 'updated' THEN p_city END AS old_city, terminal_city AS new_city, "
    "CASE WHEN change = 'updated' THEN p_type END AS old_type, terminal_type AS new_type, "
    "CASE WHEN change = 'updated' THEN p_address END AS old_address, terminal_address AS new_address, "
    "delivered_at AS at FROM lchg WHERE change IS NOT NULL"
)

QUARANTINE_SUMMARY_SQL = WAREHOUSE_CTES + (
    "SELECT mo.inbox, v.kind, v.reason, CAST(date_trunc('week', v.file_date) AS DATE) AS week, "
    "count(*) AS files, CAST(sum(v.bad_lines) AS BIGINT) AS bad_lines FROM ("
    "SELECT file_id, kind, reason, file_date, accepted, bad_lines FROM tv UNION ALL "
    "SELECT r.file_id, r.kind, r.reason, r.file_date, r.accepted, "
    "CASE WHEN r.kind = 'terminals' THEN (SELECT count(*) FROM trow t WHERE t.file_id = r.file_id "
    "AND (t.terminal_id IS NULL OR coalesce(length(t.terminal_id) > 10, false) OR coalesce(length(t.terminal_type) > 20, false) "
    "OR coalesce(length(t.terminal_city) > 100, false) OR coalesce(length(t.terminal_address) > 255, false))) "
    "+ (SELECT count(*) FROM trow t WHERE t.file_id = r.file_id AND t.terminal_id IS NOT NULL AND (t.file_id, t.terminal_id) IN "
    "(SELECT file_id, terminal_id FROM trow WHERE terminal_id IS NOT NULL GROUP BY ALL "
    "HAVING count(DISTINCT {'t': terminal_type, 'c': terminal_city, 'a': terminal_address}) > 1)) "
    "ELSE (SELECT count(*) FROM brow b WHERE b.file_id = r.file_id AND (b.passport_num IS NULL OR b.entry_dt IS NULL "
    "OR coalesce(length(b.passport_num) > 20, false))) END AS bad_lines FROM refv r"
    ") v JOIN mo USING (file_id) WHERE NOT v.accepted GROUP BY ALL"
)

CARD_VELOCITY_SQL = WAREHOUSE_CTES + (
    "SELECT card_num, date_trunc('hour', trans_date) AS hour_start, count(*) AS transactions, "
    "CAST(sum(CASE WHEN oper_result = 'REJECT' THEN 1 ELSE 0 END) AS BIGINT) AS rejections "
    "FROM fact WHERE trans_date IS NOT NULL GROUP BY ALL HAVING count(*) > 5"
)

TRANSACTION_CORRECTIONS_SQL = WAREHOUSE_CTES + (
    ", acc AS (SELECT * FROM tlr WHERE transaction_id IS NOT NULL "
    "AND file_id IN (SELECT file_id FROM tv WHERE accepted)) "
    "SELECT transaction_id, "
    "count(DISTINCT {'d': transaction_date, 'a': amount, 'c': card_num, 't': oper_type, "
    "'r': oper_result, 'm': terminal}) AS versions, "
    "first(file_id ORDER BY okey) AS first_file_id, last(file_id ORDER BY okey) AS last_file_id, "
    "(SELECT amt FROM fact f WHERE f.trans_id = acc.transaction_id) AS kept_amt, "
    "last(amount ORDER BY okey) AS last_amt "
    "FROM acc GROUP BY transaction_id HAVING versions > 1"
)

CHECK_FOREIGN_KEY_SQL = (
    "SELECT 'bank_accounts' AS child_table, account_num AS child_key, client AS missing_ref "
    "FROM bank_accounts a WHERE client IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = a.client) "
    "UNION ALL "
    "SELECT 'bank_cards', card_num, account_num FROM bank_cards k WHERE account_num IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_num = k.account_num)"
)

INTERRUPTED_RUN_SQL = WAREHOUSE_CTES + """
SELECT 'transactions' AS store, trans_id AS id, trans_date AS at, load_dt AS stamped, amt,
       [card_num, oper_type, oper_result, terminal] AS texts FROM fact
UNION ALL
SELECT 'blacklist', passport_num, CAST(entry_dt AS TIMESTAMP), load_dt, NULL, [] FROM bl
UNION ALL
SELECT 'terminals', terminal_id, create_dt, update_dt, NULL, [terminal_type, terminal_city, terminal_address] FROM dim
"""

HIT_EVIDENCE_SQL = WAREHOUSE_CTES + """
, line AS (
  SELECT f.*, row_number() OVER (PARTITION BY card_num ORDER BY trans_date ASC NULLS LAST, trans_id) AS rn FROM fact f
),
hit AS (
  SELECT DISTINCT r.trans_id, r.event_type, r.passport, l.card_num, l.rn, CAST(l.trans_date AS DATE) AS day,
    CASE r.event_type WHEN 'amount' THEN 3 WHEN 'city' THEN 1 ELSE 0 END AS back
  FROM report r JOIN line l USING (trans_id)
),
compared AS (
  SELECT h.trans_id, h.event_type, l.trans_id AS other, l.rn, l.file_id, l.terminal
  FROM hit h JOIN line l ON l.card_num = h.card_num AND l.rn BETWEEN h.rn - h.back AND h.rn
),
blocked AS (
  SELECT h.trans_id, h.event_type, min(b.entry_dt) AS blocked_on
  FROM hit h JOIN bl b ON b.passport_num = h.passport AND b.entry_dt <= h.day AND h.event_type = 'passport' GROUP BY ALL
),
proof AS (
  SELECT trans_id, event_type, file_id FROM compared
  UNION
  SELECT k.trans_id, k.event_type, (
      SELECT arg_min(b.file_id, b.okey) FROM brow b JOIN blv v ON v.file_id = b.file_id AND v.reason IS NULL
      WHERE b.passport_num = h.passport AND b.entry_dt = k.blocked_on)
  FROM blocked k JOIN hit h USING (trans_id, event_type)
  UNION
  SELECT trans_id, event_type, (SELECT arg_max(file_id, okey) FROM lst WHERE terminal_id = terminal)
  FROM compared WHERE event_type = 'city'
)
SELECT h.trans_id, h.event_type,
  (SELECT list(other ORDER BY rn) FROM compared c WHERE c.trans_id = h.trans_id AND c.event_type = h.event_type) AS trans_ids,
  k.blocked_on,
  CASE WHEN h.event_type = 'passport' AND o.passport_valid_to < h.day THEN o.passport_valid_to
       WHEN h.event_type = 'contract' THEN o.valid_to END AS expired_on,
  (SELECT list(file_id ORDER BY file_id) FROM proof p WHERE p.trans_id = h.trans_id AND p.event_type = h.event_type) AS file_ids
FROM hit h JOIN owned o ON o.trans_id = h.trans_id
LEFT JOIN blocked k ON k.trans_id = h.trans_id AND k.event_type = h.event_type
"""

MOVED_TERMINAL_HITS_SQL = WAREHOUSE_CTES + """
, listed AS (SELECT l.terminal_id, l.terminal_city, l.okey, mo.file_date FROM lst l JOIN mo USING (file_id)),
placed AS (
  SELECT f.trans_id, f.card_num, f.trans_date, d.terminal_city AS city_now,
    (SELECT terminal_city FROM listed l WHERE l.terminal_id = f.terminal
     ORDER BY l.file_date <= CAST(f.trans_date AS DATE) DESC,
              CASE WHEN l.file_date <= CAST(f.trans_date AS DATE) THEN l.okey END DESC NULLS LAST, l.okey LIMIT 1) AS city_then
  FROM fact f LEFT JOIN dim d ON f.terminal = d.terminal_id
),
pairs AS (
  SELECT *, lag(trans_id) OVER w AS prev_trans_id, lag(city_now) OVER w AS prev_city_now, lag(city_then) OVER w AS prev_city_then,
    trans_date - lag(trans_date) OVER w <= INTERVAL 60 MINUTE AS close
  FROM placed WINDOW w AS (PARTITION BY card_num ORDER BY trans_date ASC NULLS LAST, trans_id)
),
judged AS (
  SELECT *, coalesce(close AND city_now <> prev_city_now, false) AS hit_now, coalesce(close AND city_then <> prev_city_then, false) AS hit_then
  FROM pairs
)
SELECT trans_id, prev_trans_id, j.card_num, trans_date AS event_dt, CASE WHEN hit_now THEN 'false_alarm' ELSE 'missed' END AS change,
  prev_city_now, city_now, prev_city_then, city_then
FROM judged j JOIN own ON own.card_num = j.card_num WHERE hit_now <> hit_then
"""
