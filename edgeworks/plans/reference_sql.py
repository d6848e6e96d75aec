"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a self-contained query over the input tables, registered as
views under their table names.  Tests run the Spark job and the SQL on the same
small tables and compare the results as multisets.  Java text rules are written
out with regular expressions, since DuckDB's ``trim`` and ``lower`` differ from
Java's.
"""

from __future__ import annotations

# Access-log lines parsed by the log-format rule: trim characters up to U+0020,
# split on commas with trailing empty pieces dropped, need three pieces, time a
# signed decimal long, traffic a Java double literal.
ACCESS_PARSE_CTE = r"""
trimmed AS (
    SELECT seq, source_file, value,
           regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tv
    FROM line_source
),
split AS (
    SELECT *,
           CASE WHEN regexp_replace(tv, ',+$', '') = '' AND tv <> '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(tv, ',+$', ''), ',') END AS pieces
    FROM trimmed
),
fields AS (
    SELECT seq, source_file, value, len(pieces) AS n,
           pieces[1] AS p1, pieces[2] AS p2,
           regexp_replace(pieces[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p3
    FROM split
),
parsed AS (
    SELECT seq, source_file, value, n, p2 AS domain,
           CASE WHEN regexp_full_match(p1, '[+-]?[0-9]+') THEN TRY_CAST(p1 AS BIGINT) END AS time,
           CASE WHEN regexp_full_match(p3, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')
                THEN TRY_CAST(regexp_replace(p3, '[fFdD]$', '') AS DOUBLE) END AS traffic
    FROM fields
),
judged AS (
    SELECT *, CASE WHEN n < 3 THEN 'too_few_fields'
                   WHEN time IS NULL THEN 'bad_time'
                   WHEN traffic IS NULL THEN 'bad_traffic' END AS reason
    FROM parsed
),
accepted AS (
    SELECT seq, source_file, time, domain, traffic,
           CASE WHEN time BETWEEN 101010000 AND 999912312359
                THEN try_strptime(lpad(CAST(time AS VARCHAR), 12, '0'), '%Y%m%d%H%M') END AS event_ts
    FROM judged WHERE reason IS NULL
)
"""


def _access(body: str, source: str = "SELECT seq, source_file, value FROM access_lines") -> str:
    return f"WITH line_source AS ({source}),\n" + ACCESS_PARSE_CTE.strip() + "\n" + body


# Records of the access topic, one per (topic, partition, offset), decodable as UTF-8;
# offset stands in for seq and the partition travels as source_file.
TOPIC_ACCESS_LINES = """SELECT "offset" AS seq, CAST("partition" AS VARCHAR) AS source_file, decode(value) AS value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM log_messages WHERE topic = 'edge-access')
WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL"""


ACCEPTED_ACCESS_RECORDS = _access("SELECT seq, time, domain, traffic FROM accepted")

REJECTED_ACCESS_LINES = _access("SELECT seq, source_file, value, reason FROM judged WHERE reason IS NOT NULL")

DOMAIN_TRAFFIC_TOTALS = _access(
    "SELECT domain, count(*) AS rows, sum(traffic) AS traffic FROM accepted GROUP BY domain"
)

HEAVY_TRAFFIC = _access(
    "SELECT seq, time, domain, traffic FROM accepted WHERE traffic > 4000 AND NOT isnan(traffic)"
)

RUNNING_TRAFFIC = _access(
    """SELECT seq,
       first_value(time) OVER (PARTITION BY domain ORDER BY seq) AS time,
       domain,
       sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS traffic
FROM accepted"""
)

DOMAIN_TRAFFIC_SHARE = _access(
    """, finite AS (SELECT * FROM accepted WHERE NOT isnan(traffic) AND NOT isinf(traffic))
SELECT domain, sum(traffic) AS traffic, sum(traffic) / (SELECT sum(traffic) FROM finite) AS share
FROM finite GROUP BY domain"""
)

TOP_DOMAINS_BY_TRAFFIC = _access(
    """, totals AS (SELECT domain, sum(traffic) AS traffic FROM accepted GROUP BY domain),
ranked AS (SELECT CAST(rank() OVER (ORDER BY traffic DESC) AS INTEGER) AS rank, domain, traffic
           FROM totals WHERE NOT isnan(traffic))
SELECT rank, domain, traffic FROM ranked WHERE rank <= 10"""
)

DAILY_DOMAIN_ROLLUP = _access(
    """, dated AS (SELECT CAST(event_ts AS DATE) AS day, domain, traffic FROM accepted WHERE event_ts IS NOT NULL)
SELECT day, domain, count(*) AS rows, sum(traffic) AS traffic FROM dated GROUP BY ROLLUP (day, domain)"""
)

TRAFFIC_PER_DOMAIN_HOURLY = _access(
    """SELECT date_trunc('hour', event_ts) AS window_start, domain, count(*) AS rows, sum(traffic) AS traffic
FROM accepted WHERE event_ts IS NOT NULL GROUP BY 1, 2"""
)

FIRST_LAST_SEEN_PER_DOMAIN = _access(
    """SELECT domain, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS rows
FROM accepted WHERE event_ts IS NOT NULL GROUP BY domain"""
)

KEYED_LOG_RECORDS = _access(
    """SELECT seq, domain AS key, {'time': time, 'domain': domain, 'traffic': traffic} AS record FROM accepted"""
)

LATE_ACCESS_LINES = _access(
    """, timed AS (SELECT seq, source_file, time, event_ts FROM accepted WHERE event_ts IS NOT NULL),
run AS (SELECT *, max(event_ts) OVER (PARTITION BY source_file ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM timed)
SELECT seq, source_file, time, CAST(date_diff('minute', event_ts, newest) AS BIGINT) AS lag_minutes
FROM run WHERE newest > event_ts + INTERVAL 10 MINUTE"""
)

DOMAIN_ROUTING = _access(
    """SELECT a.seq, a.time, a.domain, a.traffic, CAST(coalesce(r.route, 2) AS INTEGER) AS route
FROM accepted a LEFT JOIN route_rules r ON a.domain = r.domain"""
)

ROUTE_TRAFFIC_SUMMARY = _access(
    """, routed AS (SELECT coalesce(r.route, 2) AS route, a.domain, a.traffic
                FROM accepted a LEFT JOIN route_rules r ON a.domain = r.domain)
SELECT CAST(route AS INTEGER) AS route, count(*) AS rows, sum(traffic) AS traffic, count(DISTINCT domain) AS domains
FROM routed GROUP BY route"""
)

STORE_RECONCILIATION = _access(
    """, totals AS (SELECT domain, sum(traffic) AS recomputed FROM accepted GROUP BY domain),
stored AS (SELECT domain, traffic AS stored FROM traffic_store WHERE domain IS NOT NULL)
SELECT s.domain, s.stored, t.recomputed,
       CASE WHEN t.recomputed IS NULL THEN 'not_in_log'
            WHEN s.stored IS NOT NULL AND NOT isnan(s.stored) AND NOT isnan(t.recomputed)
                 AND s.stored = t.recomputed THEN 'match'
            ELSE 'differs' END AS status
FROM stored s LEFT JOIN totals t ON s.domain = t.domain
UNION ALL
SELECT t.domain, CAST(NULL AS DOUBLE), t.recomputed, 'missing_in_store'
FROM totals t WHERE t.domain NOT IN (SELECT domain FROM stored)"""
)

DUPLICATE_ACCESS_LINES = """SELECT value, count(*) AS copies, min(seq) AS first_seq
FROM access_lines GROUP BY value HAVING count(*) >= 2"""

DEDUP_ACCESS_LINES = """SELECT arg_min(seq, seq) AS seq, arg_min(source_file, seq) AS source_file, value
FROM access_lines GROUP BY value"""

# Words: split on commas, Java lower-casing (dotted capital I and final sigma
# spelled out, since DuckDB maps them differently), trim characters up to U+0020.
WORDS_CTE = r"""
pieces AS (
    SELECT line_id, CAST(generate_subscripts(string_split(value, ','), 1) AS INTEGER) AS pos,
           unnest(string_split(value, ',')) AS piece
    FROM word_source
),
words AS (
    SELECT line_id, pos,
           regexp_replace(
               lower(regexp_replace(replace(piece, 'İ', 'i' || chr(775)), '(\pL)Σ($|[^\pL])', '\1ς\2', 'g')),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM pieces
),
kept AS (SELECT * FROM words WHERE word <> '')
"""


def _words(body: str, source: str = "SELECT line_id, value FROM word_lines") -> str:
    return f"WITH word_source AS ({source}),\n" + WORDS_CTE.strip() + "\n" + body


TOKENIZE_WORDS = _words("SELECT line_id, pos, word FROM kept")

WORD_COUNT = _words("SELECT word, count(*) AS count FROM kept GROUP BY word")

TOP_WORDS = _words(
    """, counts AS (SELECT word, count(*) AS count FROM kept GROUP BY word),
ranked AS (SELECT CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank, word, count FROM counts)
SELECT rank, word, count FROM ranked WHERE rank <= 20"""
)

RUNNING_WORD_COUNT = _words(
    """SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM kept"""
)

EXCLUDE_LITERAL_LINES = "SELECT line_id, value FROM word_lines WHERE value IS DISTINCT FROM 'pk'"

TRANSACTION_DEDUP = """SELECT txn_id, any_value(account_id) AS account_id, any_value(ts) AS ts, any_value(amount) AS amount
FROM transactions GROUP BY txn_id"""

ACCOUNT_TRANSACTION_SUMMARY = """WITH u AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions)
SELECT account_id, count(*) AS txns, sum(amount) AS total, min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds, min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY account_id"""

ACCOUNT_MINUTE_SPEND = """WITH u AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions WHERE ts IS NOT NULL)
SELECT account_id, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS txns, sum(amount) AS amount
FROM u GROUP BY 1, 2"""

KEYED_TRANSACTION_SEQUENCE = """SELECT account_id,
       row_number() OVER w AS n, txn_id, amount,
       coalesce(sum(amount) OVER w, 0) AS running_amount
FROM transactions
WINDOW w AS (PARTITION BY account_id ORDER BY txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SMALL_THEN_LARGE_ALERTS = """WITH u AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions
           WHERE ts IS NOT NULL AND amount IS NOT NULL),
p AS (SELECT *, lag(txn_id) OVER w AS prev_id, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_ts
      FROM u WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
SELECT account_id, prev_id AS small_txn_id, txn_id AS large_txn_id, prev_amount AS small_amount,
       amount AS large_amount, ts AS large_ts
FROM p WHERE prev_amount < 1.0 AND amount > 500.0 AND ts < prev_ts + INTERVAL 60 SECOND"""

FRAUD_CASES = f"""WITH alerts AS ({SMALL_THEN_LARGE_ALERTS}),
marked AS (SELECT *, lag(large_ts) OVER (PARTITION BY account_id ORDER BY large_ts) AS before FROM alerts),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR large_ts >= before + INTERVAL 24 HOUR)
             OVER (PARTITION BY account_id ORDER BY large_ts) AS bout FROM marked),
cases AS (SELECT account_id, min(large_ts) AS opened, max(large_ts) + INTERVAL 24 HOUR AS closes, count(*) AS alerts
          FROM numbered GROUP BY account_id, bout)
SELECT c.account_id, opened, closes, alerts, count(*) AS txns, sum(coalesce(amount, 0)) AS amount,
       (SELECT max(ts) FROM transactions) >= closes AS closed
FROM cases c JOIN (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions) t
  ON t.account_id = c.account_id AND t.ts >= opened AND t.ts < closes
GROUP BY ALL"""

TRANSACTION_ALERTS = "SELECT account_id AS id FROM transactions"

KAFKA_INVALID_VALUES = """WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM log_messages)
SELECT topic, "partition" AS partition, "offset" AS offset,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_utf8' END AS problem
FROM r WHERE value IS NULL OR try(decode(value)) IS NULL"""

STUDENT_TABLE_SCAN = "SELECT id, name, coalesce(age, 0) AS age FROM students"

STUDENT_SELF_UNION = """SELECT id, name, coalesce(age, 0) AS age FROM students
UNION ALL SELECT id, name, coalesce(age, 0) AS age FROM students"""

RECORD_TEXT_RENDER = """SELECT id, 'Student{name=''' || coalesce(name, 'null') || ''', id=' || CAST(id AS VARCHAR)
       || ', age=' || CAST(coalesce(age, 0) AS VARCHAR) || '}' AS text FROM students"""

CO_MAP_LINES_STUDENTS = """SELECT value || '-CoMap' AS value FROM word_lines
UNION ALL SELECT name AS value FROM students"""


STREAM_LATEST_TRAFFIC = _access(
    "SELECT domain, sum(traffic) AS traffic, count(*) AS rows FROM accepted GROUP BY domain"
)

ACCESS_LOG_DAILY_TABLE = _access(
    "SELECT seq, time, domain, traffic, CAST(event_ts AS DATE) AS day FROM accepted"
)

FAN_OUT_SINKS = _access(
    "SELECT 'text' AS sink, count(*) AS rows FROM accepted UNION ALL SELECT 'store', count(*) FROM accepted"
)

_STORE_AFTER_UPSERT = """, totals AS (SELECT domain, sum(traffic) AS total FROM accepted GROUP BY domain)
SELECT s.domain, CASE WHEN t.domain IS NOT NULL THEN t.total ELSE s.traffic END AS traffic
FROM traffic_store s LEFT JOIN totals t ON s.domain = t.domain
UNION ALL
SELECT t.domain, t.total FROM totals t
WHERE t.domain NOT IN (SELECT domain FROM traffic_store WHERE domain IS NOT NULL)"""

DOMAIN_TRAFFIC_STORE_UPSERT = _access(_STORE_AFTER_UPSERT)

KAFKA_DOMAIN_TRAFFIC_UPSERT = _access(_STORE_AFTER_UPSERT, TOPIC_ACCESS_LINES)

KAFKA_ACCESS_INGEST = _access(
    """SELECT CAST(source_file AS INTEGER) AS partition, seq AS "offset", time, domain, traffic FROM accepted""",
    TOPIC_ACCESS_LINES,
)

KAFKA_WORD_COUNT = _words(
    "SELECT word, count(*) AS count FROM kept GROUP BY word",
    """SELECT 0 AS line_id, decode(value) AS value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM log_messages WHERE topic = 'edge-words')
WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL""",
)

TOPIC_TRENDING_WORDS = _words(
    """, daily AS (
    SELECT CAST(to_timestamp(line_id * 86400) AS DATE) AS day, word, count(*) AS count FROM kept GROUP BY ALL
), gained AS (
    SELECT d.day, d.word, d.count, d.count - coalesce(b.count, 0) AS gain
    FROM daily d LEFT JOIN daily b ON b.word = d.word AND b.day = d.day - 1 WHERE d.day > (SELECT min(day) FROM daily)
)
SELECT day, CAST(rank() OVER (PARTITION BY day ORDER BY gain DESC) AS INTEGER) AS rank, word, count, gain
FROM gained WHERE gain > 0 QUALIFY rank() OVER (PARTITION BY day ORDER BY gain DESC) <= 20""",
    # The day of the record, counted from the epoch, stands in for line_id.
    """SELECT CAST(floor(epoch("timestamp") / 86400) AS BIGINT) AS line_id, decode(value) AS value
FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM log_messages WHERE topic = 'edge-words')
WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL""",
)

KAFKA_OFFSET_AUDIT = """WITH r AS (SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value
           FROM log_messages GROUP BY 1, 2, 3)
SELECT topic, "partition" AS partition, CAST(sum(copies) AS BIGINT) AS records, count(*) AS offsets,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_utf8
FROM r GROUP BY 1, 2"""

HASH_VALUE_CHECK = r"""WITH t AS (SELECT hash_name, field, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
           FROM traffic_hash),
p AS (SELECT hash_name, field,
             CASE WHEN regexp_full_match(v, '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')
                  THEN TRY_CAST(regexp_replace(v, '[fFdD]$', '') AS DOUBLE) END AS traffic
      FROM t)
SELECT hash_name, field, traffic, traffic IS NOT NULL AS valid FROM p"""

CO_FLAT_MAP_LINES = """SELECT unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(value, ' '), ' ') END) AS value FROM word_lines
UNION ALL
SELECT unnest(CASE WHEN rtrim(value, ',') = '' AND value <> '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ','), ',') END) AS value FROM access_lines"""

UNION_LOG_SOURCES = """SELECT 'file' AS origin, value FROM access_lines
UNION ALL
SELECT 'topic' AS origin, decode(value) AS value FROM log_messages
WHERE topic = 'edge-access' AND value IS NOT NULL AND try(decode(value)) IS NOT NULL"""

REDELIVERED_LOG_FILES = r"""WITH t AS (SELECT regexp_replace(source_file, '\.1$', '') AS file, source_file LIKE '%.1' AS again, value
           FROM access_lines),
o AS (SELECT file, value FROM t WHERE NOT again),
a AS (SELECT file, value FROM t WHERE again)
SELECT a.file AS source_file,
       coalesce((SELECT count(*) FROM o WHERE o.file = a.file), 0) AS original_rows,
       count(*) AS redelivered_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o WHERE o.file = a.file AND o.value = a.value)) AS repeated_rows
FROM a GROUP BY a.file"""

CLEAN_DOMAIN_TRAFFIC_TOTALS = _access(
    "SELECT domain, count(*) AS rows, sum(traffic) AS traffic FROM accepted GROUP BY domain",
    "SELECT min(seq) AS seq, arg_min(source_file, seq) AS source_file, value FROM access_lines GROUP BY value",
)

TRAFFIC_ANOMALIES = _access(
    """, hourly AS (SELECT domain, date_trunc('hour', event_ts) AS window_start, sum(traffic) AS traffic
                FROM accepted WHERE event_ts IS NOT NULL AND isfinite(traffic) GROUP BY 1, 2),
filled AS (SELECT d.domain, h.window_start, coalesce(hourly.traffic, 0) AS traffic
           FROM (SELECT DISTINCT domain FROM hourly) d CROSS JOIN (SELECT DISTINCT window_start FROM hourly) h
           LEFT JOIN hourly ON hourly.domain = d.domain AND hourly.window_start = h.window_start),
usual AS (SELECT domain, median(traffic) AS usual FROM filled GROUP BY domain),
spread AS (SELECT domain, any_value(usual) AS usual, median(abs(traffic - usual)) AS spread
           FROM filled JOIN usual USING (domain) WHERE usual > 0 GROUP BY domain)
SELECT domain, window_start, traffic, usual, spread, CASE WHEN traffic > usual THEN 'surge' ELSE 'drop' END AS kind
FROM filled JOIN spread USING (domain)
WHERE abs(traffic - usual) > 10 * spread + 1e-9 * greatest(abs(traffic), usual)"""
)

DOMAIN_BURST_BILLING = _access(
    """, sums AS (SELECT domain, CAST(date_trunc('month', event_ts) AS DATE) AS month,
                     time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot, sum(traffic) AS traffic
              FROM accepted WHERE event_ts IS NOT NULL AND isfinite(traffic) GROUP BY 1, 2, 3),
months AS (SELECT DISTINCT domain, month FROM sums),
filled AS (SELECT m.domain, m.month, coalesce(s.traffic, 0) AS traffic, 288 * day(last_day(m.month)) AS slots
           FROM (SELECT domain, month, unnest(generate_series(CAST(month AS TIMESTAMP), CAST(last_day(month) AS TIMESTAMP)
                 + INTERVAL 1435 MINUTE, INTERVAL 5 MINUTE)) AS slot FROM months) m
           LEFT JOIN sums s ON s.domain = m.domain AND s.slot = m.slot),
ranked AS (SELECT *, row_number() OVER (PARTITION BY domain, month ORDER BY traffic DESC) AS place FROM filled)
SELECT domain, month, sum(traffic) AS traffic, max(traffic) AS peak,
       max(traffic) FILTER (WHERE place > slots * 5 // 100) AS billed
FROM ranked GROUP BY domain, month""",
    "SELECT min(seq) AS seq, arg_min(source_file, seq) AS source_file, value FROM access_lines GROUP BY value",
)


DOMAIN_PEAK_HOUR = _access(
    """, hourly AS (SELECT domain, date_trunc('hour', event_ts) AS window_start, count(*) AS rows,
                       sum(traffic) AS traffic
                FROM accepted WHERE event_ts IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY traffic DESC, window_start) AS r
           FROM hourly WHERE NOT isnan(traffic))
SELECT domain, window_start, traffic, rows FROM ranked WHERE r = 1"""
)

ACCOUNT_DAILY_SPEND = """WITH u AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions WHERE ts IS NOT NULL)
SELECT account_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS txns, sum(amount) AS amount,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM u GROUP BY 1, 2"""


# Earlier transactions of the account, told by time and then by id.
TRANSACTION_RISK_FEATURES = """WITH u AS (SELECT DISTINCT txn_id, account_id, ts, amount FROM transactions WHERE ts IS NOT NULL)
SELECT t.txn_id, t.account_id, t.ts, t.amount,
       (epoch_us(t.ts) - max(epoch_us(e.ts))) / 1e6 AS seconds_since_last,
       count(*) FILTER (WHERE epoch_us(e.ts) > epoch_us(t.ts) - 60000000) AS txns_1m,
       count(*) FILTER (WHERE epoch_us(e.ts) > epoch_us(t.ts) - 60000000 AND e.amount < 1) AS small_1m,
       count(*) FILTER (WHERE epoch_us(e.ts) > epoch_us(t.ts) - 86400000000) AS txns_1d,
       coalesce(sum(e.amount) FILTER (WHERE epoch_us(e.ts) > epoch_us(t.ts) - 86400000000), 0) AS amount_1d,
       avg(e.amount) AS mean_before
FROM u t LEFT JOIN u e ON e.account_id = t.account_id AND (e.ts < t.ts OR (e.ts = t.ts AND e.txn_id < t.txn_id))
GROUP BY t.txn_id, t.account_id, t.ts, t.amount"""

# Log files by server and hour; an hour is due if any server has a line in a file of it.
EDGE_DELIVERY_REPORT = _access(r""", named AS (
    SELECT regexp_extract(source_file, '^([^/]+)/access-([0-9]{10})\.log(\.1)?$', ['server', 'digits']) AS f, reason
    FROM judged WHERE regexp_full_match(source_file, '[^/]+/access-[0-9]{10}\.log(\.1)?')
), timed AS (
    SELECT f.server AS server, try_strptime(f.digits, '%Y%m%d%H') AS began, reason FROM named
), hourly AS (
    SELECT server, CAST(began AS DATE) AS day, CAST(hour(began) AS INTEGER) AS hour, count(*) AS lines, count(reason) AS rejected
    FROM timed WHERE began IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT s.server, h.day, h.hour FROM (SELECT DISTINCT server FROM hourly) s, (SELECT DISTINCT day, hour FROM hourly) h
)
SELECT w.server, w.day, coalesce(list(w.hour ORDER BY w.hour) FILTER (WHERE h.lines IS NULL), []) AS missing_hours,
       CAST(coalesce(sum(h.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(h.rejected), 0) AS BIGINT) AS rejected
FROM wanted w LEFT JOIN hourly h ON h.server = w.server AND h.day = w.day AND h.hour = w.hour GROUP BY w.server, w.day""")

WORD_SEARCH_INDEX = _words("""SELECT word, source_file, count(*) AS count, list(DISTINCT line_id ORDER BY line_id) AS lines,
       any_value(files) AS files, count(*) * ln((SELECT count(DISTINCT source_file) FROM word_lines) / any_value(files)) AS weight
FROM kept JOIN word_lines USING (line_id)
JOIN (SELECT word, count(DISTINCT source_file) AS files FROM kept JOIN word_lines USING (line_id) GROUP BY word) USING (word)
GROUP BY word, source_file""")


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result SQL can state exactly."""
    return {
        "domain_traffic_totals": DOMAIN_TRAFFIC_TOTALS,
        "access_log_ingest": ACCEPTED_ACCESS_RECORDS,
        "access_log_rejects": REJECTED_ACCESS_LINES,
        "heavy_traffic": HEAVY_TRAFFIC,
        "running_traffic": RUNNING_TRAFFIC,
        "stream_running_traffic": RUNNING_TRAFFIC,
        "domain_traffic_share": DOMAIN_TRAFFIC_SHARE,
        "top_domains_by_traffic": TOP_DOMAINS_BY_TRAFFIC,
        "daily_domain_rollup": DAILY_DOMAIN_ROLLUP,
        "traffic_per_domain_hourly": TRAFFIC_PER_DOMAIN_HOURLY,
        "first_last_seen_per_domain": FIRST_LAST_SEEN_PER_DOMAIN,
        "keyed_log_records": KEYED_LOG_RECORDS,
        "late_access_lines": LATE_ACCESS_LINES,
        "domain_routing": DOMAIN_ROUTING,
        "route_traffic_summary": ROUTE_TRAFFIC_SUMMARY,
        "store_reconciliation": STORE_RECONCILIATION,
        "duplicate_access_lines": DUPLICATE_ACCESS_LINES,
        "dedup_access_lines": DEDUP_ACCESS_LINES,
        "map_with_setup": ACCEPTED_ACCESS_RECORDS,
        "stream_access_log_ingest": ACCEPTED_ACCESS_RECORDS,
        "tokenize_words": TOKENIZE_WORDS,
        "word_count": WORD_COUNT,
        "stream_word_count_totals": WORD_COUNT,
        "top_words": TOP_WORDS,
        "running_word_count": RUNNING_WORD_COUNT,
        "stream_running_word_count": RUNNING_WORD_COUNT,
        "exclude_literal_lines": EXCLUDE_LITERAL_LINES,
        "transaction_dedup": TRANSACTION_DEDUP,
        "transaction_table_merge": TRANSACTION_DEDUP,
        "account_transaction_summary": ACCOUNT_TRANSACTION_SUMMARY,
        "account_minute_spend": ACCOUNT_MINUTE_SPEND,
        "keyed_transaction_sequence": KEYED_TRANSACTION_SEQUENCE,
        "small_then_large_alerts": SMALL_THEN_LARGE_ALERTS,
        "fraud_cases": FRAUD_CASES,
        "transaction_alerts": TRANSACTION_ALERTS,
        "kafka_invalid_values": KAFKA_INVALID_VALUES,
        "student_table_scan": STUDENT_TABLE_SCAN,
        "student_self_union": STUDENT_SELF_UNION,
        "record_text_render": RECORD_TEXT_RENDER,
        "co_map_lines_students": CO_MAP_LINES_STUDENTS,
        "stream_latest_traffic": STREAM_LATEST_TRAFFIC,
        "access_log_daily_table": ACCESS_LOG_DAILY_TABLE,
        "fan_out_sinks": FAN_OUT_SINKS,
        "domain_traffic_store_upsert": DOMAIN_TRAFFIC_STORE_UPSERT,
        "kafka_domain_traffic_upsert": KAFKA_DOMAIN_TRAFFIC_UPSERT,
        "kafka_access_ingest": KAFKA_ACCESS_INGEST,
        "kafka_word_count": KAFKA_WORD_COUNT,
        "kafka_offset_audit": KAFKA_OFFSET_AUDIT,
        "hash_value_check": HASH_VALUE_CHECK,
        "co_flat_map_lines": CO_FLAT_MAP_LINES,
        "union_log_sources": UNION_LOG_SOURCES,
        "stream_small_then_large_alerts": SMALL_THEN_LARGE_ALERTS,
        "redelivered_log_files": REDELIVERED_LOG_FILES,
        "clean_domain_traffic_totals": CLEAN_DOMAIN_TRAFFIC_TOTALS,
        "traffic_anomalies": TRAFFIC_ANOMALIES,
        "domain_burst_billing": DOMAIN_BURST_BILLING,
        "domain_peak_hour": DOMAIN_PEAK_HOUR,
        "account_daily_spend": ACCOUNT_DAILY_SPEND,
        "topic_trending_words": TOPIC_TRENDING_WORDS,
        "transaction_risk_features": TRANSACTION_RISK_FEATURES,
        "edge_delivery_report": EDGE_DELIVERY_REPORT,
        "word_search_index": WORD_SEARCH_INDEX,
        "stream_keyed_transaction_sequence": KEYED_TRANSACTION_SEQUENCE,
    }
