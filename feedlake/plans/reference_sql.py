"""Reference SQL (DuckDB dialect) stating what several jobs return.

These are independent formulations used by the tests: they read the same
tables registered as views under their names (``feed_layouts``,
``feed_deliveries``, ``feed_lines``, ``load_history``) and unpack layouts
row by row (one row per line and field), where the jobs compile layouts into
per-layout column expressions.  Layout checks here cover everything except
whether a regex compiles, which the layouts at hand never break.
"""

from __future__ import annotations

from feedlake.layout import DATE_FIELDS, MEMBER_FIELDS

# Valid layouts, one row per field of the first record type, and every usable
# line cut into one row per field with its rule outcome (documented policy).
FEED_BASE = r"""
WITH lay AS (
    SELECT layout_id, json_extract(layout_json, '$.memberFileLayout[0].fields[*]') AS fl
    FROM feed_layouts
    WHERE json_valid(layout_json)
      AND json_type(json_extract(layout_json, '$.memberFileLayout[0].fields')) = 'ARRAY'
),
lf AS (
    SELECT layout_id, unnest(fl) AS f, generate_subscripts(fl, 1) AS field_order FROM lay
),
lf2 AS (
    SELECT
        layout_id,
        field_order,
        f ->> 'fieldName' AS field,
        json_type(f -> 'position') IN ('UBIGINT', 'BIGINT') AND (f ->> 'position')::BIGINT >= 1
          AND json_type(f -> 'length') IN ('UBIGINT', 'BIGINT') AND (f ->> 'length')::BIGINT >= 1 AS good_place,
        TRY_CAST(f ->> 'position' AS INTEGER) AS position,
        TRY_CAST(f ->> 'length' AS INTEGER) AS length,
        CASE lower(f ->> 'validationType')
            WHEN 'required' THEN 'required'
            WHEN 'date' THEN 'date'
            WHEN 'list' THEN 'list'
            WHEN 'checkstringlengthbounds' THEN 'checkStringLengthBounds'
            WHEN 'regex' THEN 'regex'
            WHEN 'optional' THEN 'optional'
        END AS rule,
        f -> 'validationValues' AS vv,
        f ->> 'reactionCode' AS reaction_code,
        f ->> 'reactionType' AS reaction_type,
        json_exists(f, '$.fieldName') AND json_exists(f, '$.position') AND json_exists(f, '$.length')
          AND json_exists(f, '$.validationType') AND json_exists(f, '$.reactionCode')
          AND json_exists(f, '$.reactionType') AS has_all
    FROM lf
),
lf3 AS (
    SELECT *,
        CASE
            WHEN rule = 'list' THEN json_type(vv) = 'ARRAY'
            WHEN rule = 'checkStringLengthBounds' THEN
                coalesce(json_type(vv -> 'min') IN ('UBIGINT', 'BIGINT') AND json_type(vv -> 'max') IN ('UBIGINT', 'BIGINT')
                         AND (vv ->> 'min')::BIGINT <= (vv ->> 'max')::BIGINT, false)
            WHEN rule = 'regex' THEN coalesce(json_type(vv) = 'VARCHAR', false)
            ELSE true
        END AS good_args
    FROM lf2
),
valid_layouts AS (
    SELECT layout_id FROM lf3 GROUP BY layout_id
    HAVING bool_and(has_all) AND bool_and(good_place) AND bool_and(rule IS NOT NULL) AND bool_and(good_args)
       AND count(*) = count(DISTINCT field)
),
fields AS (
    SELECT lf3.* FROM lf3 JOIN valid_layouts USING (layout_id)
),
deliveries AS (
    SELECT DISTINCT delivery_id, client_name, file_name, layout_id, business_date, received_at FROM feed_deliveries
),
usable AS (
    SELECT d.* FROM deliveries d WHERE layout_id IN (SELECT layout_id FROM valid_layouts)
),
lines AS (
    SELECT l.delivery_id, l.line_no, l.value, u.layout_id,
        regexp_replace(regexp_replace(l.value, '^\x{FEFF}', ''), '\r$', '') AS clean
    FROM feed_lines l JOIN usable u USING (delivery_id)
),
cells AS (
    SELECT ln.delivery_id, ln.line_no, ln.value, ln.layout_id, f.field_order, f.field, f.rule,
        f.reaction_code, f.reaction_type,
        trim(substring(ln.clean, f.position, f.length), ' ') AS v,
        f.vv
    FROM lines ln JOIN fields f USING (layout_id)
),
judged_cells AS (
    SELECT *,
        CASE rule
            WHEN 'required' THEN coalesce(v, '') = ''
            WHEN 'date' THEN NOT coalesce(
                regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(v, 1, 4) <> '0000'
                AND try_strptime(v, '%Y-%m-%d') IS NOT NULL, false)
            WHEN 'list' THEN v IS NOT NULL AND NOT list_contains(json_extract_string(vv, '$[*]'), v)
            WHEN 'checkStringLengthBounds' THEN
                length(v) < (vv ->> 'min')::BIGINT OR length(v) > (vv ->> 'max')::BIGINT
            WHEN 'regex' THEN v IS NOT NULL AND NOT regexp_matches(v, vv ->> '$')
            ELSE false
        END AS fails
    FROM cells
),
line_verdicts AS (
    SELECT delivery_id, line_no,
        max(field_order) FILTER (WHERE fails) AS last_fail,
        bool_or(fails AND reaction_type = 'Reject Record' AND rule <> 'optional') AS any_reject,
        bool_or(fails) AS any_fail,
        count(*) FILTER (WHERE fails) AS n_fail
    FROM judged_cells GROUP BY delivery_id, line_no
),
verdicts AS (
    SELECT lv.delivery_id, lv.line_no,
        coalesce(jc.reaction_code, '') AS validation_status,
        CASE WHEN lv.any_reject THEN 'Reject' WHEN lv.any_fail THEN 'Report' ELSE 'Load' END AS reaction_type,
        lv.n_fail
    FROM line_verdicts lv
    LEFT JOIN judged_cells jc
      ON jc.delivery_id = lv.delivery_id AND jc.line_no = lv.line_no AND jc.field_order = lv.last_fail
)
"""

_WIDE = ",\n    ".join(f"coalesce(max(v) FILTER (WHERE field = '{f}'), '') AS \"{f}\"" for f in MEMBER_FIELDS)
_DATE_CAST = ", ".join(
    f"CASE WHEN regexp_full_match(\"{f}\", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(\"{f}\", 1, 4) <> '0000' "
    f"THEN try_strptime(\"{f}\", '%Y-%m-%d')::DATE END AS \"{f}\""
    for f in DATE_FIELDS
)
# Every usable line cut into the 16 fields.
PARSED_FIELDS_SQL = FEED_BASE + f"""
SELECT delivery_id, line_no,
    {_WIDE}
FROM cells GROUP BY delivery_id, line_no
"""

# Silver: non-rejected lines, dates typed where they pass the date rule.
SILVER_ROWS_SQL = FEED_BASE + f""",
wide AS (
    SELECT delivery_id, line_no,
        {_WIDE}
    FROM cells GROUP BY delivery_id, line_no
)
SELECT w.* REPLACE ({_DATE_CAST})
FROM wide w JOIN verdicts v USING (delivery_id, line_no)
WHERE v.reaction_type <> 'Reject'
"""

# Dates of every parsed line, typed where they pass the date rule.
TYPED_DATES_SQL = FEED_BASE + f""",
wide AS (
    SELECT delivery_id, line_no,
        {_WIDE}
    FROM cells GROUP BY delivery_id, line_no
)
SELECT delivery_id, line_no, {_DATE_CAST}
FROM wide
"""


def rule_outcomes_sql(rule: str) -> str:
    """One row per line and field under ``rule``, with whether it fails."""
    return FEED_BASE + f"""
SELECT delivery_id, line_no, field, fails FROM judged_cells WHERE rule = '{rule}'
"""


# Status and documented verdict per line.
LINE_STATUS_SQL = FEED_BASE + """
SELECT delivery_id, line_no, validation_status FROM verdicts
"""

# Every violation of every usable line.
VIOLATIONS_SQL = FEED_BASE + """
SELECT jc.delivery_id, jc.line_no, v.reaction_type, jc.field, jc.rule, jc.reaction_code, jc.reaction_type AS reaction
FROM judged_cells jc JOIN verdicts v USING (delivery_id, line_no)
WHERE jc.fails
"""

# Per usable delivery: lines and verdict counts.
DELIVERY_COUNTS_SQL = FEED_BASE + """
SELECT u.delivery_id,
    count(v.line_no) AS lines,
    count(*) FILTER (WHERE v.reaction_type = 'Load') AS loaded,
    count(*) FILTER (WHERE v.reaction_type = 'Report') AS reported,
    count(*) FILTER (WHERE v.reaction_type = 'Reject') AS rejected,
    coalesce(sum(v.n_fail), 0) AS violations
FROM usable u LEFT JOIN verdicts v USING (delivery_id)
GROUP BY u.delivery_id
"""

# Per usable delivery and checked field: failing lines.
FIELD_FAILURES_SQL = FEED_BASE + """,
expected AS (
    SELECT u.delivery_id, f.field, f.rule FROM usable u JOIN fields f USING (layout_id) WHERE f.rule <> 'optional'
),
counts AS (
    SELECT delivery_id, field, count(*) FILTER (WHERE fails) AS failures FROM judged_cells GROUP BY ALL
)
SELECT e.delivery_id, e.field, e.rule, coalesce(c.failures, 0) AS failures
FROM expected e LEFT JOIN counts c USING (delivery_id, field)
"""

# Lines, rejects and reports per parsed group id.
GROUP_VERDICTS_SQL = FEED_BASE + """
SELECT c.v AS "groupId", count(*) AS lines,
    count(*) FILTER (WHERE v.reaction_type = 'Reject') AS rejected,
    count(*) FILTER (WHERE v.reaction_type = 'Report') AS reported
FROM cells c JOIN verdicts v USING (delivery_id, line_no)
WHERE c.field = 'groupId'
GROUP BY c.v
"""

# Deliveries whose layout is missing, unknown or invalid.
QUARANTINE_SQL = FEED_BASE + """
SELECT delivery_id, client_name, file_name, layout_id,
    CASE WHEN layout_id IS NULL THEN 'no_layout'
         WHEN layout_id NOT IN (SELECT layout_id FROM feed_layouts) THEN 'unknown_layout'
         ELSE 'invalid_layout' END AS reason
FROM deliveries
WHERE layout_id IS NULL OR layout_id NOT IN (SELECT layout_id FROM valid_layouts)
"""

# Repeated cleaned lines per delivery.
DUPLICATE_LINES_SQL = FEED_BASE + """
SELECT delivery_id, sha256(clean) AS line_hash, count(*) AS occurrences, min(line_no) AS first_line_no
FROM lines GROUP BY delivery_id, clean HAVING count(*) >= 2
"""

# Deliveries that arrived more than seven days after their business date.
LATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_deliveries)
SELECT delivery_id, client_name, business_date, received_at,
    (CAST(timezone('UTC', received_at) AS DATE) - business_date)::INTEGER AS lag_days
FROM d
WHERE business_date IS NOT NULL
  AND (CAST(timezone('UTC', received_at) AS DATE) - business_date) > 7
"""

# Load attempts per stage.
STAGE_STATS_SQL = """
SELECT stage, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'started') AS cut_off,
    coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6, 0) AS total_seconds,
    max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM load_history GROUP BY stage
"""

# First stage to resume per incomplete usable delivery.
RESUME_PLAN_SQL = FEED_BASE + """,
h AS (
    SELECT delivery_id,
        bool_or(stage = 'bronze' AND status = 'succeeded') AS b,
        bool_or(stage = 'silver' AND status = 'succeeded') AS s,
        bool_or(stage = 'gold' AND status = 'succeeded') AS g,
        bool_or(stage = 'documents' AND status = 'succeeded') AS d,
        count(*) FILTER (WHERE status IN ('failed', 'started')) AS failed_attempts
    FROM load_history GROUP BY delivery_id
)
SELECT u.delivery_id,
    CASE WHEN NOT coalesce(h.b, false) THEN 'bronze' WHEN NOT h.s THEN 'silver'
         WHEN NOT h.g THEN 'gold' ELSE 'documents' END AS resume_stage,
    coalesce(h.failed_attempts, 0) AS failed_attempts
FROM usable u LEFT JOIN h USING (delivery_id)
WHERE NOT (coalesce(h.b, false) AND coalesce(h.s, false) AND coalesce(h.g, false) AND coalesce(h.d, false))
"""

# Compat verdicts: year 0000 passes the date rule (year 0 is a leap year, like
# 2000), the status is the last failing field's code, and the layout's last
# listed field decides between reject and report.
COMPAT_VERDICTS_SQL = FEED_BASE + """,
compat_cells AS (
    SELECT *,
        CASE WHEN rule = 'date' THEN NOT coalesce(
                regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(CASE WHEN substr(v, 1, 4) = '0000' THEN '2000' || substr(v, 5) ELSE v END, '%Y-%m-%d') IS NOT NULL,
                false)
             ELSE fails END AS cfails
    FROM judged_cells
),
last_field AS (
    SELECT layout_id, arg_max(reaction_type = 'Reject Record' AND rule <> 'optional', field_order) AS last_rejects
    FROM fields GROUP BY layout_id
),
compat_last AS (
    SELECT delivery_id, line_no, layout_id, max(field_order) FILTER (WHERE cfails) AS last_fail
    FROM compat_cells GROUP BY delivery_id, line_no, layout_id
),
compat AS (
    SELECT c.delivery_id, c.line_no, coalesce(jc.reaction_code, '') AS validation_status, lf.last_rejects
    FROM compat_last c
    JOIN last_field lf USING (layout_id)
    LEFT JOIN judged_cells jc
      ON jc.delivery_id = c.delivery_id AND jc.line_no = c.line_no AND jc.field_order = c.last_fail
)
"""

COMPAT_DISPOSITION_SQL = COMPAT_VERDICTS_SQL + """
SELECT delivery_id, line_no, validation_status,
    CASE WHEN validation_status = '' THEN 'Load' WHEN last_rejects THEN 'Reject' ELSE 'Report' END AS reaction_type
FROM compat
"""

# Lines whose documented and compat verdicts differ.
POLICY_DIFF_SQL = COMPAT_VERDICTS_SQL + """
SELECT v.delivery_id, v.line_no, v.reaction_type AS documented,
    CASE WHEN c.validation_status = '' THEN 'Load' WHEN c.last_rejects THEN 'Reject' ELSE 'Report' END AS compat
FROM verdicts v JOIN compat c USING (delivery_id, line_no)
WHERE v.reaction_type <> CASE WHEN c.validation_status = '' THEN 'Load' WHEN c.last_rejects THEN 'Reject' ELSE 'Report' END
"""

# Manifest with dates and instants as ISO-8601 UTC text.
ISO_MANIFEST_SQL = """
SELECT DISTINCT delivery_id, client_name, file_name, layout_id,
    strftime(business_date, '%Y-%m-%dT00:00:00.000Z') AS business_date,
    strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS received_at
FROM feed_deliveries
"""

# Framing and encoding defects per usable delivery.
LINE_HYGIENE_SQL = FEED_BASE + """,
rec AS (SELECT layout_id, max(position + length - 1) AS rec_len FROM fields GROUP BY layout_id)
SELECT u.delivery_id, count(l.line_no) AS lines,
    count(*) FILTER (WHERE starts_with(l.value, chr(65279))) AS with_bom,
    count(*) FILTER (WHERE ends_with(l.value, chr(13))) AS with_cr,
    count(*) FILTER (WHERE trim(l.clean, ' ') = '') AS blank,
    count(*) FILTER (WHERE length(l.clean) < r.rec_len) AS short,
    count(*) FILTER (WHERE length(l.clean) > r.rec_len) AS long,
    count(*) FILTER (WHERE contains(l.value, chr(9))) AS with_tab,
    count(*) FILTER (WHERE regexp_matches(l.clean, '[^\\x00-\\x7F]')) AS non_ascii
FROM usable u JOIN rec r USING (layout_id) LEFT JOIN lines l USING (delivery_id)
GROUP BY u.delivery_id
"""

# Blanks, distinct values and length range per field over all parsed lines.
FIELD_PROFILE_SQL = FEED_BASE + """
SELECT field, count(*) AS lines,
    count(*) FILTER (WHERE v = '') AS blank,
    count(DISTINCT v) FILTER (WHERE v <> '') AS distinct_values,
    min(length(v)) FILTER (WHERE v <> '') AS min_length,
    max(length(v)) FILTER (WHERE v <> '') AS max_length
FROM cells GROUP BY field
"""

# Lines, rejects, reports and reject rate per sender and business month.
REJECT_RATE_SQL = FEED_BASE + """
SELECT u.client_name,
    date_trunc('month', coalesce(u.business_date, CAST(timezone('UTC', u.received_at) AS DATE)))::DATE AS month,
    count(*) AS lines,
    count(*) FILTER (WHERE v.reaction_type = 'Reject') AS rejected,
    count(*) FILTER (WHERE v.reaction_type = 'Report') AS reported,
    count(*) FILTER (WHERE v.reaction_type = 'Reject') / count(*) AS reject_rate
FROM verdicts v JOIN usable u USING (delivery_id)
GROUP BY ALL
"""

# Violations and affected lines per sender and reaction code.
REACTION_CODES_SQL = FEED_BASE + """
SELECT u.client_name, jc.reaction_code, count(*) AS violations,
    count(DISTINCT (jc.delivery_id, jc.line_no)) AS lines
FROM judged_cells jc JOIN usable u USING (delivery_id)
WHERE jc.fails
GROUP BY ALL
"""

# Shapes of failing values: digits to 9, letters to A.
VALUE_SHAPES_SQL = FEED_BASE + """
SELECT field, rule, regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '\\pL', 'A', 'g') AS shape, count(*) AS occurrences
FROM judged_cells WHERE fails
GROUP BY ALL
"""

# Member ids on two or more lines of one delivery.
DUPLICATE_MEMBERS_SQL = FEED_BASE + """
SELECT c.delivery_id, c.v AS "memberId", count(*) AS lines, count(DISTINCT l.clean) AS distinct_lines
FROM cells c JOIN lines l USING (delivery_id, line_no)
WHERE c.field = 'memberId' AND c.v <> ''
GROUP BY ALL HAVING count(*) >= 2
"""

_STATE_COLS = ", ".join(
    ["client_name", '"memberId"', "delivery_id", "line_no", "effective_date"] + [f'"{f}"' for f in MEMBER_FIELDS if f != "memberId"]
)

# Gold records with a member id, their sender and effective date.
MEMBER_RECORDS_BASE = FEED_BASE + f""",
wide AS (
    SELECT delivery_id, line_no,
        {_WIDE}
    FROM cells GROUP BY delivery_id, line_no
),
gold AS (
    SELECT w.* REPLACE ({_DATE_CAST})
    FROM wide w JOIN verdicts v USING (delivery_id, line_no)
    WHERE v.reaction_type <> 'Reject'
),
records AS (
    SELECT g.*, u.client_name, u.received_at,
        coalesce(u.business_date, CAST(timezone('UTC', u.received_at) AS DATE)) AS effective_date
    FROM gold g JOIN usable u USING (delivery_id)
    WHERE g."memberId" <> ''
)
"""

_LATEST = """
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY client_name, "memberId"
        ORDER BY effective_date DESC, received_at DESC, delivery_id DESC, line_no DESC) = 1
"""

# Each member's last gold record.
LATEST_MEMBER_SQL = MEMBER_RECORDS_BASE + f"""
SELECT {_STATE_COLS} FROM ({_LATEST})
"""

# Members whose last record known on 2025-06-30 covers that day.
ACTIVE_COVERAGE_SQL = MEMBER_RECORDS_BASE + """
SELECT client_name, "memberId", "groupId", plan, "effectiveDate", "terminationDate"
FROM (
    SELECT * FROM records WHERE effective_date <= DATE '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY client_name, "memberId"
        ORDER BY effective_date DESC, received_at DESC, delivery_id DESC, line_no DESC) = 1
)
WHERE "effectiveDate" <= DATE '2025-06-30' AND DATE '2025-06-30' <= "terminationDate"
"""

# Members and members active on 2025-12-31 per employer group.
GROUP_ENROLLMENT_SQL = MEMBER_RECORDS_BASE + f"""
SELECT "groupId", count(*) AS members,
    count(*) FILTER (WHERE "effectiveDate" <= DATE '2025-12-31' AND DATE '2025-12-31' <= "terminationDate") AS active_members
FROM ({_LATEST}) GROUP BY "groupId"
"""

# Members per family by relationship code.
FAMILY_ROSTER_SQL = MEMBER_RECORDS_BASE + f"""
SELECT client_name, "familyId", count(*) AS members,
    count(*) FILTER (WHERE relationship = '1') AS subscribers,
    count(*) FILTER (WHERE relationship = '2') AS spouses,
    count(*) FILTER (WHERE relationship = 'X') AS dependents,
    count(*) FILTER (WHERE relationship IS NULL OR relationship NOT IN ('1', '2', 'X')) AS other_codes
FROM ({_LATEST}) GROUP BY ALL
"""

_STRUCT = "struct_pack(" + ", ".join(f'"{f}" := "{f}"' for f in MEMBER_FIELDS) + ")"
_PAYLOAD = ", ".join(f'"{f}"' for f in MEMBER_FIELDS if f != "memberId")
_ORDER = "effective_date, received_at, delivery_id, line_no"

# Bronze keys wrapped with source file, line hash, layout labels and a fixed run stamp.
BRONZE_METADATA_SQL = FEED_BASE + """
SELECT l.delivery_id, l.line_no, u.file_name AS _source_file, sha256(l.value) AS _record_hash,
    json_extract_string(fl.layout_json, '$.clientName') AS _client_name,
    json_extract_string(fl.layout_json, '$.memberFileLayout[0].recordType') AS _record_type,
    1::BIGINT AS _run_id, TIMESTAMP '2025-01-01 00:00:00' AS _ingested_at
FROM lines l JOIN usable u USING (delivery_id) JOIN feed_layouts fl ON fl.layout_id = u.layout_id
"""

# First five rejected lines per validation status.
REJECT_EXAMPLES_SQL = FEED_BASE + """
SELECT validation_status, row_number() OVER (PARTITION BY validation_status ORDER BY delivery_id, line_no) AS rank,
    delivery_id, line_no
FROM verdicts WHERE reaction_type = 'Reject'
QUALIFY rank <= 5
"""

# Coverage ranges merged where they overlap or touch.
COVERAGE_SPANS_SQL = MEMBER_RECORDS_BASE + """,
ranges AS (
    SELECT DISTINCT client_name, "memberId", "effectiveDate" AS s, "terminationDate" AS e FROM records
    WHERE "effectiveDate" IS NOT NULL AND "terminationDate" IS NOT NULL AND "effectiveDate" <= "terminationDate"
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY client_name, "memberId" ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
    FROM ranges
),
grouped AS (
    SELECT *, sum(CASE WHEN prior_end IS NULL OR s > prior_end + 1 THEN 1 ELSE 0 END)
        OVER (PARTITION BY client_name, "memberId" ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS g
    FROM marked
)
SELECT client_name, "memberId", min(s) AS span_start, max(e) AS span_end FROM grouped GROUP BY client_name, "memberId", g
"""

# One row per member version.
MEMBER_HISTORY_SQL = MEMBER_RECORDS_BASE + f""",
ordered AS (
    SELECT *, {_STRUCT} AS cur,
        lag({_STRUCT}) OVER (PARTITION BY client_name, "memberId" ORDER BY {_ORDER}) AS prev
    FROM records
),
starts AS (SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT client_name, "memberId",
    CAST(row_number() OVER w AS INTEGER) AS version,
    effective_date AS valid_from, lead(effective_date) OVER w AS valid_to,
    delivery_id, line_no, {_PAYLOAD}
FROM starts
WINDOW w AS (PARTITION BY client_name, "memberId" ORDER BY {_ORDER})
"""

# Active members per plan at each month end of 2024-2025.
MONTHLY_ENROLLMENT_SQL = MEMBER_RECORDS_BASE + f""",
months AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(m)
),
current_at AS (
    SELECT m.month_end, r.* FROM months m JOIN records r ON r.effective_date <= m.month_end
    QUALIFY row_number() OVER (PARTITION BY m.month_end, r.client_name, r."memberId"
        ORDER BY r.effective_date DESC, r.received_at DESC, r.delivery_id DESC, r.line_no DESC) = 1
)
SELECT month_end, plan, count(*) AS active_members FROM current_at
WHERE "effectiveDate" <= month_end AND month_end <= "terminationDate"
GROUP BY ALL
"""

# Members per delivery that are new, changed or unchanged.
MEMBER_CHANGES_SQL = MEMBER_RECORDS_BASE + f""",
per_delivery AS (
    SELECT client_name, "memberId", delivery_id, max(effective_date) AS effective_date, max(received_at) AS received_at,
        arg_max({_STRUCT}, line_no) AS f
    FROM records GROUP BY client_name, "memberId", delivery_id
),
compared AS (
    SELECT *, lag(f) OVER (PARTITION BY client_name, "memberId" ORDER BY effective_date, received_at, delivery_id) AS prev
    FROM per_delivery
)
SELECT delivery_id, client_name, count(*) AS members,
    count(*) FILTER (WHERE prev IS NULL) AS new_members,
    count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM f) AS changed_members,
    count(*) FILTER (WHERE prev IS NOT NULL AND prev IS NOT DISTINCT FROM f) AS unchanged_members
FROM compared GROUP BY delivery_id, client_name
"""

# Kept lines with their fields as text, verdict columns removed.
KEPT_FIELDS_SQL = FEED_BASE + f""",
wide AS (
    SELECT delivery_id, line_no,
        {_WIDE}
    FROM cells GROUP BY delivery_id, line_no
)
SELECT w.* FROM wide w JOIN verdicts v USING (delivery_id, line_no) WHERE v.reaction_type <> 'Reject'
"""

# Files delivered again, and whether their lines equal the first delivery's.
RESENT_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, file_name, received_at FROM feed_deliveries),
ranked AS (
    SELECT delivery_id, file_name,
        first_value(delivery_id) OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) AS first_delivery_id
    FROM d
),
pairs AS (SELECT * FROM ranked WHERE delivery_id <> first_delivery_id),
mism AS (
    SELECT p.delivery_id, count(*) FILTER (WHERE a.value IS DISTINCT FROM b.value) AS n
    FROM pairs p
    JOIN (SELECT * FROM feed_lines) a ON a.delivery_id = p.delivery_id
    FULL OUTER JOIN (SELECT * FROM feed_lines) b ON b.delivery_id = p.first_delivery_id AND b.line_no = a.line_no
    GROUP BY p.delivery_id
)
SELECT p.delivery_id, p.file_name, p.first_delivery_id,
    coalesce(m.n, 0) = 0
      AND (SELECT count(*) FROM feed_lines l WHERE l.delivery_id = p.delivery_id)
        = (SELECT count(*) FROM feed_lines l WHERE l.delivery_id = p.first_delivery_id) AS same_lines
FROM pairs p LEFT JOIN mism m USING (delivery_id)
"""

# Deliveries received after a later-dated delivery of the same series.
OUT_OF_ORDER_SQL = """
WITH d AS (
    SELECT DISTINCT delivery_id, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS series, business_date, received_at
    FROM feed_deliveries WHERE business_date IS NOT NULL
)
SELECT a.delivery_id, a.series, a.business_date, a.received_at, count(*) AS overtaken_by
FROM d a JOIN d b ON a.series = b.series AND b.business_date > a.business_date AND b.received_at < a.received_at
GROUP BY ALL
"""

# Fields that changed per member and delivery.
FIELD_CHANGES_SQL = MEMBER_RECORDS_BASE + f""",
per_delivery AS (
    SELECT client_name, "memberId", delivery_id, max(effective_date) AS effective_date, max(received_at) AS received_at,
        arg_max({_STRUCT}, line_no) AS f
    FROM records GROUP BY client_name, "memberId", delivery_id
),
compared AS (
    SELECT *, lag(f) OVER (PARTITION BY client_name, "memberId" ORDER BY effective_date, received_at, delivery_id) AS prev
    FROM per_delivery
)
""" + "\nUNION ALL\n".join(
    f"""SELECT client_name, "memberId", delivery_id, '{f}' AS field FROM compared
WHERE prev IS NOT NULL AND prev."{f}" IS DISTINCT FROM f."{f}\""""
    for f in MEMBER_FIELDS
)

# Uncovered days between consecutive coverage spans.
COVERAGE_GAPS_SQL = COVERAGE_SPANS_SQL.replace(
    'SELECT client_name, "memberId", min(s) AS span_start, max(e) AS span_end FROM grouped GROUP BY client_name, "memberId", g',
    """, spans AS (
    SELECT client_name, "memberId", min(s) AS span_start, max(e) AS span_end FROM grouped GROUP BY client_name, "memberId", g
),
gaps AS (
    SELECT client_name, "memberId",
        lag(span_end) OVER (PARTITION BY client_name, "memberId" ORDER BY span_start) + 1 AS gap_start,
        span_start - 1 AS gap_end
    FROM spans
)
SELECT client_name, "memberId", gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days
FROM gaps WHERE gap_start IS NOT NULL""",
)

# One row per field of each valid layout, rule canonical, arguments unpacked.
LAYOUT_FIELDS_SQL = FEED_BASE + """
SELECT layout_id, CAST(field_order AS INTEGER) AS field_order, field, position, length, rule,
    CASE WHEN rule = 'list' THEN json_extract_string(vv, '$[*]') END AS list_values,
    CASE WHEN rule = 'checkStringLengthBounds' THEN (vv ->> 'min')::INTEGER END AS min_length,
    CASE WHEN rule = 'checkStringLengthBounds' THEN (vv ->> 'max')::INTEGER END AS max_length,
    CASE WHEN rule = 'regex' THEN vv ->> '$' END AS pattern,
    reaction_code, reaction_type,
    reaction_type = 'Reject Record' AND rule <> 'optional' AS rejects
FROM fields
"""

_EFFECTIVE_DATE = "coalesce(business_date, CAST(timezone('UTC', received_at) AS DATE))"
_NEWEST_FIRST = "effective_date DESC, received_at DESC, delivery_id DESC, line_no DESC"

# Per month end, sender and group: members billed then, and those now known to be covered.
RETROACTIVE_SQL = MEMBER_RECORDS_BASE + f""",
months AS (SELECT last_day(DATE '2024-01-01' + to_months(i::INTEGER)) AS month_end FROM range(24) t(i)),
known AS (
    SELECT * FROM months JOIN records ON effective_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, client_name, "memberId" ORDER BY {_NEWEST_FIRST}) = 1
),
billed AS (
    SELECT month_end, client_name, "memberId", "groupId", 1 AS b FROM known
    WHERE "effectiveDate" <= month_end AND month_end <= "terminationDate"
),
restated AS (
    SELECT month_end, client_name, "memberId", "groupId", 1 AS r FROM ({_LATEST})
    JOIN months ON "effectiveDate" <= month_end AND month_end <= "terminationDate"
)
SELECT month_end, client_name, "groupId", count(b) AS billed_members,
    count(*) FILTER (WHERE b IS NULL) AS added, count(*) FILTER (WHERE r IS NULL) AS removed, count(r) AS restated_members
FROM billed FULL JOIN restated USING (month_end, client_name, "memberId", "groupId")
GROUP BY ALL
"""

# Members whose last line was rejected, trailers aside, and the record still in use.
OPEN_REJECTS_SQL = MEMBER_RECORDS_BASE + f""",
sent AS (
    SELECT u.client_name, c.v AS "memberId", c.delivery_id, c.line_no, {_EFFECTIVE_DATE} AS effective_date, v.reaction_type,
        row_number() OVER (PARTITION BY u.client_name, c.v ORDER BY {_EFFECTIVE_DATE}, received_at, c.delivery_id, c.line_no) AS n
    FROM cells c JOIN verdicts v USING (delivery_id, line_no) JOIN lines l USING (delivery_id, line_no)
    JOIN usable u ON u.delivery_id = c.delivery_id
    WHERE c.field = 'memberId' AND c.v <> '' AND NOT starts_with(l.clean, 'TRL')
),
runs AS (
    SELECT client_name, "memberId", max(n) AS last, coalesce(max(n) FILTER (WHERE reaction_type <> 'Reject'), 0) AS accepted
    FROM sent GROUP BY ALL
),
reasons AS (
    SELECT delivery_id, line_no,
        list({{'field': field, 'rule': rule, 'reaction_code': reaction_code, 'reaction': reaction_type}} ORDER BY field_order) AS violations
    FROM judged_cells WHERE fails GROUP BY ALL
)
SELECT r.client_name, r."memberId", l.delivery_id, l.line_no, l.effective_date, f.effective_date AS open_since,
    x.violations, s.delivery_id AS used_delivery_id, s.effective_date AS used_date
FROM runs r
JOIN sent l ON l.client_name = r.client_name AND l."memberId" = r."memberId" AND l.n = r.last
JOIN sent f ON f.client_name = r.client_name AND f."memberId" = r."memberId" AND f.n = r.accepted + 1
JOIN reasons x ON x.delivery_id = l.delivery_id AND x.line_no = l.line_no
LEFT JOIN ({_LATEST}) s ON s.client_name = r.client_name AND s."memberId" = r."memberId"
WHERE r.accepted < r.last
"""

# Verdicts of every line under its own layout and under others that cut it alike.
LAYOUT_IMPACT_SQL = FEED_BASE + """,
places AS (SELECT layout_id, list((field, position, length) ORDER BY field) AS p FROM fields GROUP BY layout_id),
pairs AS (
    SELECT a.layout_id, b.layout_id AS candidate_layout_id FROM places a JOIN places b ON a.p = b.p AND a.layout_id <> b.layout_id
),
other_cells AS (
    SELECT l.delivery_id, l.line_no, p.candidate_layout_id, f.rule, f.reaction_type, f.vv, trim(substring(l.clean, f.position, f.length), ' ') AS v
    FROM lines l JOIN pairs p USING (layout_id) JOIN fields f ON f.layout_id = p.candidate_layout_id
),
others AS (
    SELECT delivery_id, line_no, candidate_layout_id,
        bool_or(reaction_type = 'Reject Record' AND rule <> 'optional' AND """ + FEED_BASE[FEED_BASE.index("CASE rule\n") : FEED_BASE.index(" AS fails\n")] + """) AS after
    FROM other_cells GROUP BY ALL
)
SELECT u.layout_id, o.candidate_layout_id, u.client_name, count(*) AS lines,
    count(*) FILTER (WHERE v.reaction_type = 'Reject') AS rejected,
    count(*) FILTER (WHERE o.after) AS candidate_rejected,
    count(*) FILTER (WHERE o.after AND v.reaction_type <> 'Reject') AS newly_rejected,
    count(*) FILTER (WHERE NOT o.after AND v.reaction_type = 'Reject') AS newly_accepted
FROM others o JOIN verdicts v USING (delivery_id, line_no) JOIN usable u USING (delivery_id)
GROUP BY ALL
"""

# Traits of current members who share theirs with at least four others.
COMMON_TRAITS_SQL = MEMBER_RECORDS_BASE + f"""
SELECT (year("dateOfBirth") // 10 * 10)::INTEGER AS birth_decade, "sexCode", relationship, country, plan
FROM ({_LATEST})
QUALIFY count(*) OVER (PARTITION BY birth_decade, "sexCode", relationship, country, plan) >= 5
"""

# Rejected lines with their text, file and reasons.
REJECTED_LINES_SQL = FEED_BASE + """,
reasons AS (
    SELECT delivery_id, line_no,
        list({'field': field, 'rule': rule, 'reaction_code': reaction_code, 'reaction': reaction_type} ORDER BY field_order) AS violations
    FROM judged_cells WHERE fails GROUP BY ALL
)
SELECT l.delivery_id, l.line_no, u.file_name, l.value, v.validation_status, r.violations
FROM lines l JOIN verdicts v USING (delivery_id, line_no) JOIN reasons r USING (delivery_id, line_no) JOIN usable u USING (delivery_id)
WHERE v.reaction_type = 'Reject'
"""

# Gold of the whole load under the compat policy, its dates as text: year 0000 is no year for most clients.
COMPAT_GOLD_SQL = COMPAT_VERDICTS_SQL + f""",
wide AS (
    SELECT delivery_id, line_no,
        {_WIDE}
    FROM cells GROUP BY delivery_id, line_no
)
SELECT w.* REPLACE (""" + ", ".join(
    f"CASE WHEN regexp_full_match(\"{f}\", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
    f"try_strptime(CASE WHEN substr(\"{f}\", 1, 4) = '0000' THEN '2000' || substr(\"{f}\", 5) ELSE \"{f}\" END, '%Y-%m-%d') IS NOT NULL "
    f"THEN \"{f}\" END AS \"{f}\""
    for f in DATE_FIELDS
) + """)
FROM wide w JOIN compat c USING (delivery_id, line_no)
WHERE c.validation_status = '' OR NOT c.last_rejects
"""
