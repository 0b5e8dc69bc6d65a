"""SQL statements of the job results, for checking the DataFrame jobs.

Each constant is one self-contained DuckDB query over the input tables
registered as views under their own names (``register_rows``,
``feed_lines``, ``feed_registry``, ``intake_forms``, ``alarm_history``,
``alert_keys``, ``dept_routes``).  The statements are written independently
of the DataFrame plans (repeat counts as window functions, top issues by
ranking, and so on), so agreement between the two is a real check.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-06-30 12:00:00'"

# White space as Python's str.strip() sees it.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(e: str) -> str:
    runs = r"'([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'"
    return (
        f"array_to_string(list_transform(regexp_extract_all({e}, {runs}, 1), "
        "lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '')"
    )


def _date(e: str) -> str:
    s = _strip(e)
    return f"coalesce(try_strptime({s}, '%m/%d/%Y'), try_strptime({s}, '%Y-%m-%d'))"


def _fields(e: str) -> str:
    return (
        f"list_transform(regexp_extract_all(',' || {e}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
        "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )


def _decision(e: str) -> str:
    return f"CASE WHEN {e} IS NULL THEN 'Pending' ELSE {_title(_strip(e))} END"


def _days(e: str, as_of: str = AS_OF) -> str:
    return f"coalesce(CAST(floor(date_diff('microsecond', {e}, {as_of}) / 86400000000.0) AS BIGINT), 0)"


def _label(e: str) -> str:
    return f"strftime({e}, '%d %b %Y')"


# Feed files matched to the registry, their layouts and their data rows.
_FEEDS = f"""
files AS (SELECT DISTINCT file_path FROM feed_lines),
matched AS (
  SELECT f.file_path, r.source_id, r.source_ord
  FROM files f JOIN feed_registry r ON starts_with(f.file_path, r.path)
  QUALIFY row_number() OVER (PARTITION BY f.file_path ORDER BY length(r.path) DESC, r.source_ord) = 1
),
heads AS (
  SELECT file_path, any_value(regexp_replace(line, '\\r$', '')) AS header
  FROM feed_lines WHERE line_no = 0 GROUP BY file_path
),
hf AS (
  SELECT m.*, h.header, CASE WHEN h.header IS NOT NULL THEN {_fields('h.header')} END AS fields
  FROM matched m LEFT JOIN heads h USING (file_path)
),
pos AS (
  SELECT *, coalesce(len(fields), 0) >= 3 AS usable,
    coalesce(nullif(coalesce(list_position(fields, 'Sr no'), 0), 0), nullif(coalesce(list_position(fields, 'SRNO'), 0), 0), 1) AS p_sr,
    coalesce(nullif(coalesce(list_position(fields, 'CTG RECD DATE'), 0), 0), 3) AS p_date,
    nullif(coalesce(list_position(list_transform(fields, lambda h: lower(h) = 'qa decision'), true), 0), 0) AS p_dec,
    coalesce(nullif(coalesce(list_position(list_transform(fields, lambda h: contains(lower(h), 'complaint') AND contains(lower(h), 'desc')), true), 0), 0),
             nullif(coalesce(list_position(fields, 'Complian'), 0), 0)) AS p_issue,
    nullif(coalesce(list_position(fields, 'Dept'), 0), 0) AS p_dept,
    nullif(coalesce(list_position(list_transform(fields, lambda h: contains(lower(h), 'corrective')), true), 0), 0) AS p_act,
    nullif(coalesce(list_position(list_transform(fields, lambda h: lower(h) = 'route cause analysis'), true), 0), 0) AS p_cause,
    nullif(coalesce(list_position(fields, 'Name'), 0), 0) AS p_name
  FROM hf
),
layouts AS (
  SELECT file_path, source_id, source_ord, usable, fields AS hfields,
    CASE WHEN usable THEN p_sr END AS i_sr, CASE WHEN usable THEN p_date END AS i_date,
    CASE WHEN usable THEN p_dec END AS i_dec, CASE WHEN usable THEN p_issue END AS i_issue,
    CASE WHEN usable THEN p_dept END AS i_dept, CASE WHEN usable THEN p_act END AS i_act,
    CASE WHEN usable THEN p_cause END AS i_cause, CASE WHEN usable THEN p_name END AS i_name
  FROM pos
),
feed_data AS (
  SELECT l.*, d.line_no, d.text, {_fields('d.text')} AS f
  FROM (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text FROM feed_lines WHERE line_no > 0) d
  JOIN layouts l USING (file_path)
  WHERE l.usable AND d.text <> ''
),
feed_rows AS (
  SELECT source_id, source_ord, file_path, line_no,
    nullif(f[i_sr], '') AS sr_no,
    {_date("nullif(f[i_date], '')")} AS registered_at,
    nullif(f[i_name], '') AS customer,
    CASE WHEN i_issue IS NULL THEN '' ELSE nullif(f[i_issue], '') END AS issue,
    CASE WHEN i_dept IS NULL THEN 'Unknown' ELSE nullif(f[i_dept], '') END AS dept,
    CASE WHEN i_dec IS NULL THEN 'Pending' ELSE nullif(f[i_dec], '') END AS decision_raw,
    nullif(f[i_cause], '') AS root_cause,
    nullif(f[i_act], '') AS corrective_action,
    i_act IS NOT NULL AS has_action_col
  FROM feed_data
)"""

_REGISTER = f"""
reg_rows AS (
  SELECT 'common' AS source_id, 0 AS source_ord, CAST(NULL AS VARCHAR) AS file_path,
    sr_no AS line_no, CAST(sr_no AS VARCHAR) AS sr_no, {_date('register_date')} AS registered_at,
    customer, issue, dept, qa_decision AS decision_raw, root_cause, corrective_action,
    true AS has_action_col
  FROM register_rows
)"""


def _enriched(source: str, as_of: str = AS_OF) -> str:
    return f"""
named AS (SELECT source_id, count(customer) AS named FROM {source} GROUP BY source_id),
filled AS (
  SELECT c.* REPLACE (CASE WHEN n.named = 0 THEN (CASE WHEN c.source_id = 'common' THEN '' ELSE c.source_id END) ELSE c.customer END AS customer)
  FROM {source} c JOIN named n USING (source_id)
),
e0 AS (
  SELECT *, {_decision('decision_raw')} AS decision, {_days('registered_at', as_of)} AS days_open,
    CASE WHEN customer IS NOT NULL AND issue IS NOT NULL
         THEN count(*) OVER (PARTITION BY source_id, customer, issue) END AS repeat_count
  FROM filled
),
enriched AS (
  SELECT *,
    corrective_action IS NULL AND lower(decision) NOT IN ('closed', 'accepted') AND days_open >= 2 AS is_overdue,
    lower(decision) = 'rejected' AS is_rejected,
    coalesce(repeat_count > 1, false) AS is_repeat,
    (corrective_action IS NULL AND lower(decision) NOT IN ('closed', 'accepted') AND days_open >= 2)
      OR lower(decision) = 'rejected' OR coalesce(repeat_count > 1, false) AS is_critical
  FROM e0
)"""


def enriched_at(as_of: str, all_sources: bool = True, received_until: str | None = None) -> str:
    """The ``WITH`` clause of the enriched complaints at clock value ``as_of``
    (a SQL timestamp literal), optionally only register rows received up to
    ``received_until``; follow it with a ``SELECT ... FROM enriched``."""
    reg = _REGISTER.strip()
    if received_until is not None:
        reg = reg.replace("FROM register_rows", f"FROM register_rows WHERE received_at <= {received_until}")
    if all_sources:
        return (
            "WITH " + _FEEDS.strip() + ",\n" + reg
            + ",\nall_rows AS (SELECT * FROM reg_rows UNION ALL BY NAME SELECT * FROM feed_rows),\n"
            + _enriched("all_rows", as_of).strip() + "\n"
        )
    return "WITH " + reg + ",\n" + _enriched("reg_rows", as_of).strip() + "\n"


ALL_SOURCES = (
    "WITH " + _FEEDS.strip() + ",\n" + _REGISTER.strip()
    + ",\nall_rows AS (SELECT * FROM reg_rows UNION ALL BY NAME SELECT * FROM feed_rows),\n"
    + _enriched("all_rows").strip() + "\n"
)
COMMON_ONLY = "WITH " + _REGISTER.strip() + ",\n" + _enriched("reg_rows").strip() + "\n"


def _score(n: str, a: str, o: str, r: str) -> str:
    raw = f"(CAST({a} AS DOUBLE) / {n} * 50 + (1 - CAST({o} AS DOUBLE) / {n}) * 30 + (1 - CAST({r} AS DOUBLE) / {n}) * 20)"
    return f"CASE WHEN {n} = 0 THEN 100 ELSE CAST(least(greatest(round_even({raw}, 0), 0), 100) AS INTEGER) END"


def _pct(part: str, total: str) -> str:
    return f"coalesce(CAST(round_even(CAST({part} AS DOUBLE) / nullif({total}, 0) * 100, 0) AS INTEGER), 0)"


def _top_issue(key: str) -> str:
    return f"""
ti AS (
  SELECT {key}, issue, count(*) AS n,
    min(struct_pack(o := source_ord, f := coalesce(file_path, ''), l := line_no)) AS first_at
  FROM enriched WHERE {key} IS NOT NULL AND issue IS NOT NULL GROUP BY {key}, issue
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY n DESC, first_at) = 1
)"""


ENRICH_COMPLAINTS_SQL = COMMON_ONLY + """
SELECT source_id, sr_no, registered_at, customer, issue, dept, decision, corrective_action,
  days_open, repeat_count, is_overdue, is_rejected, is_repeat, is_critical FROM enriched"""

LOADED_COMPLAINTS_SQL = ALL_SOURCES + """
SELECT source_id, source_ord, sr_no, registered_at, customer, issue, dept, decision,
  corrective_action, has_action_col, days_open, repeat_count, is_overdue, is_rejected,
  is_repeat, is_critical FROM enriched"""

DECISION_MAPPING_SQL = f"""
SELECT qa_decision, {_decision('qa_decision')} AS decision, count(*) AS rows
FROM register_rows GROUP BY qa_decision"""

DAYS_OPEN_SQL = f"""
SELECT sr_no, register_date, {_date('register_date')} AS registered_at,
  {_days(_date('register_date'))} AS days_open FROM register_rows"""

FILL_CUSTOMER_SQL = ALL_SOURCES + """
SELECT source_id, named, named = 0 AS filled,
  CASE WHEN named = 0 THEN (CASE WHEN source_id = 'common' THEN '' ELSE source_id END) END AS fill_value
FROM named"""

REPEAT_PAIRS_SQL = """
SELECT customer, issue, count(*) AS repeat_count, count(*) > 1 AS is_repeat
FROM register_rows WHERE customer IS NOT NULL AND issue IS NOT NULL GROUP BY customer, issue"""

FIRST_OF_REPEATS_SQL = COMMON_ONLY + """
SELECT customer, issue, CAST(sr_no AS BIGINT) AS sr_no, registered_at, dept, repeat_count
FROM enriched WHERE repeat_count > 1
QUALIFY row_number() OVER (PARTITION BY customer, issue ORDER BY line_no, registered_at NULLS LAST, dept NULLS LAST, days_open) = 1"""

COMPLAINT_LISTING_SQL = COMMON_ONLY + f"""
SELECT sr_no, customer, {_label('registered_at')} AS registered, issue, dept, decision, days_open,
  CASE WHEN is_repeat THEN 'Yes' ELSE 'No' END AS repeat,
  CASE WHEN is_overdue THEN 'Yes' ELSE 'No' END AS overdue
FROM enriched"""

SEVERITY_SQL = COMMON_ONLY + """
SELECT sr_no,
  CASE WHEN is_rejected OR is_overdue THEN 'high' WHEN is_repeat THEN 'medium' ELSE 'normal' END AS severity,
  days_open > 5 AS aged,
  CASE WHEN lower(decision) IN ('accepted', 'closed') THEN 'resolved'
       WHEN lower(decision) = 'rejected' THEN 'rejected' ELSE 'open' END AS status,
  CASE WHEN decision = '' THEN 'Pending' ELSE decision END AS shown_decision
FROM enriched"""

ALERT_KEY_SQL = COMMON_ONLY + """
SELECT sr_no, coalesce(customer, 'nan') || '|' || coalesce(issue, 'nan') || '|' || CAST(days_open AS VARCHAR) AS alert_key
FROM enriched"""

RECORD_KEY_SQL = COMMON_ONLY + """
SELECT sr_no, coalesce(source_id, 'nan') || '|' || coalesce(sr_no, 'nan') || '|' || coalesce(dept, 'nan') || '|'
  || CAST(days_open AS VARCHAR) AS alert_key
FROM enriched"""

QA_BROWSE_SQL = COMMON_ONLY + """
SELECT sr_no, customer, issue, dept, decision, days_open, is_critical FROM enriched
WHERE dept IN ('QA', 'Packing') AND decision IN ('Rejected', 'Pending') AND is_critical"""

BROWSED_ACCOUNT_SQL = ALL_SOURCES + f"""
SELECT sr_no, customer, {_label('registered_at')} AS registered, issue, dept, decision, days_open,
  CASE WHEN is_repeat THEN 'Yes' ELSE 'No' END AS repeat,
  CASE WHEN is_overdue THEN 'Yes' ELSE 'No' END AS overdue
FROM enriched WHERE source_id = 'HALVORSEN WEAVES AS' AND dept IN ('QA', 'Packing')
  AND decision IN ('Pending', 'Rejected')
  AND registered_at BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'"""

REPEAT_CHAINS_SQL = ALL_SOURCES + f""",
days AS (
  SELECT source_id, customer, issue, CAST(registered_at AS DATE) AS registered_on, count(*) AS complaints,
    bool_or(coalesce({_strip('corrective_action')} NOT IN ('', 'nan'), false)) AS acted
  FROM enriched WHERE is_repeat AND registered_at IS NOT NULL GROUP BY ALL
)
SELECT source_id, customer, issue, registered_on, complaints, lag(registered_on) OVER chain AS previous_on,
  registered_on - lag(registered_on) OVER chain AS gap_days, lag(acted) OVER chain AS previous_acted
FROM days WINDOW chain AS (PARTITION BY source_id, customer, issue ORDER BY registered_on)"""

CUSTOMER_SPELLINGS_SQL = """
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY customer, issue) AS by_name,
    count(*) OVER (PARTITION BY customer_code, issue) AS by_code
  FROM register_rows
), spelled AS (
  SELECT customer_code, customer, count(*) AS n FROM register_rows
  WHERE customer_code IS NOT NULL GROUP BY customer_code, customer
), ranked AS (
  SELECT customer_code, list(customer ORDER BY n DESC, customer) FILTER (WHERE customer IS NOT NULL) AS names
  FROM spelled GROUP BY customer_code HAVING count(*) > 1
)
SELECT customer_code, count(*) AS total, any_value(names)[1] AS preferred,
  list_sort(any_value(names)[2:]) AS others, count(*) FILTER (WHERE customer IS NULL) AS unnamed,
  count(*) FILTER (WHERE issue IS NOT NULL AND by_code > 1 AND (customer IS NULL OR by_name = 1)) AS hidden_repeats
FROM r JOIN ranked USING (customer_code) GROUP BY customer_code"""

MARCH_COMPLAINTS_SQL = COMMON_ONLY + """
SELECT sr_no, registered_at, customer, issue, dept, decision FROM enriched
WHERE registered_at BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'"""

ISSUE_REPORT_ROWS_SQL = COMMON_ONLY + """
SELECT sr_no, customer, issue, dept, decision, days_open FROM enriched
WHERE issue IN ('Holes', 'Shade variation')"""

CRITICAL_LIST_SQL = ALL_SOURCES + f"""
SELECT source_id, sr_no, customer, {_label('registered_at')} AS registered, issue, dept, decision, days_open
FROM enriched WHERE is_critical"""

OVERDUE_COMPLAINTS_SQL = ALL_SOURCES + """
SELECT source_id, sr_no, customer, issue, dept, registered_at, days_open FROM enriched WHERE is_overdue"""

OVERDUE_ATTACHMENT_SQL = COMMON_ONLY + """
SELECT customer, issue, dept, decision, days_open, corrective_action FROM enriched WHERE is_overdue"""

FACET_VALUES_SQL = COMMON_ONLY + """
SELECT DISTINCT facet, value FROM (
  SELECT 'dept' AS facet, dept AS value FROM enriched UNION ALL
  SELECT 'decision', decision FROM enriched UNION ALL
  SELECT 'customer', customer FROM enriched UNION ALL
  SELECT 'issue', issue FROM enriched) WHERE value IS NOT NULL"""

DEPARTMENT_SCORECARD_SQL = ALL_SOURCES + "," + _top_issue("dept").strip() + f""",
d AS (
  SELECT dept, count(*) AS total, count(*) FILTER (lower(decision) = 'accepted') AS accepted,
    count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_overdue) AS overdue,
    count(*) FILTER (is_repeat) AS repeats
  FROM enriched WHERE dept IS NOT NULL GROUP BY dept
)
SELECT d.dept, {_score('d.total', 'd.accepted', 'd.overdue', 'd.repeats')} AS score,
  CASE WHEN {_score('d.total', 'd.accepted', 'd.overdue', 'd.repeats')} >= 75 THEN 'Good'
       WHEN {_score('d.total', 'd.accepted', 'd.overdue', 'd.repeats')} >= 50 THEN 'Average' ELSE 'Poor' END AS band,
  d.total, d.accepted, d.rejected, d.overdue, d.repeats, ti.issue AS top_issue
FROM d LEFT JOIN ti USING (dept)"""

OVERVIEW_KPIS_SQL = ALL_SOURCES + """
SELECT count(*) AS total, count(*) FILTER (is_critical) AS critical, count(*) FILTER (is_rejected) AS rejected,
  count(*) FILTER (is_overdue) AS overdue, count(*) FILTER (is_repeat) AS repeats,
  count(*) FILTER (source_id = 'common' AND lower(decision) = 'closed') AS closed,
  count(*) FILTER (source_id = 'common' AND decision = 'Pending') AS pending
FROM enriched"""

ACTIVE_ALARM_COUNT_SQL = ALL_SOURCES + "SELECT count(*) FILTER (is_critical) AS alarms FROM enriched"

TOP_ISSUE_SQL = ALL_SOURCES + "," + _top_issue("dept").strip() + """
SELECT d.dept, ti.issue AS top_issue, coalesce(ti.n, 0) AS issue_rows
FROM (SELECT DISTINCT dept FROM enriched WHERE dept IS NOT NULL) d LEFT JOIN ti USING (dept)"""

DEPARTMENT_SUMMARY_SQL = ALL_SOURCES + "," + _top_issue("dept").strip() + """
SELECT d.dept, d.total, d.critical, d.critical = 0 AS all_clear, ti.issue AS top_issue
FROM (SELECT dept, count(*) AS total, count(*) FILTER (is_critical) AS critical
      FROM enriched WHERE dept IS NOT NULL GROUP BY dept) d LEFT JOIN ti USING (dept)"""

QUALITY_RATES_SQL = ALL_SOURCES + f""",
q AS (
  SELECT count(*) AS total, count(*) FILTER (lower(decision) = 'accepted') AS accepted,
    count(*) FILTER (lower(decision) = 'rejected') AS rejected,
    count(*) FILTER (lower(decision) = 'closed') AS closed,
    count(*) FILTER (lower(decision) = 'pending') AS pending, sum(days_open) AS age_sum
  FROM enriched
)
SELECT total, accepted, rejected, closed, pending, accepted + closed AS resolved,
  {_pct('accepted', 'total')} AS acceptance_pct, {_pct('rejected', 'total')} AS rejection_pct,
  {_pct('accepted + closed', 'total')} AS resolution_pct,
  coalesce(round_even(CAST(age_sum AS DOUBLE) * 10 / nullif(total, 0), 0) / 10, 0.0) AS mean_age
FROM q"""

QUALITY_SCORE_SQL = ALL_SOURCES + f""",
q AS (SELECT count(*) AS n, count(*) FILTER (lower(decision) = 'accepted') AS a,
        count(*) FILTER (is_overdue) AS o, count(*) FILTER (is_repeat) AS r FROM enriched)
SELECT {_score('n', 'a', 'o', 'r')} AS score, n FROM q"""

CUSTOMER_SUMMARY_SQL = ALL_SOURCES + "," + _top_issue("customer").strip() + f"""
SELECT c.customer, c.total, c.accepted, c.rejected, c.repeats, c.overdue,
  {_pct('c.accepted', 'c.total')} AS acceptance_pct, ti.issue AS top_issue
FROM (SELECT customer, count(*) AS total, count(*) FILTER (lower(decision) = 'accepted') AS accepted,
        count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_repeat) AS repeats,
        count(*) FILTER (is_overdue) AS overdue
      FROM enriched WHERE customer IS NOT NULL GROUP BY customer) c LEFT JOIN ti USING (customer)"""

ISSUE_RISK_SQL = ALL_SOURCES + """
SELECT issue, count(*) AS total, count(*) FILTER (is_rejected) AS rejected,
  count(*) FILTER (is_repeat) AS repeats, count(*) FILTER (is_overdue) AS overdue,
  CASE WHEN count(*) FILTER (is_rejected) > 2 OR count(*) FILTER (is_repeat) > 3 THEN 'High'
       WHEN count(*) FILTER (is_repeat) > 1 THEN 'Medium' ELSE 'Low' END AS risk
FROM enriched WHERE issue IS NOT NULL GROUP BY issue"""

SOURCE_QUALITY_SQL = ALL_SOURCES + f""",
s AS (SELECT source_id, count(*) AS total, count(*) FILTER (lower(decision) = 'accepted') AS accepted,
        count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_overdue) AS overdue,
        count(*) FILTER (is_repeat) AS repeats FROM enriched GROUP BY source_id)
SELECT source_id, total, accepted, rejected, overdue, repeats, {_pct('accepted', 'total')} AS acceptance_pct,
  {_score('total', 'accepted', 'overdue', 'repeats')} AS score FROM s"""

MONTHLY_TREND_SQL = ALL_SOURCES + f""",
m AS (SELECT strftime(registered_at, '%Y-%m') AS month, count(*) AS total,
        count(*) FILTER (lower(decision) = 'accepted') AS accepted, count(*) FILTER (is_rejected) AS rejected,
        count(*) FILTER (is_overdue) AS overdue, count(*) FILTER (is_repeat) AS repeats
      FROM enriched WHERE registered_at IS NOT NULL GROUP BY 1)
SELECT month, total, accepted, rejected, overdue, repeats,
  {_score('total', 'accepted', 'overdue', 'repeats')} AS score FROM m"""

AGING_BUCKETS_SQL = ALL_SOURCES + """
SELECT dept, count(*) AS open_rows,
  count(*) FILTER (days_open <= 2) AS upto_2,
  count(*) FILTER (days_open > 2 AND days_open <= 7) AS upto_7,
  count(*) FILTER (days_open > 7 AND days_open <= 30) AS upto_30,
  count(*) FILTER (days_open > 30) AS over_30,
  count(*) FILTER (is_overdue) AS overdue, max(days_open) AS oldest
FROM enriched WHERE dept IS NOT NULL AND lower(decision) NOT IN ('accepted', 'closed') GROUP BY dept"""

REGISTER_HEADLINES_SQL = COMMON_ONLY + """
SELECT count(*) AS received, count(*) AS total, count(*) FILTER (is_critical) AS critical,
  count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_overdue) AS overdue,
  count(*) FILTER (is_repeat) AS repeats
FROM enriched"""

QA_SELECTION_KPIS_SQL = COMMON_ONLY + """
SELECT count(*) AS total, count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_overdue) AS overdue,
  count(*) FILTER (is_repeat) AS repeats, count(*) FILTER (lower(decision) = 'accepted') AS accepted
FROM enriched WHERE dept = 'QA'"""

_ACCOUNTS = "('MERIDIAN DRAPERY LTD', 'KESTREL HOME BV', 'QUILLON INTÉRIEUR SA')"

ACCOUNT_ROWS_SQL = ALL_SOURCES + f"""
SELECT source_id, sr_no, customer, issue, dept, decision, days_open, is_critical
FROM enriched WHERE source_id IN {_ACCOUNTS}"""

ACCOUNT_REJECTED_KPIS_SQL = ALL_SOURCES + f"""
SELECT count(*) AS total, count(*) FILTER (is_critical) AS critical, count(*) FILTER (is_rejected) AS rejected,
  count(*) FILTER (is_overdue) AS overdue
FROM enriched WHERE source_id IN {_ACCOUNTS} AND is_rejected"""


def _weekly(where: str) -> str:
    return f"""
SELECT * FROM (
  SELECT 'issues' AS section, CAST(row_number() OVER (ORDER BY count(*) DESC, issue) AS INTEGER) AS rank,
    issue AS label, count(*) AS count FROM enriched WHERE issue IS NOT NULL {where} GROUP BY issue
) WHERE rank <= 5
UNION ALL SELECT * FROM (
  SELECT 'customers' AS section, CAST(row_number() OVER (ORDER BY count(*) DESC, customer) AS INTEGER) AS rank,
    customer AS label, count(*) AS count FROM enriched WHERE customer IS NOT NULL {where} GROUP BY customer
) WHERE rank <= 3
UNION ALL SELECT * FROM (
  SELECT 'departments' AS section, CAST(row_number() OVER (ORDER BY count(*) DESC, dept) AS INTEGER) AS rank,
    dept AS label, count(*) AS count FROM enriched WHERE dept IS NOT NULL AND is_rejected {where} GROUP BY dept
) WHERE rank <= 3"""


WEEKLY_STATS_SQL = ALL_SOURCES + _weekly("")
RECENT_WEEK_STATS_SQL = ALL_SOURCES + _weekly(
    "AND registered_at BETWEEN TIMESTAMP '2026-06-24 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'"
)

RANK_ISSUES_SQL = ALL_SOURCES + """
, t AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, issue) AS INTEGER) AS rank, issue AS label, count(*) AS count
  FROM enriched WHERE issue IS NOT NULL GROUP BY issue
  QUALIFY rank <= 5
)
SELECT rank, label, count,
  CAST(greatest(10, floor(CAST(count AS DOUBLE) / max(count) OVER () * 160)) AS INTEGER) AS bar FROM t"""

READ_COMMON_SQL = f"""
SELECT 'common' AS source_id, 'Common' AS source_kind, CAST(sr_no AS VARCHAR) AS sr_no, reference_no,
  {_date('register_date')} AS registered_at, country, customer_code, customer, product_hierarchy,
  CAST(try_strptime({_strip('billing_date')}, '%m/%d/%Y') AS DATE) AS billing_date, item, order_no,
  invoice_no, quantity, net_price, amount, issue, dept, qa_decision AS decision_raw, root_cause,
  corrective_action
FROM register_rows"""

FEED_LAYOUTS_SQL = "WITH " + _FEEDS.strip() + """
SELECT file_path, source_id, usable, hfields[i_sr] AS sr_no_header, hfields[i_date] AS date_header,
  hfields[i_dec] AS decision_header, hfields[i_issue] AS issue_header, hfields[i_dept] AS dept_header,
  hfields[i_act] AS action_header, hfields[i_cause] AS cause_header, hfields[i_name] AS name_header
FROM layouts"""

ACCOUNT_FEED_ROWS_SQL = "WITH " + _FEEDS.strip() + """
SELECT source_id, source_ord, file_path, line_no, sr_no, registered_at, customer, issue, dept,
  decision_raw, root_cause, corrective_action, has_action_col FROM feed_rows"""

FEED_STATUS_SQL = "WITH " + _FEEDS.strip() + """,
fc AS (SELECT r.source_id, count(DISTINCT f.file_path) AS files
       FROM feed_registry r LEFT JOIN files f ON starts_with(f.file_path, r.path) GROUP BY r.source_id),
uc AS (SELECT source_id, count(*) FILTER (usable) AS usable_files FROM layouts GROUP BY source_id),
rc AS (SELECT source_id, count(*) AS rows FROM feed_rows GROUP BY source_id)
SELECT r.source_id, r.source_ord, fc.files, coalesce(rc.rows, 0) AS rows,
  CASE WHEN fc.files = 0 THEN 'missing' WHEN coalesce(uc.usable_files, 0) = 0 THEN 'unusable' ELSE 'found' END AS status
FROM feed_registry r JOIN fc USING (source_id) LEFT JOIN uc USING (source_id) LEFT JOIN rc USING (source_id)"""

FEED_LINE_CHECKS_SQL = "WITH " + _FEEDS.strip() + f""",
d AS (
  SELECT l.file_path, l.usable, len(l.hfields) AS nh, l.i_date, x.text, x.text = '' AS blank,
    CASE WHEN x.text <> '' THEN {_fields('x.text')} END AS f
  FROM layouts l JOIN (SELECT file_path, regexp_replace(line, '\\r$', '') AS text FROM feed_lines WHERE line_no > 0) x
  USING (file_path)
)
SELECT l.file_path, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.blank, 0) AS blank,
  coalesce(c.short, 0) AS short, coalesce(c.repeated, 0) AS repeated, coalesce(c.bad_date, 0) AS bad_date
FROM layouts l LEFT JOIN (
  SELECT file_path, count(*) AS data_lines, count(*) FILTER (blank) AS blank,
    count(*) FILTER (NOT blank AND len(f) < nh) AS short,
    count(*) FILTER (NOT blank) - count(DISTINCT CASE WHEN NOT blank THEN text END) AS repeated,
    count(*) FILTER (NOT blank AND usable AND f[i_date] IS NOT NULL AND f[i_date] <> ''
                     AND {_date('f[i_date]')} IS NULL) AS bad_date
  FROM d GROUP BY file_path) c USING (file_path)"""

REGISTER_CHECKS_SQL = f"""
WITH p AS (SELECT *, {_date('register_date')} AS reg_at FROM register_rows)
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM register_rows)) AS repeated,
  count(*) FILTER (reg_at IS NULL) AS no_date,
  count(*) FILTER (reg_at > TIMESTAMP '2026-06-30 00:00:00') AS future_date,
  count(*) FILTER (customer IS NULL OR {_strip('customer')} = '') AS no_customer,
  count(*) FILTER (issue IS NULL OR {_strip('issue')} = '') AS no_issue,
  count(*) FILTER (dept IS NULL OR {_strip('dept')} = '') AS no_dept,
  count(*) FILTER (quantity < 0) AS negative_qty,
  count(*) FILTER (received_at > reg_at + INTERVAL 7 DAY) AS late
FROM p"""

_CANDIDATES = """
, cand AS (
  SELECT *, coalesce(customer, 'nan') || '|' || coalesce(issue, 'nan') || '|' || CAST(days_open AS VARCHAR) AS alert_key
  FROM enriched WHERE is_overdue AND dept IS NOT NULL
),
groups AS (
  SELECT dept, count(*) AS overdue_rows, count(DISTINCT alert_key) AS keys,
    count(DISTINCT alert_key) FILTER (alert_key NOT IN (SELECT alert_key FROM alert_keys)) AS new_keys
  FROM cand GROUP BY dept
)"""

ROUTE_ALARMS_SQL = ALL_SOURCES + """
SELECT d.dept, coalesce(r.recipient, o.recipient) AS recipient, r.recipient IS NULL AS by_default
FROM (SELECT DISTINCT dept FROM enriched WHERE is_overdue AND dept IS NOT NULL) d
LEFT JOIN dept_routes r ON r.dept = d.dept
LEFT JOIN (SELECT recipient FROM dept_routes WHERE dept = 'Other') o ON true"""

UNALERTED_GROUPS_SQL = ALL_SOURCES + _CANDIDATES + """
SELECT dept, overdue_rows, keys, new_keys, new_keys > 0 AS alarm FROM groups"""

ALARM_DIGEST_SQL = ALL_SOURCES + _CANDIDATES + f"""
SELECT dept, source_id, sr_no, customer, issue, {_label('registered_at')} AS registered, days_open
FROM cand WHERE dept IN (SELECT dept FROM groups WHERE new_keys > 0)"""

MERGED_ALERT_STATE_SQL = ALL_SOURCES + _CANDIDATES + """
SELECT alert_key, bool_and(is_new) AS is_new FROM (
  SELECT alert_key, false AS is_new FROM alert_keys
  UNION ALL SELECT alert_key, true FROM cand WHERE dept IN (SELECT dept FROM groups WHERE new_keys > 0)
) GROUP BY alert_key"""

ALARM_CHECK_SQL = ALL_SOURCES + _CANDIDATES + """
SELECT g.dept, g.overdue_rows AS complaints, coalesce(r.recipient, o.recipient) AS recipient
FROM groups g LEFT JOIN dept_routes r ON r.dept = g.dept
LEFT JOIN (SELECT recipient FROM dept_routes WHERE dept = 'Other') o ON true
WHERE g.new_keys > 0"""

RECORD_ALARM_CHECK_SQL = ALARM_CHECK_SQL.replace(
    "coalesce(customer, 'nan') || '|' || coalesce(issue, 'nan') || '|' || CAST(days_open AS VARCHAR) AS alert_key",
    "coalesce(source_id, 'nan') || '|' || coalesce(sr_no, 'nan') || '|' || coalesce(dept, 'nan') || '|' "
    "|| CAST(days_open AS VARCHAR) AS alert_key",
)

ALARM_LOG_SUMMARY_SQL = """
SELECT count(*) AS alarms, count(DISTINCT dept) AS departments, coalesce(sum(complaints), 0) AS complaints
FROM alarm_history"""

DEPARTMENT_ALARM_HISTORY_SQL = """
SELECT dept, count(DISTINCT run_id) AS runs, sum(complaints) AS complaints, min(logged_at) AS first_logged,
  max(logged_at) AS last_logged, count(DISTINCT recipient) AS recipients
FROM (SELECT DISTINCT * FROM alarm_history) GROUP BY dept"""

ALARM_LOG_SQL = "SELECT logged_at, dept, complaints, recipient, run_id FROM alarm_history"

ALERT_STATE_SQL = """
SELECT alert_key, min(alerted_at) AS first_alerted_at, count(DISTINCT run_id) AS runs
FROM alert_keys GROUP BY alert_key"""

_SHAPED = """
shaped AS (
  SELECT DISTINCT ON (submission_id) submission_id, source_id, country, customer_code, customer, item,
    CASE WHEN issue = 'Other (specify)' THEN coalesce(issue_other, '') ELSE issue END AS issue,
    CASE WHEN dept = 'Other (specify)' THEN coalesce(dept_other, '') ELSE dept END AS dept,
    registered_at, billing_date, quantity, net_price,
    CAST(NULL AS VARCHAR) AS decision_raw, CAST(NULL AS VARCHAR) AS root_cause,
    CAST(NULL AS VARCHAR) AS corrective_action
  FROM intake_forms ORDER BY submission_id
)"""

SHAPED_INTAKE_SQL = "WITH " + _SHAPED.strip() + " SELECT * FROM shaped"


def _blank(e: str) -> str:
    return f"({e} IS NULL OR {_strip(e)} = '')"


_VALIDATED = "WITH " + _FEEDS.strip() + ",\n" + _SHAPED.strip() + f""",
v AS (
  SELECT s.*, list_filter([
      CASE WHEN {_blank('customer')} THEN 'Customer Name is required.' END,
      CASE WHEN {_blank('item')} THEN 'Item Description is required.' END,
      CASE WHEN {_blank('issue')} THEN 'Complaint Description is required.' END,
      CASE WHEN {_blank('dept')} THEN 'Department is required.' END,
      CASE WHEN quantity < 0 THEN 'Delivery Qty must not be negative.' END,
      CASE WHEN net_price < 0 THEN 'Net Price must not be negative.' END,
      CASE WHEN NOT (source_id = 'common' OR source_id IN (SELECT source_id FROM matched))
           THEN 'Big customer file not found.' END], lambda x: x IS NOT NULL) AS errors
  FROM shaped s
),
acc AS (SELECT * FROM v WHERE len(errors) = 0),
common_serials AS (
  SELECT submission_id, CAST(coalesce((SELECT max(sr_no) FROM register_rows), 0)
    + row_number() OVER (ORDER BY submission_id) AS BIGINT) AS sr_no
  FROM acc WHERE source_id = 'common'
),
serials AS (
  SELECT l.source_id, d.f[coalesce(l.i_sr, 1)] AS serial
  FROM layouts l JOIN (SELECT file_path, {_fields("regexp_replace(line, '\\r$', '')")} AS f
                       FROM feed_lines WHERE line_no > 0) d USING (file_path)
),
bases AS (
  SELECT source_id, coalesce(max(TRY_CAST(nullif(regexp_extract(serial, '[0-9]+'), '') AS HUGEINT)), 0) AS base
  FROM serials GROUP BY source_id
),
account_serials AS (
  SELECT a.submission_id, a.source_id,
    'B' || CAST(coalesce(b.base, 0) + row_number() OVER (PARTITION BY a.source_id ORDER BY a.submission_id) AS VARCHAR) AS sr_no
  FROM acc a LEFT JOIN bases b USING (source_id) WHERE a.source_id <> 'common'
),
numbered AS (
  SELECT a.*, coalesce(CAST(c.sr_no AS VARCHAR), s.sr_no) AS sr_no
  FROM acc a LEFT JOIN common_serials c USING (submission_id) LEFT JOIN account_serials s USING (submission_id)
),
refs AS (
  SELECT *, CASE WHEN source_id = 'common'
    THEN 'CC/' || coalesce(country, '') || '/' || coalesce(replace(substr(customer, 1, 10), ' ', '_'), '') || '/PD/' || strftime(registered_at, '%d%m%Y') || '/' || sr_no
    ELSE 'CC/BE/' || replace(substr(source_id, 1, 10), ' ', '_') || '/PD/' || strftime(registered_at, '%d%m%Y') || '/' || sr_no END AS reference_no
  FROM numbered
)
"""

VALIDATED_INTAKE_SQL = _VALIDATED + "SELECT submission_id, source_id, errors, len(errors) = 0 AS accepted FROM v"
COMMON_SERIALS_SQL = _VALIDATED + "SELECT submission_id, sr_no FROM common_serials"
ACCOUNT_SERIALS_SQL = _VALIDATED + "SELECT submission_id, source_id, sr_no FROM account_serials"
REFERENCE_NUMBERS_SQL = _VALIDATED + "SELECT submission_id, reference_no FROM refs"
INTAKE_ERRORS_SQL = _VALIDATED + """
SELECT source_id, error, count(DISTINCT submission_id) AS submissions
FROM (SELECT source_id, submission_id, unnest(errors) AS error FROM v) GROUP BY source_id, error"""
REGISTERED_BATCH_SQL = _VALIDATED + """
SELECT v.submission_id, v.source_id, len(v.errors) = 0 AS accepted, v.errors, r.sr_no, r.reference_no,
  v.customer, v.issue, v.dept
FROM v LEFT JOIN refs r USING (submission_id)"""

# All complaints once the waiting submissions are registered.
_AFTER_INTAKE = _VALIDATED.rstrip() + ",\n" + _REGISTER.strip() + """,
new_rows AS (
  SELECT submission_id, source_id, sr_no, date_trunc('day', registered_at) AS registered_at, customer, issue, dept,
    decision_raw, root_cause, corrective_action, true AS has_action_col
  FROM refs
),
all_rows AS (
  SELECT * FROM reg_rows UNION ALL BY NAME SELECT * FROM feed_rows UNION ALL BY NAME SELECT * FROM new_rows
),
""" + _enriched("all_rows").strip() + "\n"

COMPLAINTS_AFTER_INTAKE_SQL = _AFTER_INTAKE + """
SELECT submission_id, source_id, sr_no, registered_at, customer, issue, dept, decision, days_open, repeat_count,
  is_overdue, is_rejected, is_repeat, is_critical FROM enriched"""

DAILY_OPERATIONS_SQL = _AFTER_INTAKE + f""",
alarmed AS (
  SELECT DISTINCT dept FROM enriched
  WHERE is_overdue AND dept IS NOT NULL AND coalesce(customer, 'nan') || '|' || coalesce(issue, 'nan') || '|' || days_open
    NOT IN (SELECT alert_key FROM alert_keys)
),
per_dept AS (
  SELECT dept, count(submission_id) AS registered, count(*) AS total, count(*) FILTER (is_critical) AS critical,
    count(*) FILTER (is_overdue) AS overdue, count(*) FILTER (lower(decision) = 'accepted') AS a,
    count(*) FILTER (is_repeat) AS r
  FROM enriched WHERE dept IS NOT NULL GROUP BY dept
)
SELECT dept, registered, total, critical, overdue, {_score('total', 'a', 'overdue', 'r')} AS score,
  dept IN (SELECT dept FROM alarmed) AS alarmed,
  CASE WHEN dept IN (SELECT dept FROM alarmed)
    THEN coalesce((SELECT recipient FROM dept_routes q WHERE q.dept = per_dept.dept),
                  (SELECT min(recipient) FROM dept_routes WHERE dept = 'Other')) END AS recipient
FROM per_dept"""

# File order with the tie-break for rows sharing one position.
_FILE_ORDER = (
    "source_ord, coalesce(file_path, ''), line_no, registered_at NULLS LAST, customer NULLS LAST, "
    "issue NULLS LAST, dept NULLS LAST, decision NULLS LAST, days_open NULLS LAST"
)

_ACTION_DONE = f"(corrective_action IS NOT NULL AND {_strip('corrective_action')} <> '' AND {_strip('corrective_action')} <> 'nan')"
_RESOLVED = "lower(decision) IN ('accepted', 'closed')"

TIMELINE_SQL = COMMON_ONLY + f"""
SELECT CAST(sr_no AS BIGINT) AS sr_no, 1 AS stage_no, 'Registered' AS stage,
  coalesce({_label('registered_at')}, '—') AS detail, true AS done, 'info' AS tone,
  CASE WHEN registered_at IS NOT NULL THEN days_open END AS days_ago FROM enriched
UNION ALL
SELECT CAST(sr_no AS BIGINT), 2, 'Corrective Action',
  CASE WHEN {_ACTION_DONE} THEN substr(corrective_action, 1, 40) ELSE 'Pending' END,
  {_ACTION_DONE}, CASE WHEN {_ACTION_DONE} THEN 'good' ELSE 'waiting' END, CAST(NULL AS BIGINT) FROM enriched
UNION ALL
SELECT CAST(sr_no AS BIGINT), 3, 'QA Decision', decision, lower(decision) NOT IN ('pending', 'nan', ''),
  CASE WHEN {_RESOLVED} THEN 'good' WHEN lower(decision) = 'rejected' THEN 'bad' ELSE 'waiting' END,
  CAST(NULL AS BIGINT) FROM enriched
UNION ALL
SELECT CAST(sr_no AS BIGINT), 4, 'Closed / Resolved', CASE WHEN {_RESOLVED} THEN 'Resolved' ELSE 'Open' END,
  {_RESOLVED}, CASE WHEN {_RESOLVED} THEN 'good' ELSE 'neutral' END, CAST(NULL AS BIGINT) FROM enriched"""

LOOKUP_SQL = ALL_SOURCES + f""",
req(source_id, sr_no) AS (VALUES ('common', '1000'), ('HALVORSEN WEAVES AS', 'B900'),
  ('CASA LUMEN S.R.L.', '860'), ('common', '0'))
SELECT e.source_id, e.sr_no, customer, issue, dept, decision, days_open, is_critical
FROM enriched e JOIN req USING (source_id, sr_no)
QUALIFY row_number() OVER (PARTITION BY e.source_id, e.sr_no ORDER BY {_FILE_ORDER}) = 1"""

CRITICAL_DETAILS_SQL = COMMON_ONLY + f""",
r AS (SELECT *, row_number() OVER (ORDER BY {_FILE_ORDER}) AS position FROM enriched WHERE is_critical)
SELECT CAST(position AS INTEGER) AS position, sr_no, customer, issue, dept,
  CASE WHEN {_RESOLVED} THEN 'resolved' WHEN lower(decision) = 'rejected' THEN 'rejected' ELSE 'open' END AS status,
  days_open, greatest((SELECT count(*) FROM r) - 12, 0) AS more
FROM r WHERE position <= 12"""

ALARM_FEED_SQL = ALL_SOURCES + f""",
firsts AS (
  SELECT * REPLACE (CAST(NULL AS VARCHAR) AS decision) FROM enriched
  WHERE source_id = 'common' AND repeat_count > 1
  QUALIFY row_number() OVER (PARTITION BY customer, issue
    ORDER BY line_no, registered_at NULLS LAST, dept NULLS LAST, days_open) = 1
),
sections AS (
  SELECT 'overdue_common' AS section, row_number() OVER (ORDER BY {_FILE_ORDER}) AS position, *
  FROM enriched WHERE source_id = 'common' AND is_overdue QUALIFY position <= 4
  UNION ALL BY NAME
  SELECT 'overdue_accounts' AS section, row_number() OVER (ORDER BY {_FILE_ORDER}) AS position, *
  FROM enriched WHERE source_id <> 'common' AND is_overdue QUALIFY position <= 2
  UNION ALL BY NAME
  SELECT 'rejected_common' AS section, row_number() OVER (ORDER BY {_FILE_ORDER}) AS position, *
  FROM enriched WHERE source_id = 'common' AND is_rejected QUALIFY position <= 3
  UNION ALL BY NAME
  SELECT 'repeat_common' AS section, row_number() OVER (ORDER BY {_FILE_ORDER}) AS position, *
  FROM firsts QUALIFY position <= 3
)
SELECT section, CAST(position AS INTEGER) AS position, source_id, sr_no, customer, issue, dept, days_open
FROM sections"""

_SINCE = "TIMESTAMP '2026-06-23 12:00:00'"

# The register's names are never all missing here, so no name is filled.
NEWLY_CRITICAL_SQL = f"""
WITH e AS (
  SELECT *, {_decision('qa_decision')} AS decision, {_date('register_date')} AS registered_at,
    received_at > {_SINCE} AS is_new,
    customer IS NOT NULL AND issue IS NOT NULL AND count(*) OVER (PARTITION BY customer, issue) > 1 AS repeat_now,
    customer IS NOT NULL AND issue IS NOT NULL
      AND count(*) FILTER (received_at <= {_SINCE}) OVER (PARTITION BY customer, issue) > 1 AS repeat_then
  FROM register_rows WHERE received_at <= {AS_OF}
),
f AS (
  SELECT *, {_days('registered_at')} AS days_open, lower(decision) = 'rejected' AS rejected,
    corrective_action IS NULL AND lower(decision) NOT IN ('closed', 'accepted') AS waits,
    {_days('registered_at', _SINCE)} AS days_then
  FROM e
)
SELECT CAST(sr_no AS VARCHAR) AS sr_no, customer, issue, dept, decision, days_open, is_new,
  list_filter([CASE WHEN rejected AND is_new THEN 'rejected' END,
    CASE WHEN waits AND days_open >= 2 AND (is_new OR days_then < 2) THEN 'overdue' END,
    CASE WHEN repeat_now AND (is_new OR NOT repeat_then) THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons
FROM f
WHERE (rejected OR (waits AND days_open >= 2) OR repeat_now)
  AND (is_new OR NOT (rejected OR (waits AND days_then >= 2) OR repeat_then))"""


def _top_list(name: str, column: str, k: int, bar: str = "") -> str:
    return f"""
{name} AS (
  SELECT source_id, list(struct_pack(rank := rank, label := {column}, count := n{bar}) ORDER BY rank) AS {name}
  FROM (SELECT *, max(n) OVER (PARTITION BY source_id) AS most FROM (
    SELECT source_id, {column}, count(*) AS n,
      CAST(row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank
    FROM enriched WHERE {column} IS NOT NULL {"AND is_rejected" if column == "dept" else ""} GROUP BY source_id, {column}))
  WHERE rank <= {k} GROUP BY source_id
)"""


SOURCE_REPORTS_SQL = ALL_SOURCES + f""",
kinds AS (
  SELECT *, unnest(list_filter(['weekly', CASE WHEN is_critical THEN 'critical' END, CASE WHEN is_rejected THEN 'rejected' END,
      CASE WHEN is_overdue THEN 'overdue' END, CASE WHEN is_repeat THEN 'repeat' END], lambda x: x IS NOT NULL)) AS kind,
    CASE WHEN {_RESOLVED} THEN 'resolved' WHEN lower(decision) = 'rejected' THEN 'rejected' ELSE 'open' END AS status
  FROM enriched
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, kind ORDER BY coalesce(file_path, ''), line_no, customer NULLS LAST,
    issue NULLS LAST, dept NULLS LAST, status, days_open) AS p FROM kinds
),
filled_kinds AS (
  SELECT source_id, kind, count(*) AS total, count(*) FILTER (is_critical) AS critical, count(*) FILTER (is_rejected) AS rejected,
    count(*) FILTER (is_overdue) AS overdue,
    list(struct_pack(customer := customer, issue := issue, dept := dept, status := status, days_open := days_open) ORDER BY p)
      FILTER (p <= 12) AS details
  FROM ranked GROUP BY source_id, kind
),
{_top_list('top_issues', 'issue', 5, ", bar := CAST(greatest(10, floor(n / most * 160)) AS INTEGER)").strip()},
{_top_list('top_customers', 'customer', 3).strip()},
{_top_list('worst_departments', 'dept', 3).strip()}
SELECT s.source_id, k.kind, coalesce(total, 0) AS total, coalesce(critical, 0) AS critical, coalesce(rejected, 0) AS rejected,
  coalesce(overdue, 0) AS overdue, coalesce(details, []) AS details, greatest(coalesce(total, 0) - 12, 0) AS more,
  CASE WHEN k.kind = 'weekly' THEN coalesce(top_issues, []) END AS top_issues,
  CASE WHEN k.kind = 'weekly' THEN coalesce(top_customers, []) END AS top_customers,
  CASE WHEN k.kind = 'weekly' THEN coalesce(worst_departments, []) END AS worst_departments
FROM (SELECT DISTINCT source_id FROM enriched) s
CROSS JOIN (SELECT unnest(['weekly', 'critical', 'rejected', 'overdue', 'repeat']) AS kind) k
LEFT JOIN filled_kinds f ON f.source_id = s.source_id AND f.kind = k.kind
LEFT JOIN top_issues i ON i.source_id = s.source_id
LEFT JOIN top_customers c ON c.source_id = s.source_id
LEFT JOIN worst_departments d ON d.source_id = s.source_id"""

ESCALATED_SQL = ALL_SOURCES + f""",
alarms AS (SELECT dept, run_id, min(logged_at) AS sent_at FROM alarm_history WHERE logged_at <= {AS_OF} GROUP BY dept, run_id),
covered AS (
  SELECT dept, registered_at, min(sent_at) AS first_alarm, count(*) AS alarms
  FROM (SELECT DISTINCT dept, registered_at FROM enriched WHERE is_overdue) d JOIN alarms a USING (dept)
  WHERE sent_at >= registered_at + INTERVAL 48 HOURS GROUP BY dept, registered_at
)
SELECT source_id, sr_no, customer, issue, dept, registered_at, days_open, first_alarm, alarms
FROM enriched JOIN covered USING (dept, registered_at) WHERE is_overdue AND first_alarm <= {AS_OF} - INTERVAL 72 HOURS"""

RESPONSE_TIMES_SQL = ALL_SOURCES + f""",
acts AS (
  SELECT dept, {_ACTION_DONE} AS acted, date_diff('day', CAST(registered_at AS DATE), CAST(try_strptime(
    regexp_extract(corrective_action, '(^|[^0-9])([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})($|[^0-9])', 2), '%m/%d/%Y') AS DATE)) AS d
  FROM enriched WHERE dept IS NOT NULL
),
days AS (SELECT *, CASE WHEN acted AND d >= 0 THEN d END AS n FROM acts)
SELECT dept, count(n) AS answered, count(*) FILTER (n <= 2) AS in_time, median(n) AS median_days, max(n) AS longest_days,
  count(*) FILTER (acted AND n IS NULL) AS undated, count(*) FILTER (acted IS NOT TRUE) AS unanswered
FROM days GROUP BY dept"""

# Statement of each job result, by job name.
STATEMENTS: dict[str, str] = {
    "enrich_complaints": ENRICH_COMPLAINTS_SQL,
    "complaints_after_intake": COMPLAINTS_AFTER_INTAKE_SQL,
    "daily_operations": DAILY_OPERATIONS_SQL,
    "newly_critical": NEWLY_CRITICAL_SQL,
    "escalate_unanswered": ESCALATED_SQL,
    "response_times": RESPONSE_TIMES_SQL,
    "source_reports": SOURCE_REPORTS_SQL,
    "normalize_decision": DECISION_MAPPING_SQL,
    "days_open": DAYS_OPEN_SQL,
    "fill_customer": FILL_CUSTOMER_SQL,
    "flag_repeats": REPEAT_PAIRS_SQL,
    "distinct_repeats": FIRST_OF_REPEATS_SQL,
    "complaint_listing": COMPLAINT_LISTING_SQL,
    "classify_severity": SEVERITY_SQL,
    "alert_key": ALERT_KEY_SQL,
    "alert_key_by_record": RECORD_KEY_SQL,
    "filter_complaints": QA_BROWSE_SQL,
    "browse_account": BROWSED_ACCOUNT_SQL,
    "repeat_chains": REPEAT_CHAINS_SQL,
    "customer_spellings": CUSTOMER_SPELLINGS_SQL,
    "filter_date_range": MARCH_COMPLAINTS_SQL,
    "select_report_rows": ISSUE_REPORT_ROWS_SQL,
    "critical_list": CRITICAL_LIST_SQL,
    "export_critical_list": CRITICAL_LIST_SQL,
    "overdue_complaints": OVERDUE_COMPLAINTS_SQL,
    "report_attachment": OVERDUE_ATTACHMENT_SQL,
    "facet_values": FACET_VALUES_SQL,
    "department_scorecard": DEPARTMENT_SCORECARD_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "active_alarm_count": ACTIVE_ALARM_COUNT_SQL,
    "top_issue": TOP_ISSUE_SQL,
    "department_summary": DEPARTMENT_SUMMARY_SQL,
    "quality_rates": QUALITY_RATES_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "issue_risk": ISSUE_RISK_SQL,
    "source_quality": SOURCE_QUALITY_SQL,
    "monthly_quality_trend": MONTHLY_TREND_SQL,
    "selection_kpis": QA_SELECTION_KPIS_SQL,
    "aging_buckets": AGING_BUCKETS_SQL,
    "streaming_overview_kpis": REGISTER_HEADLINES_SQL,
    "select_sources": ACCOUNT_ROWS_SQL,
    "report_kpis": ACCOUNT_REJECTED_KPIS_SQL,
    "weekly_stats": WEEKLY_STATS_SQL,
    "recent_week_stats": RECENT_WEEK_STATS_SQL,
    "rank_issues": RANK_ISSUES_SQL,
    "route_alarms": ROUTE_ALARMS_SQL,
    "unalerted_groups": UNALERTED_GROUPS_SQL,
    "alarm_digest": ALARM_DIGEST_SQL,
    "merge_alert_state": MERGED_ALERT_STATE_SQL,
    "alarm_check": ALARM_CHECK_SQL,
    "alarm_check_by_record": RECORD_ALARM_CHECK_SQL,
    "alarm_log_summary": ALARM_LOG_SUMMARY_SQL,
    "department_alarm_history": DEPARTMENT_ALARM_HISTORY_SQL,
    "read_alarm_log": ALARM_LOG_SQL,
    "read_alert_state": ALERT_STATE_SQL,
    "shape_intake": SHAPED_INTAKE_SQL,
    "validate_intake": VALIDATED_INTAKE_SQL,
    "assign_common_serials": COMMON_SERIALS_SQL,
    "assign_account_serials": ACCOUNT_SERIALS_SQL,
    "reference_number": REFERENCE_NUMBERS_SQL,
    "intake_error_summary": INTAKE_ERRORS_SQL,
    "register_complaints": REGISTERED_BATCH_SQL,
    "complaint_timeline": TIMELINE_SQL,
    "lookup_complaint": LOOKUP_SQL,
    "report_details": CRITICAL_DETAILS_SQL,
    "active_alarm_feed": ALARM_FEED_SQL,
}
