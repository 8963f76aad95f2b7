"""Reference SQL of the report's queries, for DuckDB over the input tables
registered as views under their own names.

Each ``*_SQL`` constant states, in plain SQL and independently of the Spark
operators, what one query returns; the tests run it in DuckDB and compare
the rows with the Spark job's.  The ``_CTE`` constants are shared building
blocks.
"""

CURRENT_SPOTS_CTE = """
current_spots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY loaded_at DESC) AS rn FROM spots)
  WHERE rn = 1
)"""

ORDER_TYPE_MAP_CTE = """
order_type_map AS (
  SELECT f.rate_flag, t.order_type
  FROM rate_flags f
  LEFT JOIN platforms p ON p.platform_code = f.platform_code
  LEFT JOIN order_types t ON t.order_type_code = f.order_type_code
  LEFT JOIN order_units u ON u.unit_code = f.unit_code
)"""

PARSED_REQUESTS_CTE = """
req AS (
  SELECT DISTINCT request_id, received_at, payload FROM report_requests
),
doc AS (
  SELECT request_id, received_at, payload, j, coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM req)
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(j, '$.year') END AS t_year,
    CASE WHEN is_object THEN json_type(j, '$.month') END AS t_month,
    CASE WHEN is_object THEN json_type(j, '$.advertiser') END AS t_adv,
    CASE WHEN is_object THEN json_type(j, '$.no_po') END AS t_po,
    CASE WHEN is_object THEN json_type(j, '$.type_order') END AS t_type,
    CASE WHEN is_object THEN json_type(j, '$.client') END AS t_client,
    CASE WHEN is_object THEN json_type(j, '$.cc') END AS t_cc,
    CASE WHEN is_object THEN json_extract_string(j, '$.year') END AS s_year,
    CASE WHEN is_object THEN json_extract_string(j, '$.month') END AS s_month,
    CASE WHEN is_object THEN json_extract_string(j, '$.advertiser') END AS s_adv,
    CASE WHEN is_object THEN json_extract_string(j, '$.no_po') END AS s_po,
    CASE WHEN is_object THEN json_extract_string(j, '$.type_order') END AS s_type,
    CASE WHEN is_object AND json_type(j, '$.client') = 'ARRAY'
         THEN list_bool_and(list_transform(json_extract(j, '$.client[*]'),
                                           lambda x: json_type(x) = 'VARCHAR')) END AS client_text,
    CASE WHEN is_object AND json_type(j, '$.cc') = 'ARRAY'
         THEN list_bool_and(list_transform(json_extract(j, '$.cc[*]'),
                                           lambda x: json_type(x) = 'VARCHAR')) END AS cc_text
  FROM doc
),
checks AS (
  SELECT *,
    s_year || '-' || CASE WHEN length(s_month) = 1 THEN '0' || s_month ELSE s_month END AS ym,
    CASE WHEN regexp_full_match(s_po, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
         THEN from_base64(s_po) END AS po_blob
  FROM fields
),
outcomes AS (
  SELECT *,
    CASE WHEN t_year IS NULL THEN 'missing' WHEN t_year <> 'VARCHAR' THEN 'wrong_type'
         WHEN NOT regexp_full_match(s_year, '[0-9]{4}') THEN 'unparsable' END AS c_year,
    CASE WHEN t_month IS NULL THEN 'missing' WHEN t_month <> 'VARCHAR' THEN 'wrong_type'
         WHEN NOT regexp_full_match(ym, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'unparsable' END AS c_month,
    CASE WHEN t_adv IS NULL THEN 'missing' WHEN t_adv <> 'VARCHAR' THEN 'wrong_type'
         WHEN NOT regexp_full_match(s_adv, '[0-9]+') OR TRY_CAST(s_adv AS BIGINT) IS NULL
         THEN 'unparsable' END AS c_adv,
    CASE WHEN t_po IS NULL THEN 'missing' WHEN t_po <> 'VARCHAR' THEN 'wrong_type'
         WHEN po_blob IS NULL OR NOT regexp_full_match(hex(po_blob), '([0-7][0-9A-F])*')
         THEN 'unparsable' END AS c_po,
    CASE WHEN t_type IS NULL THEN 'missing' WHEN t_type <> 'VARCHAR' THEN 'wrong_type' END AS c_type,
    CASE WHEN t_client IS NULL THEN 'missing'
         WHEN t_client <> 'ARRAY' OR NOT coalesce(client_text, true) THEN 'wrong_type' END AS c_client,
    CASE WHEN t_cc IS NULL THEN 'missing'
         WHEN t_cc <> 'ARRAY' OR NOT coalesce(cc_text, true) THEN 'wrong_type' END AS c_cc
  FROM checks
),
judged AS (
  SELECT *,
    CASE WHEN NOT is_object THEN NULL
         WHEN c_year IS NOT NULL THEN 'year' WHEN c_month IS NOT NULL THEN 'month'
         WHEN c_adv IS NOT NULL THEN 'advertiser' WHEN c_po IS NOT NULL THEN 'no_po'
         WHEN c_type IS NOT NULL THEN 'type_order' WHEN c_client IS NOT NULL THEN 'client'
         WHEN c_cc IS NOT NULL THEN 'cc' END AS bad_field,
    CASE WHEN NOT is_object THEN 'not_object'
         ELSE coalesce(c_year, c_month, c_adv, c_po, c_type, c_client, c_cc) END AS bad_reason
  FROM outcomes
),
parsed AS (
  SELECT request_id, received_at,
    CASE WHEN bad_reason IS NULL THEN CAST(strptime(ym || '-01', '%Y-%m-%d') AS DATE) END AS month_start,
    CASE WHEN bad_reason IS NULL THEN CAST(s_adv AS BIGINT) END AS advertiser_id,
    CASE WHEN bad_reason IS NULL THEN decode(po_blob) END AS po_no,
    CASE WHEN bad_reason IS NULL THEN s_type END AS order_type,
    CASE WHEN bad_reason IS NULL THEN CAST(json_extract_string(j, '$.client[*]') AS VARCHAR[]) END AS client,
    CASE WHEN bad_reason IS NULL THEN CAST(json_extract_string(j, '$.cc[*]') AS VARCHAR[]) END AS cc,
    bad_reason IS NULL AS is_valid
  FROM judged
),
valid_requests AS (
  SELECT request_id, month_start, advertiser_id, po_no, order_type FROM parsed WHERE is_valid
)"""

CAMPAIGN_ROWS_CTE = """
weighted AS (
  SELECT s.*, w.spot_30, s.tvr * w.spot_30 AS grp
  FROM current_spots s LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s
),
campaign_rows AS (
  SELECT CAST(date_trunc('month', w.air_date) AS DATE) AS month_start, w.advertiser_id, w.po_no,
         m.order_type, w.spot_id, w.air_date, w.brand_id, w.channel_id, w.banner_code, w.daypart,
         w.net, w.spot_30, w.grp, w.rate_flag, w.inventory_code
  FROM weighted w JOIN order_type_map m ON w.rate_flag IS NOT DISTINCT FROM m.rate_flag
  WHERE w.air_date IS NOT NULL AND w.advertiser_id IS NOT NULL AND w.po_no IS NOT NULL
    AND m.order_type IS NOT NULL
),
base AS (
  SELECT r.request_id, c.*
  FROM valid_requests r JOIN campaign_rows c
    ON c.month_start = r.month_start AND c.advertiser_id = r.advertiser_id
   AND c.po_no = r.po_no AND c.order_type = r.order_type
)"""

NAMES_CTE = """
dbrands AS (SELECT DISTINCT brand_id, brand_name FROM brands),
dprograms AS (SELECT DISTINCT program_key, program_name FROM programs),
brand_rev_x AS (
  SELECT b.request_id, d.brand_name, c.channel_name,
         sum(b.net) AS net_x, sum(b.spot_30) AS s30_x, sum(b.grp) AS grp_x
  FROM base b
  JOIN dbrands d ON b.brand_id IS NOT DISTINCT FROM d.brand_id
  JOIN channels c ON b.channel_id IS NOT DISTINCT FROM c.channel_id
  WHERE d.brand_name IS NOT NULL AND c.channel_name IS NOT NULL
  GROUP BY ALL
),
program_rev_x AS (
  SELECT b.request_id, d.program_name, c.channel_name,
         sum(b.net) AS net_x, sum(b.spot_30) AS s30_x, sum(b.grp) AS grp_x
  FROM base b
  JOIN dprograms d
    ON d.program_key = coalesce(CAST(b.channel_id AS VARCHAR), '') || '|' || coalesce(b.banner_code, '')
  JOIN channels c ON b.channel_id IS NOT DISTINCT FROM c.channel_id
  WHERE d.program_name IS NOT NULL AND c.channel_name IS NOT NULL
  GROUP BY ALL
),
ntc_flag_x AS (
  SELECT r.request_id, r.order_type, s.rate_flag, sum(s.net) AS ntc_x
  FROM valid_requests r JOIN current_spots s
    ON date_trunc('month', s.air_date) = r.month_start AND s.advertiser_id = r.advertiser_id
   AND s.po_no = r.po_no
  WHERE s.inventory_code = 'N'
  GROUP BY ALL
),
ntc_type_x AS (
  SELECT n.request_id, n.rate_flag, m.order_type, n.ntc_x
  FROM ntc_flag_x n JOIN order_type_map m ON n.rate_flag IS NOT DISTINCT FROM m.rate_flag
  WHERE m.order_type = n.order_type
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_REPORT = _with(CURRENT_SPOTS_CTE, ORDER_TYPE_MAP_CTE, PARSED_REQUESTS_CTE, CAMPAIGN_ROWS_CTE, NAMES_CTE)

SPOT_LOG_UPSERT_SQL = _with(CURRENT_SPOTS_CTE) + """
SELECT spot_id, air_date, advertiser_id, po_no, brand_id, channel_id, banner_code, daypart,
       rate_flag, duration_s, net, tvr, inventory_code, loaded_at
FROM current_spots"""

ORDER_TYPE_MAP_SQL = _with(ORDER_TYPE_MAP_CTE) + " SELECT rate_flag, order_type FROM order_type_map"

PARSE_REQUESTS_SQL = _with(PARSED_REQUESTS_CTE) + " SELECT * FROM parsed"

REQUEST_REJECTIONS_SQL = _with(PARSED_REQUESTS_CTE) + """
SELECT request_id, bad_field AS field, bad_reason AS reason FROM judged WHERE bad_reason IS NOT NULL"""

WEIGHTED_SPOTS_SQL = _with(CURRENT_SPOTS_CTE) + """
SELECT s.spot_id, s.duration_s, CAST(s.tvr AS DOUBLE) AS tvr, CAST(w.spot_30 AS DOUBLE) AS spot_30,
       CAST(s.tvr * w.spot_30 AS DOUBLE) AS grp
FROM current_spots s LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s"""

CAMPAIGN_ROWS_SQL = _with(CURRENT_SPOTS_CTE, ORDER_TYPE_MAP_CTE, PARSED_REQUESTS_CTE, CAMPAIGN_ROWS_CTE) + """
SELECT month_start, advertiser_id, po_no, order_type, spot_id, air_date, brand_id, channel_id,
       banner_code, daypart, net, CAST(spot_30 AS DOUBLE) AS spot_30, CAST(grp AS DOUBLE) AS grp
FROM campaign_rows"""

CAMPAIGN_SPOTS_SQL = _with(CURRENT_SPOTS_CTE, PARSED_REQUESTS_CTE) + """
SELECT r.request_id, s.spot_id, s.air_date, s.brand_id, s.channel_id, s.banner_code, s.daypart,
       s.rate_flag, s.duration_s, s.net, s.tvr, s.inventory_code
FROM valid_requests r JOIN current_spots s
  ON date_trunc('month', s.air_date) = r.month_start AND s.advertiser_id = r.advertiser_id
 AND s.po_no = r.po_no"""

DAILY_DELIVERY_SQL = _REPORT + """
SELECT request_id, strftime(air_date, '%d') AS day_of_month,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp
FROM base GROUP BY request_id, air_date"""

DAYPART_WEEKDAY_GRP_SQL = _REPORT + """
SELECT request_id, daypart,
       CASE daypart WHEN 'NPT(00-06)' THEN 1 WHEN 'NPT(06-18)' THEN 2 WHEN 'PT(18-22)' THEN 3
                    WHEN 'NPT(22-24)' THEN 4 ELSE 5 END AS daypart_order,
       upper(dayname(air_date)) AS weekday, CAST(isodow(air_date) AS INTEGER) AS weekday_order,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp
FROM base WHERE daypart IS NOT NULL GROUP BY ALL"""

BRAND_REVIEW_SQL = _REPORT + """
SELECT request_id, brand_name, channel_name,
       CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) AS net_m,
       CAST(coalesce(s30_x, 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(grp_x, 0) <> 0
            THEN CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) / CAST(grp_x AS DOUBLE) END AS cprp
FROM brand_rev_x"""

PROGRAM_REVIEW_SQL = _REPORT + """
SELECT request_id, program_name, channel_name,
       CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) AS net_m,
       CAST(coalesce(s30_x, 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(grp_x, 0) <> 0
            THEN CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) / CAST(grp_x AS DOUBLE) END AS cprp
FROM program_rev_x"""

NTC_BY_RATE_FLAG_SQL = _REPORT + """
SELECT request_id, rate_flag, CAST(ntc_x / 1000000 AS DOUBLE) AS ntc_net_m FROM ntc_flag_x"""

NTC_BY_ORDER_TYPE_SQL = _REPORT + """
SELECT request_id, rate_flag, order_type, CAST(ntc_x / 1000000 AS DOUBLE) AS ntc_net_m FROM ntc_type_x"""

CAMPAIGN_SUMMARY_SQL = _REPORT + """,
totals AS (
  SELECT r.request_id,
         (SELECT sum(net_x) FROM brand_rev_x b WHERE b.request_id = r.request_id) AS net_x,
         (SELECT sum(grp_x) FROM brand_rev_x b WHERE b.request_id = r.request_id) AS grp_x,
         (SELECT sum(ntc_x) FROM ntc_type_x n WHERE n.request_id = r.request_id) AS ntc_x
  FROM valid_requests r
)
SELECT request_id,
       CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) AS net_m,
       CAST(coalesce(ntc_x, 0) / 1000000 AS DOUBLE) AS ntc_net_m,
       CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(grp_x, 0) <> 0
            THEN CAST(coalesce(net_x, 0) / 1000000 AS DOUBLE) / CAST(grp_x AS DOUBLE) END AS cprp
FROM totals"""

ADVERTISER_LOOKUP_SQL = _with(PARSED_REQUESTS_CTE) + """
SELECT r.request_id, r.advertiser_id,
       EXISTS (SELECT 1 FROM advertisers a WHERE a.advertiser_id = r.advertiser_id) AS found,
       (SELECT min(a.advertiser_name) FROM advertisers a WHERE a.advertiser_id = r.advertiser_id)
         AS advertiser_name
FROM valid_requests r"""

REPORT_PERIODS_SQL = _with(CURRENT_SPOTS_CTE, PARSED_REQUESTS_CTE) + """
SELECT r.request_id, r.month_start, strftime(r.month_start, '%B %Y') AS period
FROM valid_requests r
WHERE r.month_start IN (SELECT CAST(date_trunc('month', air_date) AS DATE) FROM current_spots
                       WHERE air_date IS NOT NULL)"""

REQUEST_STATUS_SQL = _REPORT + """
SELECT p.request_id,
  CASE WHEN NOT p.is_valid THEN 'invalid_request'
       WHEN NOT EXISTS (SELECT 1 FROM advertisers a WHERE a.advertiser_id = p.advertiser_id)
         THEN 'unknown_advertiser'
       WHEN p.month_start NOT IN (SELECT CAST(date_trunc('month', air_date) AS DATE)
                                  FROM current_spots WHERE air_date IS NOT NULL) THEN 'no_period'
       WHEN NOT EXISTS (SELECT 1 FROM base b WHERE b.request_id = p.request_id) THEN 'no_spots'
       ELSE 'ok' END AS status
FROM parsed p"""

SALES_CONTACT_SQL = """
SELECT user_id, user_name FROM staff
WHERE active = 1 AND business_unit_id = 61 AND section_id IN (496, 513, 497)
  AND job_position IN ('HEAD', 'MNG')
ORDER BY user_id, user_name NULLS LAST LIMIT 1"""

DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand_id, brand_name FROM brands"

DISTINCT_PROGRAMS_SQL = "SELECT DISTINCT program_key, program_name FROM programs"

SPOT_QUARANTINE_SQL = """
SELECT spot_id, air_date, advertiser_id, po_no, loaded_at,
       CASE WHEN air_date IS NULL THEN 'missing_air_date'
            WHEN advertiser_id IS NULL THEN 'missing_advertiser' ELSE 'missing_po' END AS reason
FROM spots WHERE air_date IS NULL OR advertiser_id IS NULL OR po_no IS NULL"""

SPOT_PROGRAMS_SQL = _with(CURRENT_SPOTS_CTE) + """,
keyed AS (
  SELECT spot_id,
         coalesce(CAST(channel_id AS VARCHAR), '') || '|' || coalesce(banner_code, '') AS program_key
  FROM current_spots
)
SELECT k.spot_id, k.program_key, d.program_name
FROM keyed k LEFT JOIN (SELECT DISTINCT program_key, program_name FROM programs) d
  ON d.program_key = k.program_key"""

SPOT_CALENDAR_SQL = _with(CURRENT_SPOTS_CTE) + """
SELECT spot_id, air_date, CAST(date_trunc('month', air_date) AS DATE) AS month_start,
       strftime(air_date, '%d') AS day_of_month, upper(dayname(air_date)) AS weekday,
       CAST(isodow(air_date) AS INTEGER) AS weekday_order, daypart,
       CASE WHEN daypart IS NULL THEN NULL WHEN daypart = 'NPT(00-06)' THEN 1
            WHEN daypart = 'NPT(06-18)' THEN 2 WHEN daypart = 'PT(18-22)' THEN 3
            WHEN daypart = 'NPT(22-24)' THEN 4 ELSE 5 END AS daypart_order
FROM current_spots"""

REPEATED_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT request_id, received_at, payload FROM report_requests),
ranked AS (
  SELECT request_id, payload,
         first_value(request_id) OVER (PARTITION BY payload ORDER BY received_at, request_id)
           AS first_request_id
  FROM req
)
SELECT request_id, first_request_id FROM ranked WHERE request_id <> first_request_id"""

SPOT_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM spots),
agg AS (
  SELECT spot_id, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at,
         count(DISTINCT (air_date, advertiser_id, po_no, brand_id, channel_id, banner_code, daypart,
                         rate_flag, duration_s, net, tvr, inventory_code)) AS n_contents,
         arg_min_null(net, loaded_at) AS net0, arg_max_null(net, loaded_at) AS net1,
         arg_min_null(tvr, loaded_at) AS tvr0, arg_max_null(tvr, loaded_at) AS tvr1
  FROM v GROUP BY spot_id
)
SELECT spot_id, n_versions, first_loaded_at, last_loaded_at,
       CAST(net1 - net0 AS DECIMAL(19,2)) AS net_change, CAST(tvr1 - tvr0 AS DECIMAL(10,4)) AS tvr_change
FROM agg WHERE n_contents > 1"""

LATE_SPOT_RESTATEMENTS_SQL = """
WITH v AS (
  SELECT DISTINCT spot_id, loaded_at, air_date, advertiser_id, po_no, net FROM spots
  WHERE air_date IS NOT NULL
    AND loaded_at >= CAST(date_trunc('month', air_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMPTZ)
)
SELECT CAST(date_trunc('month', air_date) AS DATE) AS month_start, advertiser_id, po_no,
       count(*) AS n_late_versions, count(DISTINCT spot_id) AS n_spots,
       CAST(coalesce(sum(net), 0) / 1000000 AS DOUBLE) AS late_net_m
FROM v GROUP BY ALL"""

DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'advertisers' AS table_name, CAST(advertiser_id AS VARCHAR) AS key_value, count(*) AS n_rows,
       count(DISTINCT (advertiser_id, advertiser_name)) AS n_variants
FROM advertisers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'brands', CAST(brand_id AS VARCHAR), count(*), count(DISTINCT (brand_id, brand_name))
FROM brands GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'channels', CAST(channel_id AS VARCHAR), count(*),
       count(DISTINCT (channel_id, channel_name)) FROM channels GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'programs', program_key, count(*), count(DISTINCT (program_key, program_name))
FROM programs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'duration_weights', CAST(duration_s AS VARCHAR), count(*),
       count(DISTINCT (duration_s, spot_30)) FROM duration_weights GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'rate_flags', rate_flag, count(*),
       count(DISTINCT (rate_flag, platform_code, order_type_code, unit_code))
FROM rate_flags GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'platforms', platform_code, count(*), count(DISTINCT (platform_code, platform_group_id))
FROM platforms GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_types', order_type_code, count(*), count(DISTINCT (order_type_code, order_type))
FROM order_types GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_units', unit_code, count(*), count(DISTINCT (unit_code, unit_name))
FROM order_units GROUP BY 2 HAVING count(*) > 1"""

GRID_AXES_SQL = "WITH cells AS (" + DAYPART_WEEKDAY_GRP_SQL + """)
SELECT request_id,
  (SELECT string_agg(daypart, ',' ORDER BY daypart_order, daypart)
   FROM (SELECT DISTINCT daypart, daypart_order FROM cells c2 WHERE c2.request_id = c.request_id))
     AS dayparts,
  (SELECT string_agg(weekday, ',' ORDER BY weekday_order)
   FROM (SELECT DISTINCT weekday, weekday_order FROM cells c3 WHERE c3.request_id = c.request_id))
     AS weekdays
FROM (SELECT DISTINCT request_id FROM cells) c"""

DAYPART_GRID_SQL = "WITH cells AS (" + DAYPART_WEEKDAY_GRP_SQL + """)
SELECT request_id, daypart, daypart_order,
  max(grp) FILTER (WHERE weekday_order = 1) AS monday,
  max(grp) FILTER (WHERE weekday_order = 2) AS tuesday,
  max(grp) FILTER (WHERE weekday_order = 3) AS wednesday,
  max(grp) FILTER (WHERE weekday_order = 4) AS thursday,
  max(grp) FILTER (WHERE weekday_order = 5) AS friday,
  max(grp) FILTER (WHERE weekday_order = 6) AS saturday,
  max(grp) FILTER (WHERE weekday_order = 7) AS sunday
FROM cells GROUP BY request_id, daypart, daypart_order"""


def _display(review_sql: str, name: str) -> str:
    return "WITH r AS (" + review_sql + f""")
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY {name}, channel_name) AS INTEGER) AS row_no,
       {name}, channel_name,
       printf('%.0f', net_m) AS net, printf('%.0f', spots_30) AS spots, printf('%.0f', grp) AS grp,
       CASE WHEN cprp IS NOT NULL THEN printf('%.0f', cprp)
            WHEN net_m > 0 THEN 'inf' WHEN net_m < 0 THEN '-inf' ELSE 'nan' END AS cprp
FROM r"""


BRAND_REVIEW_DISPLAY_SQL = _display(BRAND_REVIEW_SQL, "brand_name")
PROGRAM_REVIEW_DISPLAY_SQL = _display(PROGRAM_REVIEW_SQL, "program_name")

DELIVERY_MANIFEST_SQL = _with(CURRENT_SPOTS_CTE, PARSED_REQUESTS_CTE) + """,
contact AS (""" + SALES_CONTACT_SQL + """)
SELECT p.request_id, 'Report Postbuy ' || strftime(p.month_start, '%B %Y') AS subject,
       array_to_string(p.client, ',') AS to_list, array_to_string(p.cc, ',') AS cc_list,
       array_to_string(list_concat(p.client, p.cc), ',') AS recipients,
       (SELECT user_name FROM contact) AS greeting_name
FROM parsed p
WHERE p.is_valid AND p.month_start IN (SELECT CAST(date_trunc('month', air_date) AS DATE)
                                       FROM current_spots WHERE air_date IS NOT NULL)"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "spot_log_upsert": SPOT_LOG_UPSERT_SQL,
    "order_type_map": ORDER_TYPE_MAP_SQL,
    "parse_requests": PARSE_REQUESTS_SQL,
    "request_rejections": REQUEST_REJECTIONS_SQL,
    "weighted_spots": WEIGHTED_SPOTS_SQL,
    "campaign_rows": CAMPAIGN_ROWS_SQL,
    "campaign_spots": CAMPAIGN_SPOTS_SQL,
    "daily_delivery": DAILY_DELIVERY_SQL,
    "daypart_weekday_grp": DAYPART_WEEKDAY_GRP_SQL,
    "daypart_grid": DAYPART_GRID_SQL,
    "grid_axes": GRID_AXES_SQL,
    "brand_review": BRAND_REVIEW_SQL,
    "program_review": PROGRAM_REVIEW_SQL,
    "brand_review_display": BRAND_REVIEW_DISPLAY_SQL,
    "program_review_display": PROGRAM_REVIEW_DISPLAY_SQL,
    "ntc_by_rate_flag": NTC_BY_RATE_FLAG_SQL,
    "ntc_by_order_type": NTC_BY_ORDER_TYPE_SQL,
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
    "advertiser_lookup": ADVERTISER_LOOKUP_SQL,
    "report_periods": REPORT_PERIODS_SQL,
    "request_status": REQUEST_STATUS_SQL,
    "sales_contact": SALES_CONTACT_SQL,
    "distinct_brands": DISTINCT_BRANDS_SQL,
    "distinct_programs": DISTINCT_PROGRAMS_SQL,
    "spot_quarantine": SPOT_QUARANTINE_SQL,
    "spot_programs": SPOT_PROGRAMS_SQL,
    "spot_calendar": SPOT_CALENDAR_SQL,
    "repeated_requests": REPEATED_REQUESTS_SQL,
    "spot_corrections": SPOT_CORRECTIONS_SQL,
    "late_spot_restatements": LATE_SPOT_RESTATEMENTS_SQL,
    "duplicate_lookup_keys": DUPLICATE_LOOKUP_KEYS_SQL,
    "delivery_manifest": DELIVERY_MANIFEST_SQL,
}

_ROWS = _with(CURRENT_SPOTS_CTE, ORDER_TYPE_MAP_CTE, PARSED_REQUESTS_CTE, CAMPAIGN_ROWS_CTE)

MONTHLY_CHANNEL_DELIVERY_SQL = _ROWS + """
SELECT month_start, channel_id, order_type, count(DISTINCT spot_id) AS n_spots,
       CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000 AS net_m,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(sum(grp), 0) <> 0
            THEN (CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000) / CAST(sum(grp) AS DOUBLE) END AS cprp
FROM campaign_rows GROUP BY ALL"""

ADVERTISER_MONTHLY_DELIVERY_SQL = _ROWS + """
SELECT month_start, advertiser_id, order_type, count(DISTINCT po_no) AS n_pos,
       count(DISTINCT spot_id) AS n_spots,
       CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000 AS net_m,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(sum(grp), 0) <> 0
            THEN (CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000) / CAST(sum(grp) AS DOUBLE) END AS cprp
FROM campaign_rows GROUP BY ALL"""

DELIVERY_TOTALS_SQL = _ROWS + """
SELECT CASE WHEN grouping(po_no) = 0 AND grouping(brand_id) = 0 THEN 'campaign_brand'
            WHEN grouping(po_no) = 0 AND grouping(channel_id) = 0 THEN 'campaign_channel'
            WHEN grouping(po_no) = 0 THEN 'campaign'
            WHEN grouping(advertiser_id) = 0 THEN 'advertiser'
            WHEN grouping(channel_id) = 0 THEN 'channel'
            WHEN grouping(order_type) = 0 THEN 'order_type' ELSE 'month' END AS level,
       month_start, advertiser_id, po_no, order_type, brand_id, channel_id,
       CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000 AS net_m,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(sum(grp), 0) <> 0
            THEN (CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000) / CAST(sum(grp) AS DOUBLE) END AS cprp
FROM campaign_rows
GROUP BY GROUPING SETS ((month_start, advertiser_id, po_no, order_type, brand_id),
                        (month_start, advertiser_id, po_no, order_type, channel_id),
                        (month_start, advertiser_id, po_no, order_type),
                        (month_start, advertiser_id), (month_start, channel_id), (month_start, order_type),
                        (month_start))"""

CHANNEL_DAYPART_WEEKDAY_GRP_SQL = _ROWS + """
SELECT month_start, channel_id, daypart,
       CASE daypart WHEN 'NPT(00-06)' THEN 1 WHEN 'NPT(06-18)' THEN 2 WHEN 'PT(18-22)' THEN 3
                    WHEN 'NPT(22-24)' THEN 4 ELSE 5 END AS daypart_order,
       CAST(isodow(air_date) AS INTEGER) AS weekday_order,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp
FROM campaign_rows WHERE daypart IS NOT NULL AND channel_id IS NOT NULL GROUP BY ALL"""

ALL_CAMPAIGN_DAILY_DELIVERY_SQL = _ROWS + """
SELECT month_start, advertiser_id, po_no, order_type, air_date,
       CAST(coalesce(sum(spot_30), 0) AS DOUBLE) AS spots_30,
       CAST(coalesce(sum(grp), 0) AS DOUBLE) AS grp
FROM campaign_rows GROUP BY ALL"""

CAMPAIGN_CUMULATIVE_GRP_SQL = _ROWS + """,
daily AS (
  SELECT month_start, advertiser_id, po_no, order_type, air_date,
         coalesce(sum(grp), 0) AS g, coalesce(sum(spot_30), 0) AS s
  FROM campaign_rows GROUP BY ALL
)
SELECT month_start, advertiser_id, po_no, order_type, air_date,
       CAST(g AS DOUBLE) AS day_grp, CAST(s AS DOUBLE) AS day_spots_30,
       CAST(sum(g) OVER w AS DOUBLE) AS cum_grp, CAST(sum(s) OVER w AS DOUBLE) AS cum_spots_30
FROM daily
WINDOW w AS (PARTITION BY month_start, advertiser_id, po_no, order_type ORDER BY air_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CAMPAIGN_PACING_SQL = _ROWS + """,
plans AS (
  SELECT plan_month AS month_start, advertiser_id, po_no, order_type,
         coalesce(sum(planned_grp), 0) AS pg, coalesce(sum(planned_net), 0) AS pn
  FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY saved_at DESC) AS v FROM campaign_plans)
  WHERE v = 1 AND advertiser_id IS NOT NULL AND po_no IS NOT NULL AND order_type IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(month_start AS TIMESTAMP), CAST(last_day(month_start) AS TIMESTAMP),
                                        INTERVAL 1 DAY)) AS DATE) AS air_date
  FROM plans
),
delivered AS (
  SELECT d.month_start, d.advertiser_id, d.po_no, d.order_type, d.air_date, any_value(d.pg) AS pg,
         any_value(d.pn) AS pn, coalesce(sum(r.grp), 0) AS g, coalesce(sum(r.net), 0) AS n
  FROM days d LEFT JOIN campaign_rows r
    ON r.month_start = d.month_start AND r.advertiser_id = d.advertiser_id AND r.po_no = d.po_no
   AND r.order_type = d.order_type AND r.air_date <= d.air_date
  GROUP BY ALL
)
SELECT month_start, advertiser_id, po_no, order_type, air_date,
       CAST(pg AS DOUBLE) * (day(air_date) / day(last_day(air_date))) AS planned_grp, CAST(g AS DOUBLE) AS grp,
       CASE WHEN pg <> 0 THEN CAST(g AS DOUBLE) / (CAST(pg AS DOUBLE) * (day(air_date) / day(last_day(air_date)))) END
         AS grp_pace,
       CAST(pn AS DOUBLE) / 1000000 * (day(air_date) / day(last_day(air_date))) AS planned_net_m,
       CAST(n AS DOUBLE) / 1000000 AS net_m
FROM delivered"""

CAMPAIGN_FLIGHTS_SQL = _ROWS + """,
daily AS (
  SELECT month_start, advertiser_id, po_no, order_type, air_date,
         sum(grp) AS g, sum(spot_30) AS s
  FROM campaign_rows GROUP BY ALL
),
runs AS (
  SELECT *, air_date - CAST(row_number() OVER (PARTITION BY month_start, advertiser_id, po_no, order_type
                                               ORDER BY air_date) AS INTEGER) AS run
  FROM daily
)
SELECT month_start, advertiser_id, po_no, order_type, min(air_date) AS flight_start,
       max(air_date) AS flight_end, CAST(count(*) AS INTEGER) AS n_days,
       CAST(coalesce(sum(g), 0) AS DOUBLE) AS grp, CAST(coalesce(sum(s), 0) AS DOUBLE) AS spots_30
FROM runs GROUP BY month_start, advertiser_id, po_no, order_type, run"""

TOP_PROGRAMS_PER_CHANNEL_SQL = _with(CURRENT_SPOTS_CTE) + """,
named AS (
  SELECT CAST(date_trunc('month', s.air_date) AS DATE) AS month_start, s.channel_id, d.program_name,
         s.tvr * w.spot_30 AS grp
  FROM current_spots s
  LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s
  JOIN (SELECT DISTINCT program_key, program_name FROM programs) d
    ON d.program_key = coalesce(CAST(s.channel_id AS VARCHAR), '') || '|' || coalesce(s.banner_code, '')
  WHERE s.air_date IS NOT NULL AND s.channel_id IS NOT NULL AND d.program_name IS NOT NULL
),
totals AS (
  SELECT month_start, channel_id, program_name, coalesce(sum(grp), 0) AS g FROM named GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start, channel_id ORDER BY g DESC, program_name)
                 AS INTEGER) AS rank
  FROM totals
)
SELECT month_start, channel_id, rank, program_name, CAST(g AS DOUBLE) AS grp FROM ranked WHERE rank <= 10"""

SHARE_OF_VOICE_SQL = _with(CURRENT_SPOTS_CTE) + """,
adv AS (
  SELECT CAST(date_trunc('month', s.air_date) AS DATE) AS month_start, s.channel_id, s.advertiser_id,
         coalesce(sum(s.tvr * w.spot_30), 0) AS g
  FROM current_spots s
  LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s
  WHERE s.air_date IS NOT NULL AND s.channel_id IS NOT NULL AND s.advertiser_id IS NOT NULL
  GROUP BY ALL
),
chan AS (SELECT month_start, channel_id, sum(g) AS cg FROM adv GROUP BY ALL)
SELECT a.month_start, a.channel_id, a.advertiser_id, CAST(a.g AS DOUBLE) AS advertiser_grp,
       CAST(c.cg AS DOUBLE) AS channel_grp,
       CASE WHEN c.cg <> 0 THEN CAST(a.g AS DOUBLE) / CAST(c.cg AS DOUBLE) END AS share
FROM adv a JOIN chan c USING (month_start, channel_id)"""

ADVERTISER_MONTH_OVER_MONTH_SQL = _with(CURRENT_SPOTS_CTE) + """,
m AS (
  SELECT s.advertiser_id, CAST(date_trunc('month', s.air_date) AS DATE) AS month_start,
         coalesce(sum(s.net), 0) AS n, coalesce(sum(s.tvr * w.spot_30), 0) AS g
  FROM current_spots s
  LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s
  WHERE s.air_date IS NOT NULL AND s.advertiser_id IS NOT NULL
  GROUP BY ALL
)
SELECT a.advertiser_id, a.month_start, CAST(a.n AS DOUBLE) / 1000000 AS net_m, CAST(a.g AS DOUBLE) AS grp,
       CAST(p.n AS DOUBLE) / 1000000 AS prev_net_m, CAST(p.g AS DOUBLE) AS prev_grp,
       CASE WHEN p.g <> 0 THEN CAST(a.g AS DOUBLE) / CAST(p.g AS DOUBLE) - 1 END AS grp_change
FROM m a LEFT JOIN m p
  ON p.advertiser_id = a.advertiser_id AND p.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)"""

PO_VARIANTS_SQL = _with(CURRENT_SPOTS_CTE) + """,
per_po AS (
  SELECT CAST(date_trunc('month', air_date) AS DATE) AS month_start, advertiser_id, po_no,
         upper(regexp_replace(po_no, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS n_spots
  FROM current_spots
  WHERE air_date IS NOT NULL AND advertiser_id IS NOT NULL AND po_no IS NOT NULL
  GROUP BY ALL
),
v AS (SELECT month_start, advertiser_id, canonical, count(*) AS n_variants FROM per_po GROUP BY ALL)
SELECT p.month_start, p.advertiser_id, p.po_no, p.canonical, p.n_spots, v.n_variants
FROM per_po p JOIN v USING (month_start, advertiser_id, canonical) WHERE v.n_variants > 1"""

_ALL_REVIEWS = _ROWS + """,
dbrands AS (SELECT DISTINCT brand_id, brand_name FROM brands),
dprograms AS (SELECT DISTINCT program_key, program_name FROM programs),
brand_all AS (
  SELECT r.month_start, r.advertiser_id, r.po_no, r.order_type, d.brand_name, c.channel_name,
         sum(r.net) AS net_x, sum(r.spot_30) AS s30_x, sum(r.grp) AS grp_x
  FROM campaign_rows r
  JOIN dbrands d ON r.brand_id IS NOT DISTINCT FROM d.brand_id
  JOIN channels c ON r.channel_id IS NOT DISTINCT FROM c.channel_id
  WHERE d.brand_name IS NOT NULL AND c.channel_name IS NOT NULL
  GROUP BY ALL
),
program_all AS (
  SELECT r.month_start, r.advertiser_id, r.po_no, r.order_type, d.program_name, c.channel_name,
         sum(r.net) AS net_x, sum(r.spot_30) AS s30_x, sum(r.grp) AS grp_x
  FROM campaign_rows r
  JOIN dprograms d
    ON d.program_key = coalesce(CAST(r.channel_id AS VARCHAR), '') || '|' || coalesce(r.banner_code, '')
  JOIN channels c ON r.channel_id IS NOT DISTINCT FROM c.channel_id
  WHERE d.program_name IS NOT NULL AND c.channel_name IS NOT NULL
  GROUP BY ALL
),
ntc_all AS (
  SELECT n.month_start, n.advertiser_id, n.po_no, m.order_type, sum(n.ntc_x) AS ntc_x
  FROM (SELECT CAST(date_trunc('month', air_date) AS DATE) AS month_start, advertiser_id, po_no,
               rate_flag, sum(net) AS ntc_x
        FROM current_spots
        WHERE inventory_code = 'N' AND air_date IS NOT NULL AND advertiser_id IS NOT NULL
          AND po_no IS NOT NULL
        GROUP BY ALL) n
  JOIN order_type_map m ON n.rate_flag IS NOT DISTINCT FROM m.rate_flag
  WHERE m.order_type IS NOT NULL
  GROUP BY ALL
),
summaries AS (
  SELECT k.month_start, k.advertiser_id, k.po_no, k.order_type, b.net_x, b.grp_x, n.ntc_x
  FROM (SELECT DISTINCT month_start, advertiser_id, po_no, order_type FROM campaign_rows) k
  LEFT JOIN (SELECT month_start, advertiser_id, po_no, order_type, sum(net_x) AS net_x,
                    sum(grp_x) AS grp_x
             FROM brand_all GROUP BY ALL) b USING (month_start, advertiser_id, po_no, order_type)
  LEFT JOIN ntc_all n USING (month_start, advertiser_id, po_no, order_type)
)"""


def _review_columns(name: str) -> str:
    return f"""
SELECT month_start, advertiser_id, po_no, order_type, {name}, channel_name,
       CAST(coalesce(net_x, 0) AS DOUBLE) / 1000000 AS net_m,
       CAST(coalesce(s30_x, 0) AS DOUBLE) AS spots_30, CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(grp_x, 0) <> 0
            THEN (CAST(coalesce(net_x, 0) AS DOUBLE) / 1000000) / CAST(grp_x AS DOUBLE) END AS cprp"""


ALL_CAMPAIGN_BRAND_REVIEW_SQL = _ALL_REVIEWS + _review_columns("brand_name") + " FROM brand_all"
ALL_CAMPAIGN_PROGRAM_REVIEW_SQL = _ALL_REVIEWS + _review_columns("program_name") + " FROM program_all"

ALL_CAMPAIGN_SUMMARIES_SQL = _ALL_REVIEWS + """
SELECT month_start, advertiser_id, po_no, order_type,
       CAST(coalesce(net_x, 0) AS DOUBLE) / 1000000 AS net_m,
       CAST(coalesce(ntc_x, 0) AS DOUBLE) / 1000000 AS ntc_net_m,
       CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp,
       CASE WHEN coalesce(grp_x, 0) <> 0
            THEN (CAST(coalesce(net_x, 0) AS DOUBLE) / 1000000) / CAST(grp_x AS DOUBLE) END AS cprp
FROM summaries"""

UNREQUESTED_CAMPAIGNS_SQL = _ALL_REVIEWS + """
SELECT month_start, advertiser_id, po_no, order_type,
       CAST(coalesce(net_x, 0) AS DOUBLE) / 1000000 AS net_m, CAST(coalesce(grp_x, 0) AS DOUBLE) AS grp
FROM summaries s
WHERE NOT EXISTS (SELECT 1 FROM valid_requests r
                  WHERE r.month_start = s.month_start AND r.advertiser_id = s.advertiser_id
                    AND r.po_no = s.po_no AND r.order_type = s.order_type)"""

UNMAPPED_LOOKUP_KEYS_SQL = _with(CURRENT_SPOTS_CTE, ORDER_TYPE_MAP_CTE) + """,
keyed AS (
  SELECT *, coalesce(CAST(channel_id AS VARCHAR), '') || '|' || coalesce(banner_code, '') AS pkey
  FROM current_spots
),
missing AS (
  SELECT 'advertiser' AS kind, CAST(advertiser_id AS VARCHAR) AS key_value, spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM advertisers a WHERE a.advertiser_id IS NOT DISTINCT FROM k.advertiser_id)
  UNION ALL
  SELECT 'brand', CAST(brand_id AS VARCHAR), spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand_id IS NOT DISTINCT FROM k.brand_id)
  UNION ALL
  SELECT 'channel', CAST(channel_id AS VARCHAR), spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id IS NOT DISTINCT FROM k.channel_id)
  UNION ALL
  SELECT 'program', pkey, spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM programs p WHERE p.program_key IS NOT DISTINCT FROM k.pkey)
  UNION ALL
  SELECT 'duration', CAST(duration_s AS VARCHAR), spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM duration_weights w WHERE w.duration_s IS NOT DISTINCT FROM k.duration_s)
  UNION ALL
  SELECT 'rate_flag', rate_flag, spot_id, net FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM order_type_map m
                    WHERE m.rate_flag IS NOT DISTINCT FROM k.rate_flag AND m.order_type IS NOT NULL)
)
SELECT kind, key_value, count(DISTINCT spot_id) AS n_spots,
       CAST(coalesce(sum(net), 0) AS DOUBLE) / 1000000 AS net_m
FROM missing GROUP BY ALL"""

ORDER_TYPE_SPOTS_SQL = _with(CURRENT_SPOTS_CTE, ORDER_TYPE_MAP_CTE) + """
SELECT s.spot_id, s.rate_flag, m.order_type, CAST(w.spot_30 AS DOUBLE) AS spot_30,
       CAST(s.tvr * w.spot_30 AS DOUBLE) AS grp
FROM current_spots s
LEFT JOIN duration_weights w ON s.duration_s IS NOT DISTINCT FROM w.duration_s
LEFT JOIN order_type_map m ON s.rate_flag IS NOT DISTINCT FROM m.rate_flag"""

CAMPAIGN_BASE_SQL = _ROWS + """
SELECT request_id, spot_id, air_date, brand_id, channel_id, banner_code, daypart, net,
       CAST(spot_30 AS DOUBLE) AS spot_30, CAST(grp AS DOUBLE) AS grp
FROM base"""

REPORT_HEADER_SQL = _with(CURRENT_SPOTS_CTE, PARSED_REQUESTS_CTE) + """
SELECT p.request_id,
       (SELECT min(a.advertiser_name) FROM advertisers a WHERE a.advertiser_id = p.advertiser_id)
         AS advertiser_name,
       p.po_no, p.order_type,
       CASE WHEN p.month_start IN (SELECT CAST(date_trunc('month', air_date) AS DATE)
                                   FROM current_spots WHERE air_date IS NOT NULL)
            THEN strftime(p.month_start, '%B %Y') END AS period
FROM parsed p"""

REFERENCE_SQL.update(
    {
        "monthly_channel_delivery": MONTHLY_CHANNEL_DELIVERY_SQL,
        "advertiser_monthly_delivery": ADVERTISER_MONTHLY_DELIVERY_SQL,
        "delivery_totals": DELIVERY_TOTALS_SQL,
        "channel_daypart_weekday_grp": CHANNEL_DAYPART_WEEKDAY_GRP_SQL,
        "all_campaign_daily_delivery": ALL_CAMPAIGN_DAILY_DELIVERY_SQL,
        "campaign_cumulative_grp": CAMPAIGN_CUMULATIVE_GRP_SQL,
        "campaign_pacing_vs_plan": CAMPAIGN_PACING_SQL,
        "campaign_flights": CAMPAIGN_FLIGHTS_SQL,
        "top_programs_per_channel": TOP_PROGRAMS_PER_CHANNEL_SQL,
        "share_of_voice": SHARE_OF_VOICE_SQL,
        "advertiser_month_over_month": ADVERTISER_MONTH_OVER_MONTH_SQL,
        "po_variants": PO_VARIANTS_SQL,
        "all_campaign_brand_review": ALL_CAMPAIGN_BRAND_REVIEW_SQL,
        "all_campaign_program_review": ALL_CAMPAIGN_PROGRAM_REVIEW_SQL,
        "all_campaign_summaries": ALL_CAMPAIGN_SUMMARIES_SQL,
        "unrequested_campaigns": UNREQUESTED_CAMPAIGNS_SQL,
        "unmapped_lookup_keys": UNMAPPED_LOOKUP_KEYS_SQL,
        "order_type_spots": ORDER_TYPE_SPOTS_SQL,
        "campaign_base": CAMPAIGN_BASE_SQL,
        "report_header": REPORT_HEADER_SQL,
    }
)

_STATUS_CTE = """
status AS (
  SELECT p.request_id,
    CASE WHEN NOT p.is_valid THEN 'invalid_request'
         WHEN NOT EXISTS (SELECT 1 FROM advertisers a WHERE a.advertiser_id = p.advertiser_id)
           THEN 'unknown_advertiser'
         WHEN p.month_start NOT IN (SELECT CAST(date_trunc('month', air_date) AS DATE)
                                    FROM current_spots WHERE air_date IS NOT NULL) THEN 'no_period'
         WHEN NOT EXISTS (SELECT 1 FROM base b WHERE b.request_id = p.request_id) THEN 'no_spots'
         ELSE 'ok' END AS status
  FROM parsed p
)"""

GRP_RECONCILIATION_SQL = _REPORT + "," + _STATUS_CTE + """
SELECT s.request_id,
  CAST(coalesce((SELECT sum(grp) FROM base b WHERE b.request_id = s.request_id), 0) AS DOUBLE) AS grp_daily,
  CAST(coalesce((SELECT sum(grp) FROM base b WHERE b.request_id = s.request_id AND b.daypart IS NOT NULL), 0)
       AS DOUBLE) AS grp_grid,
  CAST(coalesce((SELECT sum(grp_x) FROM brand_rev_x x WHERE x.request_id = s.request_id), 0) AS DOUBLE)
    AS grp_brand,
  CAST(coalesce((SELECT sum(grp_x) FROM program_rev_x x WHERE x.request_id = s.request_id), 0) AS DOUBLE)
    AS grp_program,
  CAST(coalesce((SELECT sum(net_x) FROM brand_rev_x x WHERE x.request_id = s.request_id), 0) AS DOUBLE)
    / 1000000 AS net_brand_m,
  CAST(coalesce((SELECT sum(net_x) FROM program_rev_x x WHERE x.request_id = s.request_id), 0) AS DOUBLE)
    / 1000000 AS net_program_m
FROM status s WHERE s.status = 'ok'"""

POSTBUY_REPORT_BATCH_SQL = _REPORT + "," + _STATUS_CTE + """,
totals AS (
  SELECT r.request_id,
         (SELECT sum(net_x) FROM brand_rev_x b WHERE b.request_id = r.request_id) AS net_x,
         (SELECT sum(grp_x) FROM brand_rev_x b WHERE b.request_id = r.request_id) AS grp_x,
         (SELECT sum(ntc_x) FROM ntc_type_x n WHERE n.request_id = r.request_id) AS ntc_x
  FROM valid_requests r
)
SELECT p.request_id, s.status, p.month_start, p.advertiser_id, p.po_no, p.order_type,
  CASE WHEN p.is_valid THEN (SELECT min(a.advertiser_name) FROM advertisers a
                             WHERE a.advertiser_id = p.advertiser_id) END AS advertiser_name,
  CASE WHEN p.is_valid AND p.month_start IN (SELECT CAST(date_trunc('month', air_date) AS DATE)
                                             FROM current_spots WHERE air_date IS NOT NULL)
       THEN strftime(p.month_start, '%B %Y') END AS period,
  CASE WHEN p.is_valid THEN CAST(coalesce(t.net_x, 0) AS DOUBLE) / 1000000 END AS net_m,
  CASE WHEN p.is_valid THEN CAST(coalesce(t.ntc_x, 0) AS DOUBLE) / 1000000 END AS ntc_net_m,
  CASE WHEN p.is_valid THEN CAST(coalesce(t.grp_x, 0) AS DOUBLE) END AS grp,
  CASE WHEN coalesce(t.grp_x, 0) <> 0
       THEN (CAST(coalesce(t.net_x, 0) AS DOUBLE) / 1000000) / CAST(t.grp_x AS DOUBLE) END AS cprp
FROM parsed p JOIN status s USING (request_id) LEFT JOIN totals t USING (request_id)"""

REFERENCE_SQL.update(
    {
        "grp_reconciliation": GRP_RECONCILIATION_SQL,
        "postbuy_report_batch": POSTBUY_REPORT_BATCH_SQL,
    }
)

REPORT_REVISIONS_SQL = _with(ORDER_TYPE_MAP_CTE, PARSED_REQUESTS_CTE) + """,
asked AS (
  SELECT v.*, p.received_at FROM valid_requests v JOIN parsed p USING (request_id)
),
cuts AS (
  SELECT request_id, received_at AS cut, true AS is_sent FROM asked
  UNION ALL SELECT request_id, TIMESTAMPTZ '9999-01-01 00:00:00+00', false FROM asked
),
concerned AS (
  SELECT DISTINCT a.request_id, s.spot_id FROM asked a JOIN spots s
    ON s.advertiser_id = a.advertiser_id AND s.po_no = a.po_no AND date_trunc('month', s.air_date) = a.month_start
),
known AS (
  SELECT c.request_id, c.is_sent, s.*,
         row_number() OVER (PARTITION BY c.request_id, c.is_sent, s.spot_id ORDER BY s.loaded_at DESC) AS rn
  FROM cuts c JOIN concerned n USING (request_id) JOIN spots s ON s.spot_id = n.spot_id AND s.loaded_at <= c.cut
),
placed AS (
  SELECT k.*, m.order_type FROM known k
  JOIN asked a ON a.request_id = k.request_id AND k.rn = 1 AND k.advertiser_id = a.advertiser_id
    AND k.po_no = a.po_no AND date_trunc('month', k.air_date) = a.month_start
  JOIN order_type_map m ON m.rate_flag IS NOT DISTINCT FROM k.rate_flag AND m.order_type = a.order_type
),
review AS (
  SELECT p.request_id, p.is_sent, sum(p.net) AS net_x, sum(p.tvr * w.spot_30) AS grp_x
  FROM placed p
  LEFT JOIN duration_weights w ON w.duration_s IS NOT DISTINCT FROM p.duration_s
  JOIN (SELECT DISTINCT brand_id, brand_name FROM brands WHERE brand_name IS NOT NULL) b
    ON b.brand_id IS NOT DISTINCT FROM p.brand_id
  JOIN channels c ON c.channel_id IS NOT DISTINCT FROM p.channel_id AND c.channel_name IS NOT NULL
  GROUP BY ALL
),
ntc AS (SELECT request_id, is_sent, sum(net) AS ntc_x FROM placed WHERE inventory_code = 'N' GROUP BY ALL),
totals AS (
  SELECT c.request_id, c.is_sent, coalesce(net_x, 0) AS n, coalesce(ntc_x, 0) AS t, coalesce(grp_x, 0) AS g
  FROM cuts c LEFT JOIN review USING (request_id, is_sent) LEFT JOIN ntc USING (request_id, is_sent)
)
SELECT a.request_id, a.received_at,
       CAST(o.n AS DOUBLE) / 1000000 AS sent_net_m, CAST(c.n AS DOUBLE) / 1000000 AS net_m,
       CAST(o.t AS DOUBLE) / 1000000 AS sent_ntc_net_m, CAST(c.t AS DOUBLE) / 1000000 AS ntc_net_m,
       CAST(o.g AS DOUBLE) AS sent_grp, CAST(c.g AS DOUBLE) AS grp,
       CASE WHEN o.g <> 0 THEN CAST(o.n AS DOUBLE) / 1000000 / CAST(o.g AS DOUBLE) END AS sent_cprp,
       CASE WHEN c.g <> 0 THEN CAST(c.n AS DOUBLE) / 1000000 / CAST(c.g AS DOUBLE) END AS cprp
FROM asked a
JOIN totals o ON o.request_id = a.request_id AND o.is_sent
JOIN totals c ON c.request_id = a.request_id AND NOT c.is_sent
WHERE o.n <> c.n OR o.t <> c.t OR o.g <> c.g"""

CAMPAIGN_CHANGE_LEDGER_SQL = _with(ORDER_TYPE_MAP_CTE) + """,
days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS posted_on FROM spots),
last_of_day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(loaded_at AS DATE) AS since,
           row_number() OVER (PARTITION BY spot_id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC) AS rn
    FROM spots) WHERE rn = 1
),
lasting AS (SELECT *, lead(since) OVER (PARTITION BY spot_id ORDER BY since) AS until FROM last_of_day),
entries AS (
  SELECT l.*, e.posted_on, e.sign
  FROM lasting l, LATERAL (SELECT l.since AS posted_on, 1 AS sign UNION ALL SELECT l.until, -1 WHERE l.until IS NOT NULL) e
),
rows_of AS (
  SELECT CAST(date_trunc('month', e.air_date) AS DATE) AS month_start, e.advertiser_id, e.po_no, m.order_type,
         e.posted_on, e.spot_id, e.since, e.sign, e.net, w.spot_30, e.tvr * w.spot_30 AS grp
  FROM entries e
  JOIN order_type_map m ON m.rate_flag IS NOT DISTINCT FROM e.rate_flag AND m.order_type IS NOT NULL
  LEFT JOIN duration_weights w ON w.duration_s IS NOT DISTINCT FROM e.duration_s
  WHERE e.air_date IS NOT NULL AND e.advertiser_id IS NOT NULL AND e.po_no IS NOT NULL
),
changes AS (
  SELECT month_start, advertiser_id, po_no, order_type, posted_on,
         count(DISTINCT spot_id) FILTER (sign = 1) - count(DISTINCT spot_id) FILTER (sign = -1) AS n_spots,
         coalesce(sum(sign * net), 0) AS n, coalesce(sum(sign * spot_30), 0) AS s, coalesce(sum(sign * grp), 0) AS g
  FROM rows_of GROUP BY ALL
)
SELECT month_start, advertiser_id, po_no, order_type, posted_on, n_spots, CAST(n AS DOUBLE) / 1000000 AS net_m,
       CAST(s AS DOUBLE) AS spots_30, CAST(g AS DOUBLE) AS grp
FROM changes WHERE n_spots <> 0 OR n <> 0 OR s <> 0 OR g <> 0"""

MAKEGOOD_BALANCE_SQL = _ROWS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
plans AS (
  SELECT CAST(date_trunc('month', plan_month) AS DATE) AS month_start, advertiser_id, po_no, order_type,
         coalesce(sum(planned_grp), 0) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY saved_at DESC) AS rn FROM campaign_plans)
  WHERE rn = 1 AND advertiser_id IS NOT NULL AND po_no IS NOT NULL AND order_type IS NOT NULL GROUP BY ALL
),
delivered AS (SELECT month_start, advertiser_id, po_no, order_type, coalesce(sum(grp), 0) AS g FROM campaign_rows GROUP BY ALL),
firsts AS (SELECT advertiser_id, po_no, order_type, min(month_start) AS f FROM plans GROUP BY ALL),
lasts AS (
  SELECT advertiser_id, po_no, order_type, max(month_start) AS l
  FROM (SELECT month_start, advertiser_id, po_no, order_type FROM plans
        UNION ALL SELECT month_start, advertiser_id, po_no, order_type FROM delivered) GROUP BY ALL
),
balance AS (
  SELECT advertiser_id, po_no, order_type, CAST(f - INTERVAL 1 MONTH AS DATE) AS month_start, l,
         CAST(0 AS DECIMAL(38,8)) AS p, CAST(0 AS DECIMAL(38,8)) AS g, CAST(0 AS DECIMAL(38,8)) AS owed
  FROM firsts JOIN lasts USING (advertiser_id, po_no, order_type)
  UNION ALL
  SELECT b.advertiser_id, b.po_no, b.order_type, CAST(b.month_start + INTERVAL 1 MONTH AS DATE), b.l,
         CAST(coalesce(p.p, 0) AS DECIMAL(38,8)), CAST(coalesce(d.g, 0) AS DECIMAL(38,8)),
         CAST(greatest(b.owed + coalesce(p.p, 0) - coalesce(d.g, 0), 0) AS DECIMAL(38,8))
  FROM balance b
  LEFT JOIN plans p ON p.advertiser_id = b.advertiser_id AND p.po_no = b.po_no AND p.order_type = b.order_type
    AND p.month_start = b.month_start + INTERVAL 1 MONTH
  LEFT JOIN delivered d ON d.advertiser_id = b.advertiser_id AND d.po_no = b.po_no AND d.order_type = b.order_type
    AND d.month_start = b.month_start + INTERVAL 1 MONTH
  WHERE b.month_start < b.l
)
SELECT b.advertiser_id, b.po_no, b.order_type, b.month_start, CAST(b.p AS DOUBLE) AS planned_grp,
       CAST(b.g AS DOUBLE) AS grp, CAST(b.owed AS DOUBLE) AS owed_grp
FROM balance b JOIN firsts USING (advertiser_id, po_no, order_type) WHERE b.month_start >= f"""

CAMPAIGN_PRICE_BENCHMARK_SQL = _ROWS + """,
cells AS (
  SELECT month_start, advertiser_id, po_no, order_type, channel_id, daypart,
         coalesce(sum(net), 0) AS n, coalesce(sum(grp), 0) AS g
  FROM campaign_rows GROUP BY ALL
),
priced AS (
  SELECT c.*, (SELECT CASE WHEN sum(o.g) > 0 THEN CAST(sum(o.n) AS DOUBLE) / 1000000 / CAST(sum(o.g) AS DOUBLE) END
               FROM cells o
               WHERE o.month_start = c.month_start AND o.channel_id = c.channel_id AND o.daypart = c.daypart
                 AND o.order_type = c.order_type AND o.advertiser_id <> c.advertiser_id) AS price
  FROM cells c
),
sums AS (
  SELECT month_start, advertiser_id, po_no, order_type,
         CAST(coalesce(sum(n) FILTER (price IS NOT NULL), 0) AS DOUBLE) / 1000000 AS net_m,
         CAST(coalesce(sum(g) FILTER (price IS NOT NULL), 0) AS DOUBLE) AS grp,
         coalesce(sum(CAST(g AS DOUBLE) * price), 0) AS market_net_m,
         CAST(coalesce(sum(n) FILTER (price IS NULL), 0) AS DOUBLE) / 1000000 AS unpriced_net_m
  FROM priced GROUP BY ALL
)
SELECT month_start, advertiser_id, po_no, order_type, net_m, grp, market_net_m,
       CASE WHEN market_net_m > 0 THEN net_m / market_net_m END AS price_index, unpriced_net_m
FROM sums"""

REQUEST_SUGGESTIONS_SQL = _ROWS + """,
aired AS (
  SELECT month_start, advertiser_id, po_no, order_type, count(DISTINCT spot_id) AS n_spots FROM campaign_rows GROUP BY ALL
),
compared AS (
  SELECT r.request_id, a.*, r.advertiser_id AS ra, r.po_no AS rp, r.order_type AS rt,
         a.advertiser_id = r.advertiser_id AS same_a,
         upper(regexp_replace(a.po_no, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(r.po_no, '^\\s+|\\s+$', '', 'g')) AS same_p,
         upper(regexp_replace(a.order_type, '^\\s+|\\s+$', '', 'g'))
           = upper(regexp_replace(r.order_type, '^\\s+|\\s+$', '', 'g')) AS same_t
  FROM valid_requests r JOIN aired a USING (month_start)
  WHERE NOT EXISTS (SELECT 1 FROM aired x WHERE x.month_start = r.month_start AND x.advertiser_id = r.advertiser_id
                      AND x.po_no = r.po_no AND x.order_type = r.order_type)
)
SELECT request_id,
       CASE WHEN NOT same_a THEN 'advertiser_id' WHEN NOT same_p THEN 'po_no' WHEN NOT same_t THEN 'order_type'
            ELSE 'spelling' END AS differs,
       advertiser_id, po_no, order_type, n_spots,
       CAST(levenshtein(CAST(ra AS VARCHAR), CAST(advertiser_id AS VARCHAR)) + levenshtein(rp, po_no)
            + levenshtein(rt, order_type) AS INTEGER) AS edits
FROM compared WHERE CAST(same_a AS INT) + CAST(same_p AS INT) + CAST(same_t AS INT) >= 2"""

REFERENCE_SQL.update(
    {
        "makegood_balance": MAKEGOOD_BALANCE_SQL,
        "campaign_price_benchmark": CAMPAIGN_PRICE_BENCHMARK_SQL,
        "request_suggestions": REQUEST_SUGGESTIONS_SQL,
        "report_revisions": REPORT_REVISIONS_SQL,
        "campaign_change_ledger": CAMPAIGN_CHANGE_LEDGER_SQL,
    }
)
