"""DuckDB SQL equivalents of the work order queries. DuckDB sorts nulls last by default."""

STEP_SORT_KEYS = "oper_no, exe_order, coalesce(step_no, 0), spec_id"
ISO_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S'"

ORDER_HEADERS = f"""
SELECT order_id, order_no, plan_title AS order_title, part_no, order_status, order_qty, p.plan_no, b.bom_config,
       sched_start_date::TEXT AS sched_start, strftime(actual_start_date, {ISO_TIMESTAMP_FORMAT}) AS actual_start,
       strftime(actual_end_date, {ISO_TIMESTAMP_FORMAT}) AS actual_end
FROM work_orders o
LEFT JOIN plan_catalog p ON p.kind = 'PLAN' AND p.plan_id = o.plan_id
LEFT JOIN plan_catalog b ON b.kind = 'BOM' AND b.bom_no = o.bom_no AND b.mfg_bom_chg = o.mfg_bom_chg"""

ORDER_DATABASE_EXTRACT = """
SELECT order_id, order_no, plan_id, plan_title, order_status, order_qty, sched_start_date, actual_start_date,
       actual_end_date
FROM work_orders"""

ORDER_SERIALS = """
SELECT record_id, order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY lot_no, serial_no, record_id)::INT AS position,
       code AS item_no, lot_no, serial_no, status
FROM order_records WHERE kind = 'SERIAL'"""

ORDER_OPERATIONS = f"""
SELECT spec_id, order_id, row_number() OVER (PARTITION BY order_id ORDER BY {STEP_SORT_KEYS})::INT AS position,
       position = 1 AS is_first, oper_no, exe_order, step_no, title, code AS work_center
FROM order_specs WHERE kind = 'OPER'"""

ORDER_OPERATION_TEXTS = """
SELECT s.spec_id AS oper_spec_id, t.spec_id AS text_spec_id, order_id, oper_key, step_key, s.oper_no, s.step_no,
       t.code AS text_type, t.note_text
FROM (FROM order_specs WHERE kind = 'OPER') s
FULL JOIN (FROM order_specs WHERE kind = 'OPER_TEXT') t USING (order_id, oper_key, step_key)"""

ORDER_ITEMS = """
SELECT o.order_id, r.record_id, s.spec_id, order_no, r.code AS used_part_no, r.status AS part_action,
       s.code AS planned_part_no, s.title AS part_title, s.qty AS planned_qty
FROM work_orders o
LEFT JOIN order_records r ON r.kind = 'USAGE' AND r.order_id = o.order_id
LEFT JOIN order_specs s ON s.kind = 'ITEM' AND s.order_id = o.order_id"""

ORDER_ITEM_SERIALS = """
SELECT i.record_id AS item_record_id, b.record_id AS built_record_id, order_id, i.code AS part_no, i.status,
       i.time_stamp, b.lot_no, b.serial_no
FROM (FROM order_records WHERE kind = 'ITEM') i
LEFT JOIN (FROM order_records WHERE kind = 'AS_BUILT') b
    USING (order_id, lot_id, serial_id, oper_key, step_key, spec_id)"""

ORDER_TOOLS = """
SELECT s.spec_id, r.record_id, order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY s.oper_key, s.step_key, s.spec_id, r.record_id)
           AS position,
       s.oper_key, s.step_key, s.code AS tool_no, s.title AS tool_title, s.qty, r.code AS assigned_tool_no,
       r.qty AS assigned_qty, r.status
FROM order_specs s LEFT JOIN order_records r USING (kind, order_id) WHERE kind = 'TOOL'"""

ORDER_MEASUREMENTS = """
SELECT spec_id, record_id, order_id, title, s.code AS uom, lower_limit, target_value, upper_limit, serial_id,
       dc_value, remarks, time_stamp
FROM order_specs s LEFT JOIN order_records r USING (kind, order_id, spec_id) WHERE kind = 'DAT_COL'"""

MEASUREMENT_LIMIT_SUMMARY = rf"""
WITH readings AS (
    SELECT *, CASE WHEN regexp_full_match(dc_value, ' *-?[0-9]+(\.[0-9]+)? *') THEN dc_value::DOUBLE END AS value
    FROM ({ORDER_MEASUREMENTS}))
SELECT spec_id, order_id, count(record_id) AS n_values, count(value) AS n_numeric,
       count(*) FILTER (value < lower_limit) AS n_below, count(*) FILTER (value > upper_limit) AS n_above,
       min(value) AS least_value, max(value) AS greatest_value
FROM readings GROUP BY 1, 2"""

ORDER_BUYOFFS = """
SELECT spec_id, record_id, order_id,
       CASE WHEN record_id IS NULL THEN s.oper_key ELSE r.oper_key END AS oper_key,
       CASE WHEN record_id IS NULL THEN s.step_key ELSE r.step_key END AS step_key,
       s.code AS buyoff_type, s.title AS buyoff_cert, r.status AS buyoff_status, r.qty AS percent_complete,
       updt_userid, time_stamp
FROM order_specs s LEFT JOIN order_records r USING (kind, order_id, spec_id) WHERE kind = 'BUYOFF'"""

ORDERS_WITHOUT_MEASUREMENTS = """
SELECT order_no, count(*) AS n_orders, min(order_id) AS order_id,
       first(order_status ORDER BY order_id) AS order_status
FROM work_orders
WHERE order_no NOT IN (SELECT order_no FROM work_orders JOIN order_records USING (order_id) WHERE kind = 'DAT_COL')
GROUP BY 1"""

ORDER_HEADER_FIELDS = f"""
WITH steps AS (
    FROM order_specs WHERE kind = 'OPER' AND order_id IN (SELECT order_id FROM work_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {STEP_SORT_KEYS}) = 1),
offered AS (
    SELECT order_id, 2 AS precedence,
           unnest(['Order No', 'Order Title', 'Order Qty', 'Order Status', 'Sched Start Date',
                   'Actual Start Date', 'Alterations']) AS label,
           unnest([order_no, plan_title, order_qty::TEXT, order_status, sched_start_date::TEXT,
                   strftime(actual_start_date, {ISO_TIMESTAMP_FORMAT}), alt_count::TEXT]) AS field_value
    FROM work_orders
    UNION ALL
    SELECT order_id, 1, unnest(['Oper No', 'Oper Title', 'Actual Start Date', 'Alterations']),
           unnest([oper_no, title, strftime(actual_start_date, {ISO_TIMESTAMP_FORMAT}), alt_count::TEXT])
    FROM steps)
SELECT order_id, label, field_value FROM offered
QUALIFY row_number() OVER (PARTITION BY order_id, label ORDER BY precedence) = 1"""

ORDER_SECTION_FIELDS = """
WITH layout(kind, place, label, source) AS (VALUES
    ('TOOL', 1, 'Tool No', 'code'), ('TOOL', 2, 'Qty', 'qty'), ('TOOL', 3, 'Tool Title', 'title'),
    ('TOOL', 4, 'Alterations', 'alt_count'),
    ('BUYOFF', 1, 'Buyoff Type', 'code'), ('BUYOFF', 2, 'Buyoff Cert', 'title'),
    ('BUYOFF', 3, 'Alterations', 'alt_count'),
    ('DAT_COL', 1, 'Data Collection Title', 'title'), ('DAT_COL', 2, 'UOM', 'code'),
    ('DAT_COL', 3, 'Lower Limit', 'lower'), ('DAT_COL', 4, 'Target Value', 'target'),
    ('DAT_COL', 5, 'Upper Limit', 'upper'), ('DAT_COL', 6, 'Alterations', 'alt_count')),
offered AS (
    SELECT *, CASE source WHEN 'code' THEN code WHEN 'title' THEN title END AS text_value,
           CASE source WHEN 'qty' THEN qty WHEN 'lower' THEN lower_limit WHEN 'target' THEN target_value
                       WHEN 'upper' THEN upper_limit WHEN 'alt_count' THEN alt_count END AS number_value
    FROM order_specs JOIN layout USING (kind))
SELECT spec_id, row_number() OVER (PARTITION BY spec_id ORDER BY place)::INT AS position, order_id, kind, label,
       text_value, number_value
FROM offered WHERE text_value != '' OR number_value != 0"""

ORDER_TEXT_SECTIONS = """
SELECT order_id, kind, count(*) AS n_texts,
       '<section>' || string_agg(
           '<text>' || replace(replace(replace(note_text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</text>',
           '' ORDER BY spec_id) || '</section>' AS section_xml
FROM order_specs WHERE kind IN ('ORDER_TEXT', 'OPER_TEXT') AND note_text != '' GROUP BY 1, 2"""

ORDER_NESTED_RECORDS = f"""
WITH planned AS (
    SELECT order_id,
           list(struct_pack(spec_id, note_text) ORDER BY spec_id) FILTER (kind = 'ORDER_TEXT') AS texts,
           list(struct_pack(spec_id, oper_no, step_no, title) ORDER BY {STEP_SORT_KEYS})
               FILTER (kind = 'OPER') AS operations,
           list(struct_pack(spec_id, code, title) ORDER BY oper_key, step_key, spec_id)
               FILTER (kind = 'TOOL') AS tools
    FROM order_specs GROUP BY 1),
done AS (
    SELECT order_id,
           list(struct_pack(record_id, spec_id, status) ORDER BY record_id) FILTER (kind = 'BUYOFF') AS buyoffs,
           list(struct_pack(record_id, spec_id, dc_value) ORDER BY record_id)
               FILTER (kind = 'DAT_COL') AS measurements
    FROM order_records GROUP BY 1)
SELECT order_id, order_no, coalesce(texts, []) AS texts, coalesce(operations, []) AS operations,
       coalesce(tools, []) AS tools, coalesce(buyoffs, []) AS buyoffs, coalesce(measurements, []) AS measurements
FROM work_orders LEFT JOIN planned USING (order_id) LEFT JOIN done USING (order_id)"""

# The next two queries omit file names and contents, which are not generated in SQL.
ORDER_DOCUMENT_COUNTS = """
WITH chosen AS (
    SELECT order_no, min(order_id) AS order_id FROM work_orders
    WHERE order_id IN (SELECT order_id FROM order_records WHERE kind = 'DAT_COL') GROUP BY 1),
entries AS (
    SELECT s.order_id, s.kind FROM order_specs s
    LEFT JOIN (SELECT *, 'OPER' AS answers FROM order_specs WHERE kind = 'OPER_TEXT') t
        ON t.answers = s.kind AND t.order_id = s.order_id AND t.oper_key = s.oper_key AND t.step_key = s.step_key
    LEFT JOIN (FROM order_records WHERE kind IN ('TOOL', 'BUYOFF', 'DAT_COL')) r
        ON r.kind = s.kind AND r.order_id = s.order_id AND r.spec_id = s.spec_id)
SELECT order_no, order_id, count(*) FILTER (kind = 'ORDER_TEXT') AS n_order_texts,
       count(*) FILTER (kind = 'OPER') AS n_operation_texts, count(*) FILTER (kind = 'TOOL') AS n_tools,
       count(*) FILTER (kind = 'BUYOFF') AS n_buyoffs, count(*) FILTER (kind = 'DAT_COL') AS n_measurements
FROM chosen LEFT JOIN entries USING (order_id) GROUP BY 1, 2"""

ORDER_DAILY_VALUES = f"""
WITH chosen AS (
    SELECT order_no, min(order_id) AS order_id FROM work_orders
    WHERE order_id IN (SELECT order_id FROM order_records WHERE kind = 'DAT_COL')
      AND order_no IN (SELECT DISTINCT order_no FROM work_orders ORDER BY 1 LIMIT 100)
    GROUP BY 1),
planned AS (
    SELECT order_id,
           first(oper_no ORDER BY {STEP_SORT_KEYS}) FILTER (kind = 'OPER') AS oper_no,
           first(title ORDER BY {STEP_SORT_KEYS}) FILTER (kind = 'OPER') AS oper_title,
           first(note_text ORDER BY spec_id) FILTER (kind = 'ORDER_TEXT') AS order_text,
           first(code ORDER BY oper_key, step_key, spec_id) FILTER (kind = 'TOOL') AS tool_no,
           first(code ORDER BY spec_id) FILTER (kind = 'BUYOFF') AS buyoff_type,
           first(title ORDER BY spec_id) FILTER (kind = 'DAT_COL') AS dc_title
    FROM order_specs GROUP BY 1),
done AS (
    SELECT order_id, first(status ORDER BY record_id) FILTER (kind = 'BUYOFF') AS buyoff_status,
           first(dc_value ORDER BY record_id) FILTER (kind = 'DAT_COL') AS dc_value
    FROM order_records GROUP BY 1)
SELECT order_no, order_id, oper_no, oper_title, order_text, tool_no, buyoff_type, buyoff_status, dc_title, dc_value
FROM chosen LEFT JOIN planned USING (order_id) LEFT JOIN done USING (order_id)"""
