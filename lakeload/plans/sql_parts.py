"""Common table expressions (CTEs) shared by the DuckDB SQL versions of the queries."""

# Defines headers, header_columns, line_kinds (each line classified as blank, record or malformed), records (parsed
# member, score and date) and fields (one row per field).
BUREAU_CTES = r"""
headers AS (
    SELECT file_id, file_path, received_at,
           string_split(header_text, ',') AS names, string_split(lower(header_text), ',') AS lowered,
           list_position(lowered, 'member uuid') AS member_at, list_position(lowered, 'vantage_v3_score') AS score_at,
           list_position(lowered, 'trade_date') AS date_at, list_position(lowered, 'encrypted_pin') AS pin_at
    FROM bureau_files
),
header_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS place, unnest(names) AS name FROM headers
),
line_kinds AS (
    SELECT line_id, file_id,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
           ) AS vals,
           CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
                WHEN regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)*')
                     AND len(vals) = len(names) THEN 'record'
                ELSE 'malformed' END AS kind
    FROM bureau_lines LEFT JOIN headers USING (file_id)
),
records AS (
    SELECT line_id, file_id, received_at, vals, member_at + score_at + date_at IS NOT NULL AS has_columns,
           vals[member_at] AS member_uuid, vals[pin_at] AS pin,
           if(regexp_full_match(vals[score_at], ' *[+-]?[0-9]+ *'), try_cast(vals[score_at] AS INT), NULL)
               AS vantage_v3_score,
           if(regexp_full_match(vals[date_at], '[0-9]{8}') AND vals[date_at] >= '0001',
              try_cast(concat_ws('-', vals[date_at][1:4], vals[date_at][5:6], vals[date_at][7:8]) AS DATE), NULL)
               AS trade_date
    FROM line_kinds JOIN headers USING (file_id) WHERE kind = 'record'
),
fields AS (
    SELECT line_id, file_id, generate_subscripts(vals, 1)::INT AS place, unnest(vals) AS val FROM records
)"""

# Must follow BUREAU_CTES. Defines accepted (the keys with no conflicting scores within a file).
ACCEPTED_CTE = """
accepted AS (
    SELECT received_at, file_id, member_uuid, trade_date, max(vantage_v3_score) AS vantage_v3_score
    FROM records WHERE has_columns AND member_uuid IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT coalesce(vantage_v3_score::VARCHAR, '')) = 1
)"""

# Must follow BUREAU_CTES. Defines attribute_columns (per file), attribute_names and attribute_fields (per line, with
# the parsed numeric value).
ATTRIBUTE_CTES = r"""
attribute_columns AS (
    SELECT file_id, lower(name) AS column_name, min(place) AS place
    FROM header_columns WHERE regexp_matches(lower(name), '^(tv_|pv12_)') GROUP BY ALL
),
attribute_names AS (SELECT DISTINCT column_name FROM attribute_columns),
attribute_fields AS (
    SELECT line_id, column_name, val,
           if(regexp_full_match(val, '-?[0-9]+(\.[0-9]+)?'), try_cast(val AS DOUBLE), NULL) AS number
    FROM fields JOIN attribute_columns USING (file_id, place)
)"""

# Must follow BUREAU_CTES. Defines personal (the PII column denylist) and kept_columns (all other columns).
PII_CTE = """
personal AS (
    SELECT unnest(['First Name', 'Middle Initial', 'Last Name', 'Address', 'City', 'State', 'Zip Code',
                   'Social Security Number', 'Date of Birth']) AS pii_name
),
kept_columns AS (
    SELECT * FROM header_columns WHERE lower(name) NOT IN (SELECT lower(pii_name) FROM personal)
)"""


def _build_code_list_sql(field_name: str) -> str:
    json_path = f"""'$.formatted_responses."LexisNexis RiskView".data.{field_name}'"""
    return f"""if(json_type(doc, {json_path}) = 'ARRAY', from_json(json_extract(doc, {json_path}), '["VARCHAR"]'), NULL)"""


# Defines response_kinds (each line classified), responses (the six extracted fields) and flat_responses. DuckDB's
# JSON parser accepts trailing commas, NaN and Infinity, so these are rejected explicitly.
RESPONSE_CTES = rf"""
response_kinds AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
                WHEN regexp_full_match(line_text, '[ \t]*[{{][^\r\n]*') AND json_valid(line_text)
                     AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                            '(?i),\s*[]}}]|nan|inf') THEN 'record'
                ELSE 'malformed' END AS kind,
           if(kind = 'record', line_text, NULL)::JSON AS doc
    FROM response_lines
),
responses AS (
    SELECT line_id, file_name,
           if(json_type(doc, '$.timestamp') LIKE '%BIGINT', try_cast(doc ->> '$.timestamp' AS BIGINT), NULL) AS millis,
           epoch_ms(if(millis BETWEEN 0 AND 253402300799999, millis, NULL)) AS request_time,
           request_time::DATE AS request_date,
           doc ->> '$.external_entity_id' AS external_entity_id,
           doc ->> '$.formatted.snapshot_id' AS snapshot_id,
           {_build_code_list_sql("alert_codes")} AS alert_codes,
           {_build_code_list_sql("all_reason_codes")} AS all_reason_codes,
           {_build_code_list_sql("score_codes")} AS score_codes
    FROM response_kinds WHERE kind = 'record'
),
flat_responses AS (
    SELECT line_id, file_name, request_time, external_entity_id, snapshot_id,
           coalesce(list_aggregate(alert_codes, 'string_agg', ','), '') AS alert_codes,
           coalesce(list_aggregate(all_reason_codes, 'string_agg', ','), '') AS all_reason_codes,
           coalesce(list_aggregate(score_codes, 'string_agg', ','), '') AS score_codes,
           request_date
    FROM responses
)"""

# Defines winners (the latest staged update for each non-null key).
LATEST_UPDATES_CTE = """
winners AS (
    SELECT * FROM score_updates WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_uuid, trade_date ORDER BY batch_date DESC, update_id DESC) = 1
)"""

# Defines lake_keys (the highest stored score for each non-null key).
LAKE_KEYS_CTE = """
lake_keys AS (
    SELECT member_uuid, max(vantage_v3_score) AS vantage_v3_score, trade_date
    FROM credit_scores WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL
)"""


def build_merge_cte(target: str, source: str) -> str:
    """Build the ``merged`` CTE: the key and score columns of ``target`` after upserting ``source``, which must have
    unique keys."""
    return f"""
merged AS (
    SELECT member_uuid, if(s.trade_date IS NULL, t.vantage_v3_score, s.vantage_v3_score) AS vantage_v3_score, trade_date
    FROM {target} t FULL JOIN {source} s USING (member_uuid, trade_date)
)"""
