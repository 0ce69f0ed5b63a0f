"""DuckDB reference queries for the loading jobs."""

from packcast.plans.inputs_sql import (
    GRID_CTE,
    SERIES_WINDOW_SPEC,
    WEEKLY_CTE,
    build_query,
)


def _parse_date_expr(expr: str) -> str:
    is_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} > '0001'"
    return f"CASE WHEN {is_date} THEN try_cast({expr} AS DATE) END"


INGEST_SALES_EXPORT = build_query(
    r"""
cells AS (
    SELECT line_id, file_name, list_transform(
        string_split(raw_line, ','),
        lambda c: regexp_replace(trim(c, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\1')
    ) AS c
    FROM export_lines
)""",
    f"""
checked AS (
    SELECT *, CASE
        WHEN len(c) IS DISTINCT FROM 8 THEN 'bad_shape'
        WHEN c[2] <> '' AND {_parse_date_expr("c[2]")} IS NULL THEN 'bad_value'
        WHEN len(list_filter(c[1:1] || c[3:8], lambda v: v <> '' AND NOT (
            regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
        ))) > 0 THEN 'bad_value'
        WHEN '' IN (c[2], c[3], c[4], c[8]) THEN 'missing'
        ELSE 'ok'
    END AS status, CASE WHEN status = 'ok' THEN c END AS ok
    FROM cells WHERE c[2] IS DISTINCT FROM 'ds'
)""",
    """
SELECT line_id, file_name, status,
       try_cast(ok[1] AS BIGINT) AS row_id, try_cast(ok[2] AS DATE) AS ds,
       try_cast(ok[3] AS BIGINT) AS game_code, try_cast(ok[4] AS BIGINT) AS outlet_id,
       try_cast(ok[5] AS BIGINT) AS district_id, try_cast(ok[6] AS BIGINT) AS region_id,
       try_cast(ok[7] AS BIGINT) AS draw_id, try_cast(ok[8] AS BIGINT) AS sold
FROM checked""",
)

LOAD_ACTUALS_FOLDER = build_query(
    """
stripped AS (
    SELECT * REPLACE (trim(ds, ' ') AS ds, trim(game_code, ' ') AS game_code)
    FROM actuals_inbox WHERE contains(file_name, 'parquet')
)""",
    f"""
typed AS (
    SELECT file_name,
           CASE WHEN ds[11:11] IN ('', ' ', 'T') THEN {_parse_date_expr("ds[1:10]")} END AS ds,
           CASE WHEN regexp_full_match(game_code, '[0-9]{{1,18}}')
                THEN try_cast(game_code AS BIGINT) END AS game_code,
           outlet_id,
           CASE WHEN abs(sold) < 1e18 THEN try_cast(trunc(sold) AS BIGINT) END AS sold
    FROM stripped
)""",
    """
SELECT *, ds IS NOT NULL AND game_code IS NOT NULL AND outlet_id IS NOT NULL
          AND sold IS NOT NULL AS is_valid
FROM typed""",
)

LOAD_FOLD_SPLITS = build_query(
    """
listed AS (SELECT *, list_value(*COLUMNS('^f_')) AS inputs FROM fold_features),
flagged AS (
    SELECT *, len(list_filter(inputs, lambda f: f IS NULL OR isnan(f))) > 0 AS incomplete,
           min(ds) FILTER (split_name = 'test') OVER (PARTITION BY fold) AS test_start,
           bool_or(split_name = 'train') OVER (PARTITION BY fold, outlet_id) AS trained
    FROM listed
)""",
    """
SELECT fold, split_name, count(*) AS n_rows, count(DISTINCT (game_code, outlet_id)) AS n_series,
       min(ds) AS first_ds, max(ds) AS last_ds,
       count(*) FILTER (sold IS NULL) AS n_unlabelled,
       count(*) FILTER (incomplete) AS n_incomplete,
       count(*) - count(DISTINCT (game_code, outlet_id, ds)) AS n_repeated,
       count(*) FILTER (split_name = 'train' AND ds >= test_start) AS n_leaking,
       count(*) FILTER (NOT trained) AS n_unseen
FROM flagged GROUP BY fold, split_name""",
)

IMPORT_WIDE_SHEETS = build_query(
    """
texts AS (SELECT sheet_id, string_split(csv_text, chr(10)) AS lines FROM archive_sheets),
lines AS (
    SELECT sheet_id, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM texts
),
cells AS (
    SELECT sheet_id, line_no, generate_subscripts(fields, 1) AS column_no,
           trim(unnest(fields), ' ' || chr(13)) AS cell
    FROM lines
),
labels AS (
    SELECT sheet_id, column_no, split_part(cell, '_', 1)::BIGINT AS game_code,
           split_part(cell, '_', 2)::BIGINT AS outlet_id
    FROM cells
    WHERE line_no = 1 AND column_no > 1 AND regexp_full_match(cell, '[0-9]{1,18}_[0-9]{1,18}')
)""",
    f"""
dates AS (
    SELECT sheet_id, line_no, {_parse_date_expr("cell")} AS ds
    FROM cells WHERE line_no > 1 AND column_no = 1 AND ds IS NOT NULL
)""",
    r"""
SELECT sheet_id, line_no::INT AS line_no, column_no::INT AS column_no, game_code, outlet_id, ds,
       CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END AS y
FROM dates JOIN labels USING (sheet_id) LEFT JOIN cells USING (sheet_id, line_no, column_no)""",
)

EXPORT_WIDE_SHEETS = build_query(
    GRID_CTE,
    f"""
districts AS (
    SELECT game_code, outlet_id, coalesce(max(district_id), -1) AS district_id
    FROM facts JOIN kept USING (game_code, outlet_id) GROUP BY ALL
),
backward AS (
    SELECT * REPLACE (last_value(y IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC} DESC) AS y) FROM grid
)""",
    """
SELECT district_id, 0 AS line_no,
       'date,' || string_agg(game_code || '_' || outlet_id, ',' ORDER BY game_code, outlet_id)
           AS csv_line
FROM districts GROUP BY district_id
UNION ALL
SELECT district_id, pos::INT,
       ds || ',' || string_agg(coalesce(y::VARCHAR, ''), ',' ORDER BY game_code, outlet_id)
FROM backward JOIN districts USING (game_code, outlet_id) GROUP BY district_id, pos, ds""",
)

UPSERT_WEEKLY_PANEL = build_query(
    WEEKLY_CTE,
    """
loads AS (SELECT *, reported_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' AS early FROM facts)""",
    """
SELECT game_code, outlet_id, ds, (sum(sold) FILTER (early))::BIGINT AS y_before,
       sum(sold)::BIGINT AS y,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END
           AS action
FROM loads GROUP BY game_code, outlet_id, ds""",
)

CONSOLIDATE_SALES_HISTORY = build_query(
    f"""
reports AS (
    SELECT 1 AS rank, game_code, outlet_id, ds, sold FROM weekly_actuals
    UNION ALL SELECT 1, game_code, outlet_id, ds, sold FROM ({LOAD_ACTUALS_FOLDER}) WHERE is_valid
    UNION ALL SELECT 2, game_code, outlet_id, ds, sold FROM ticket_sales
    UNION ALL SELECT 2, game_code, outlet_id, ds, sold FROM ({INGEST_SALES_EXPORT})
),
offered AS (
    SELECT rank, game_code, outlet_id, ds, sum(sold)::DOUBLE AS y, count(sold) AS n_rows
    FROM reports GROUP BY ALL
    UNION ALL
    SELECT 3, game_code, outlet_id, ds, last(y ORDER BY sheet_id, line_no, column_no), count(y)
    FROM ({IMPORT_WIDE_SHEETS}) WHERE y IS NOT NULL GROUP BY ALL
)""",
    """
SELECT game_code, outlet_id, ds, ['actuals', 'sales', 'archive'][rank] AS source_name, y, n_rows
FROM offered WHERE COLUMNS(*) IS NOT NULL
QUALIFY rank = min(rank) OVER (PARTITION BY game_code, outlet_id, ds)""",
)
