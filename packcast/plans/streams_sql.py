"""DuckDB SQL queries for the final state of the streaming tables after all files are processed."""

from packcast.plans.inputs_sql import (
    OUTCOMES_CTE,
    SHIPPED_CTE,
    WEEKLY_CTE,
    shipment_expr,
    build_query,
)

STREAM_WEEKLY_PANEL = build_query(
    WEEKLY_CTE,
    """
SELECT game_code, outlet_id, ds, sum(sold)::BIGINT AS y, count(*) AS n_reports,
       max(reported_at) AS last_reported_at
FROM (SELECT DISTINCT ON (row_id) * FROM facts) GROUP BY ALL""",
)

STREAM_GAME_WEEK_TOTALS = build_query(
    """
reports AS (
    SELECT *, make_timestamp(epoch_us(reported_at))::DATE > ds + 7 AS late FROM ticket_sales
    WHERE game_code IS NOT NULL AND ds IS NOT NULL AND sold IS NOT NULL
)""",
    """
SELECT game_code, ds, sum(sold)::BIGINT AS sold, sum(if(late, 0, sold))::BIGINT AS on_time_sold,
       sum(if(late, sold, 0))::BIGINT AS late_sold, count(*) AS n_rows,
       count(*) FILTER (late) AS n_late
FROM reports GROUP BY game_code, ds""",
)

STREAM_REPLENISHMENT = build_query(
    WEEKLY_CTE,
    """
recent AS (
    SELECT * FROM weekly
    QUALIFY row_number() OVER (PARTITION BY game_code, outlet_id ORDER BY ds DESC) <= 4
),
series AS (
    SELECT game_code, outlet_id, max(ds) AS last_ds, count(*)::INT AS n_weeks,
           sum(y) / count(*) AS forecast
    FROM recent GROUP BY ALL
)""",
    f"""
SELECT series.*, {shipment_expr("trunc(forecast)::BIGINT")} AS shipment
FROM series LEFT JOIN game_policy USING (game_code)""",
)

STREAM_PACK_DEMAND = build_query(
    SHIPPED_CTE,
    """
SELECT model, ds, game_code, count(*) AS n_outlets, sum(d)::BIGINT AS tickets,
       tickets // pack_size AS packs
FROM shipped GROUP BY model, ds, game_code, pack_size""",
)

STREAM_SHORTAGES = build_query(
    OUTCOMES_CTE,
    """
SELECT model, game_code, outlet_id, ds, d AS shipment, a AS actual, a - d AS lost_sales,
       (a - d) * price AS lost_sales_losses
FROM outcomes WHERE a > d""",
)
