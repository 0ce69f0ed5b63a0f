"""Common table expressions (CTEs) and helpers shared by the DuckDB reference queries."""

from packcast.domain import CUTOFFS


def build_query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into a single query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def shipment_expr(demand: str) -> str:
    """Build the SQL expression for the shipment quantity, using the row's policy columns."""
    net_pack_size_x100 = "((100 - writeoff_pct) * pack_size)"
    return f"(greatest((({demand}) * 100 + {net_pack_size_x100} - 1) // {net_pack_size_x100}, 1) * pack_size)"


def neighbor_fill_cte(cte_name: str, keys: str, source: str) -> str:
    """Build a recursive CTE with the ``ys`` lists of ``source`` after each neighbour fill pass."""
    return f"""
{cte_name} AS (
    SELECT {keys}, ys FROM {source}
    UNION ALL
    SELECT {keys},
           list_transform(ys, lambda y, i: coalesce(y, list_avg(ys[greatest(i - 4, 1):i + 3])))
    FROM {cte_name} WHERE list_count(ys) < len(ys)
)"""


FOLDS_CTE = """
folds(fold, cutoff) AS (VALUES {})""".format(
    ", ".join(f"({fold}, DATE '{cutoff}')" for fold, cutoff in enumerate(CUTOFFS, 1))
)

WEEKLY_CTE = """
facts AS (
    SELECT * FROM ticket_sales
    WHERE game_code IS NOT NULL AND outlet_id IS NOT NULL AND ds IS NOT NULL AND sold IS NOT NULL
),
weekly AS (SELECT game_code, outlet_id, ds, sum(sold)::BIGINT AS y FROM facts GROUP BY ALL)"""

GRID_CTE = f"""{WEEKLY_CTE},
calendar AS (SELECT ds, row_number() OVER (ORDER BY ds) AS pos FROM weekly GROUP BY ds),
kept AS (SELECT game_code, outlet_id FROM weekly GROUP BY ALL HAVING count(*) >= 30),
grid AS (
    SELECT game_code, outlet_id, ds, pos, y
    FROM (SELECT * FROM kept, calendar) LEFT JOIN weekly USING (game_code, outlet_id, ds)
)"""

ZERO_FILLED_CTE = f"""{GRID_CTE},
zero_filled AS (SELECT * REPLACE (coalesce(y, 0) AS y) FROM grid)"""

FILLED_CTE = f"""{GRID_CTE},
lists AS (SELECT game_code, outlet_id, list(y::DOUBLE ORDER BY pos) AS ys FROM grid GROUP BY ALL),
{neighbor_fill_cte("passes", "game_code, outlet_id", "lists")},
filled AS (
    SELECT game_code, outlet_id, ds, pos, ys[pos] AS y
    FROM passes, calendar WHERE list_count(ys) = len(ys)
)"""

SERIES_WINDOW_SPEC = "PARTITION BY game_code, outlet_id ORDER BY pos"

ACTUALS_CTE = """
actuals AS (
    SELECT game_code, outlet_id, ds, sum(coalesce(sold, 0))::BIGINT AS actual
    FROM weekly_actuals GROUP BY ALL
)"""

LATEST_FORECASTS_CTE = """
latest AS (
    SELECT * FROM planner_forecasts
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model, ds, game_code, outlet_id)
)"""

SHIPPED_CTE = f"""{LATEST_FORECASTS_CTE},
shipped AS (
    SELECT *, trunc(forecast)::BIGINT AS p, {shipment_expr("p")} AS d
    FROM latest JOIN game_policy USING (game_code) WHERE isfinite(forecast)
)"""

OUTCOMES_CTE = f"""{SHIPPED_CTE},{ACTUALS_CTE},
outcomes AS (
    SELECT *, coalesce(actual, 0) AS a, {shipment_expr("a")} AS t
    FROM shipped LEFT JOIN actuals USING (game_code, outlet_id, ds)
)"""

LOST_SALES_EXPR = "sum(greatest(a - d, 0))::BIGINT AS lost_sales"
OVER_SALES_EXPR = "sum(greatest(d - a, 0))::BIGINT AS over_sales"
OVER_PLAN_SALES_EXPR = "sum(greatest(d - t, 0))::BIGINT AS over_plan_sales"
