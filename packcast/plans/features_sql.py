"""DuckDB SQL reference queries for the feature engineering jobs."""

from packcast.operators.features import SIGNALS
from packcast.plans.inputs_sql import SERIES_WINDOW_SPEC, ZERO_FILLED_CTE, build_query

_SIGNALS_CTE = f"""{ZERO_FILLED_CTE},
signals AS (
    SELECT *, (lag(y, 14) OVER w)::DOUBLE AS previous,
           if(pos > 17, sum(y) OVER (w ROWS BETWEEN 17 PRECEDING AND 14 PRECEDING) / 4, NULL)
               AS mean_w4,
           if(pos > 21, sum(y) OVER (w ROWS BETWEEN 21 PRECEDING AND 14 PRECEDING) / 8, NULL)
               AS mean_w8,
           if(pos > 25, sum(y) OVER (w ROWS BETWEEN 25 PRECEDING AND 14 PRECEDING) / 12, NULL)
               AS mean_w12,
           (lag(y, 14) OVER w - lag(y, 15) OVER w)::DOUBLE AS deviation
    FROM zero_filled WINDOW w AS ({SERIES_WINDOW_SPEC})
)"""

_WINDOWS_CTE = f"""{_SIGNALS_CTE},
windows AS (
    SELECT game_code, outlet_id, ds, {", ".join(f"list({s}) OVER w AS {s}" for s in SIGNALS)}
    FROM signals WINDOW w AS ({SERIES_WINDOW_SPEC} ROWS 7 PRECEDING) QUALIFY pos >= 33
)"""


def _build_window_query(
    formulas: dict[str, str], deviation_formulas: dict[str, str] | None = None
) -> str:
    """Build a query that applies ``formulas`` to the rolling window of every signal.

    ``@`` is the placeholder for the window. ``deviation_formulas`` apply only to ``deviation``.
    """
    features = [
        (signal, *formula) for signal in SIGNALS for formula in formulas.items()
    ]
    features += [
        ("deviation", *formula) for formula in (deviation_formulas or {}).items()
    ]
    columns = (
        f"{sql.replace('@', signal)} AS {signal}__{name}"
        for signal, name, sql in features
    )
    select = f"SELECT game_code, outlet_id, ds, {', '.join(columns)} FROM windows"
    return build_query(_WINDOWS_CTE, select)


def _count_if_expr(condition: str) -> str:
    return f"len(list_filter(@, lambda x: {condition}))::DOUBLE"


def _binary_encode_expr(ordinal: str, cardinality: str) -> str:
    bit_positions = f"range(ceil(log2({cardinality}))::INT, -1, -1)"
    return f"list_transform({bit_positions}, lambda place: ((coalesce({ordinal}, 0) >> place) & 1)::INT)"


BINARY_ENCODE_KEYS = build_query(
    """
train AS (SELECT * FROM fold_features WHERE split_name = 'train'),
games AS (
    SELECT fold, game_code, rank() OVER (PARTITION BY fold ORDER BY game_code) AS game_no
    FROM train GROUP BY fold, game_code
),
outlets AS (
    SELECT fold, outlet_id, rank() OVER (PARTITION BY fold ORDER BY outlet_id) AS outlet_no
    FROM train GROUP BY fold, outlet_id
),
sizes AS (
    SELECT fold, count(DISTINCT game_code) AS n_games, count(DISTINCT outlet_id) AS n_outlets
    FROM train GROUP BY fold
)""",
    f"""
SELECT sample_id, fold, game_code, outlet_id, {_binary_encode_expr("game_no", "n_games")} AS game_bits,
       {_binary_encode_expr("outlet_no", "n_outlets")} AS outlet_bits
FROM fold_features JOIN sizes USING (fold)
LEFT JOIN games USING (fold, game_code) LEFT JOIN outlets USING (fold, outlet_id)""",
)

CONTEXT_FEATURES = build_query(
    ZERO_FILLED_CTE,
    """
network AS (SELECT ds + 98 AS ds, sum(y) AS total FROM weekly GROUP BY 1),
games AS (SELECT game_code, ds + 98 AS ds, sum(y) AS total FROM weekly GROUP BY 1, 2),
outlets AS (SELECT outlet_id, ds + 98 AS ds, sum(y) AS total FROM weekly GROUP BY 1, 2),
last_year AS (SELECT game_code, outlet_id, ds + 364 AS ds, y AS total FROM zero_filled)""",
    """
SELECT game_code, outlet_id, ds, y, last_year.total::DOUBLE AS last_year_sales,
       network.total::DOUBLE AS general_sales,
       coalesce(games.total, 0 * network.total)::DOUBLE AS game_sales,
       coalesce(outlets.total, 0 * network.total)::DOUBLE AS outlet_sales
FROM zero_filled LEFT JOIN last_year USING (game_code, outlet_id, ds) LEFT JOIN network USING (ds)
LEFT JOIN games USING (game_code, ds) LEFT JOIN outlets USING (outlet_id, ds)""",
)

BASE_SIGNALS = build_query(_SIGNALS_CTE, "SELECT * EXCLUDE (pos) FROM signals")

WINDOW_STATS = _build_window_query(
    {
        "sum": "list_sum(@)",
        "mean": "list_avg(@)",
        "median": "list_median(@)",
        "min": "list_min(@)",
        "max": "list_max(@)",
        "energy": "list_sum(list_transform(@, lambda x: x * x))",
    }
)

WINDOW_QUANTILES = _build_window_query(
    {
        f"q{percent}": f"list_aggregate(@, 'quantile_cont', {percent / 100})"
        for percent in (10, 20, 30, 40, 60, 70, 80, 90)
    }
)

WINDOW_FOURIER = _build_window_query(
    {"fft_real": "list_sum(@)", "fft_abs": "abs(list_sum(@))"},
    {"fft_angle": "degrees(atan2(0, list_sum(@)))"},
)

WINDOW_WAVELETS = _build_window_query(
    {f"cwt{w}": f"""list_sum(list_transform(@[1:4], lambda x, i:
            x * 2 / (sqrt(3 * {w}) * pi() ** 0.25) * (1 - ((i - 0.5) / {w}) ** 2)
              * exp(-((i - 0.5) ** 2) / (2 * {w} * {w}))))""" for w in (2, 5, 10, 20)}
)

WINDOW_BENFORD = build_query(
    _WINDOWS_CTE,
    f"""
digits AS (
    SELECT *, list_transform(win, lambda x: regexp_extract(x::VARCHAR, '[1-9]')) AS firsts
    FROM (UNPIVOT windows ON {", ".join(SIGNALS)} INTO NAME signal VALUE win)
),
fits AS (
    SELECT game_code, outlet_id, ds, signal, nullif(
        corr(len(list_filter(firsts, lambda x: x = d::VARCHAR)), log10(1 + 1 / d)), 'NaN'::DOUBLE
    ) AS fit
    FROM digits, range(1, 10) AS numbers(d) GROUP BY game_code, outlet_id, ds, signal
)""",
    f"""
SELECT game_code, outlet_id, ds,
       {", ".join(f"max(fit) FILTER (signal = '{s}') AS {s}__benford" for s in SIGNALS)}
FROM fits GROUP BY game_code, outlet_id, ds""",
)

WINDOW_DEVIATION_COUNTS = _build_window_query(
    {},
    {
        "share_above": f"{_count_if_expr('x >= 0')} / 8",
        "share_below": f"{_count_if_expr('x <= 0')} / 8",
        "count_near_zero": _count_if_expr("x >= -1 AND x < 1"),
        "count_non_negative": _count_if_expr("x >= 0 AND x < 1e12"),
    },
)
