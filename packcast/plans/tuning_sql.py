"""DuckDB SQL queries for the reports on the tuning trial log."""

from packcast.domain import DEFAULT_MODEL_PARAMS
from packcast.plans.inputs_sql import build_query

_TRIALS_CTE = """
trials AS (
    SELECT study_id, trial_no, trial_state, losses, params.* FROM trial_log
    QUALIFY row_number() OVER (PARTITION BY study_id, trial_no ORDER BY entry_id DESC) = 1
)"""

RESUME_STUDY_QUEUE = build_query(
    _TRIALS_CTE,
    f"""
queued AS (
    SELECT * FROM trials
    WINDOW alike AS (PARTITION BY study_id, {", ".join(DEFAULT_MODEL_PARAMS)})
    QUALIFY NOT bool_or(trial_state = 'COMPLETE') OVER alike
        AND trial_no = min(trial_no) FILTER (trial_state IN ('WAITING', 'RUNNING')) OVER alike
)""",
    """
SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY trial_no)::INT AS queue_no,
       trial_no, if(trial_state = 'WAITING', 'waiting', 'interrupted') AS origin
FROM queued
UNION ALL
SELECT study_id, 0, max(trial_no) + 1, 'known_good' FROM trials GROUP BY study_id""",
)

BEST_TRIALS = build_query(
    _TRIALS_CTE,
    """
progress AS (
    SELECT study_id, count(*) AS n_trials,
           count(*) FILTER (trial_state = 'COMPLETE' AND isfinite(losses)) AS n_complete
    FROM trials GROUP BY study_id
),
best AS (
    SELECT * EXCLUDE (trial_state) RENAME (trial_no AS best_trial_no, losses AS best_losses)
    FROM trials WHERE trial_state = 'COMPLETE' AND isfinite(losses)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY losses, trial_no) = 1
)""",
    "SELECT * FROM progress LEFT JOIN best USING (study_id)",
)
