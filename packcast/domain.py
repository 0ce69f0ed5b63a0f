"""Business constants used as operator defaults and job settings."""

from datetime import date

# A series is one game at one outlet. ``ds`` is the week-ending date (Sunday).
SERIES_KEYS = ("game_code", "outlet_id")
WEEK_KEYS = (*SERIES_KEYS, "ds")

# Minimum history for modelling, planning horizon and yearly seasonal period, all in weeks.
MIN_HISTORY = 30
HORIZON = 14
SEASON_LENGTH = 52

# Training cutoff dates (inclusive) for the five backtest folds.
CUTOFFS = (
    date(2017, 10, 1),
    date(2017, 12, 31),
    date(2018, 4, 22),
    date(2018, 8, 5),
    date(2018, 10, 28),
)

# New Year weeks, when sales are far higher than in any other week.
PEAK_WEEKS = (date(2017, 12, 31), date(2018, 12, 30))

# Cost per ticket shipped but not sold.
SURPLUS_COST = 5

# Random seed for all model training and hyperparameter searches.
SEED = 424242

# Known-good gradient boosting hyperparameters, used as the first trial of every tuning study.
DEFAULT_MODEL_PARAMS = {
    "n_estimators": 1400,
    "max_depth": 7,
    "max_bin": 163,
    "learning_rate": 0.0688,
    "num_leaves": 87,
    "colsample_bytree": 0.5,
    "colsample_bynode": 0.6,
    "lambda_l1": 6.4,
    "max_delta_step": 0.0,
    "subsample_freq": 14,
    "min_child_samples": 13,
    "subsample": 0.8,
    "cegb_penalty_split": 0.0,
}
