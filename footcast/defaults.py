"""Default job settings. Each job exposes the settings it uses as keyword arguments."""

from datetime import date

from footcast.period import Period

# Providers included in reports, the group ID for unclassified people, and the minimum age of the "older" groups.
PROVIDERS = (6,)
UNKNOWN_GROUP = 41
OLDER_GROUP_MIN_AGE = 50

# The model trained before the distribution shift, and the model retrained after it.
BASELINE_MODEL = "baseline"
EVALUATION_MODEL = "evaluation"

# On this date the sensors' age estimates shifted upward, while total counts stayed the same.
SHIFT_DATE = date(2022, 4, 21)
BEFORE_SHIFT = Period.parse("2022-03-07..2022-04-20")
AFTER_SHIFT = Period.parse("2022-04-21..2022-05-29")
AROUND_SHIFT = Period(BEFORE_SHIFT.first, AFTER_SHIFT.last)
COHORT_GO_LIVE_CUTOFF = date(2022, 3, 1)

# Forecasts are validated per cell over 16 days on each side of the shift, and per week over two years.
VALIDATION_PERIOD = Period.parse("2022-03-15..2022-03-30")
VALIDATION_AFTER_SHIFT = Period.parse("2022-05-10..2022-05-25")
FORECAST_PERIOD = Period.parse("2022-01-01..2023-12-31")

# Horizons of the published forecasts. Each starts the day after its historical data ends.
HOURLY_HORIZON = Period.parse("2022-09-01..2023-12-31")
DAILY_HORIZON = Period.parse("2022-12-31..2023-12-31")

# Date ranges for holiday encoding and for looking up closure days.
ENCODING_PERIOD = Period.parse("2020-01-01..2023-12-31")
CLOSURE_LOOKUP_PERIOD = Period.parse("2019-12-01..2024-01-31")

# Hyperparameters of the daily forecaster.
TRAIN_DAYS = 720
HIDDEN_UNITS = 5
EPOCHS = 100

# Number of micro-batches used to replay a stored table through a streaming job.
REPLAY_BATCHES = 3

SEED = 1
