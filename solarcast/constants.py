"""Model and report constants shared by every job."""

# Target column: mean AC power over a quarter-hour, in watts.
TARGET = "pv_power_w_avg"

# Model features, in the order the coefficients are reported.
FEATURES = (
    "weather_cloud_pct",
    "weather_condition_text",
    "sun_azimuth_sin",
    "sun_azimuth_cos",
    "sun_elevation_deg",
    "is_daylight",
)

# Lasso penalty strengths searched by cross-validation, in grid order.
ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0)

# Columns of a published report (forecast or outcome), after site_id and ts.
REPORT_COLUMNS = (
    "pv_power_w_avg",
    "weather_temperature",
    "weather_cloud_pct",
    "weather_precip_mm",
    "weather_pressure_hpa",
    "weather_condition_text",
    "sun_azimuth_sin",
    "sun_azimuth_cos",
    "sun_elevation_deg",
    "is_daylight",
)

# Quarter-hour grid.
SLOTS_PER_DAY = 96
SLOT_HOURS = 0.25

# Chronological split: train below 80 %, validation below 90 %, test the rest.
TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.9

# Rows dropped from the end of the history before splitting (one day of slots).
DROP_LAST_ROWS = 96

# Expanding-window cross-validation folds.
N_FOLDS = 5

# Report kinds in the dated report store.
KIND_PREDICTION = "Prediction"
KIND_OUTCOME = "Utfall"

# Site key used when a job runs over a fleet.
SITE_KEYS = ("site_id",)

# Bidding area given to sites whose area is unknown.
UNKNOWN_AREA = "UNKNOWN"

# The date the bundled fleet snapshot was taken; the default run date.
SNAPSHOT_DATE = "2025-06-29"

# First and last day of the bundled fleet data, the default span of backfills.
SPAN_START = "2025-06-01"
SPAN_END = "2025-06-30"
