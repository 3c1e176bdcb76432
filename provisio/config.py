"""Business parameters of the loss model, with their standard values.

Every operator takes these as keyword arguments so a portfolio with other
rules can override them; the values here are the defaults of the model.
"""

from __future__ import annotations

# Key and label columns of the inputs.
CLIENT = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
MONTH = "MONTHS_BALANCE"
DPD = "SK_DPD"
LABEL = "TARGET"

# Staging thresholds in days past due: above IMPAIRED_DPD is stage 3, from
# WATCH_DPD_LOW to IMPAIRED_DPD is stage 2, and a month-on-month rise of at
# least DPD_JUMP days is also stage 2.
IMPAIRED_DPD = 90
WATCH_DPD_LOW = 31
DPD_JUMP = 30

# Stage from PD when no repayment history exists: PD above 0.5 is stage 3,
# above 0.2 stage 2, otherwise stage 1.
PD_STAGE3 = 0.5
PD_STAGE2 = 0.2

# Loss given default: secured by real estate (flag exactly 'Y') or not.
REALTY_FLAG = "FLAG_OWN_REALTY"
REALTY_YES = "Y"
LGD_SECURED = 0.45
LGD_UNSECURED = 0.75

# Stage-1 loss uses a 12-month PD, taken as lifetime PD divided by this.
HORIZON_DIVISOR = 3.0

# Scorecard points: SCORE = SCORE_MIN + (1 - PD) * SCORE_SPAN, in [300, 850].
SCORE_MIN = 300.0
SCORE_SPAN = 550.0

# Score bands as closed integer ranges (low, high, label), then the label for
# anything outside them.
SCORE_BANDS = (
    (300, 449, "300-449 (High Risk)"),
    (450, 599, "450-599 (Medium Risk)"),
    (600, 749, "600-749 (Low Risk)"),
    (750, 850, "750-850 (Very Low Risk)"),
)
OUT_OF_RANGE_BAND = "Out of Range"

# The four fixed stress scenarios (name, PD multiplier), in display order.
FIXED_SCENARIOS = (
    ("Baseline", 1.0),
    ("Mild Stress", 1.5),
    ("Moderate Stress", 2.0),
    ("Severe Stress", 3.0),
)

# PSI status thresholds and labels.
PSI_STABLE_BELOW = 0.10
PSI_MONITOR_BELOW = 0.25
PSI_STABLE = "STABLE"
PSI_MONITOR = "MONITOR"
PSI_REVIEW = "REVIEW NEEDED"
PSI_BUCKETS = 10
PSI_ZERO_SHARE = 1e-4

# Numeric model inputs that are median-imputed, in model order.
NUMERIC_FEATURES = (
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
    "DAYS_BIRTH", "DAYS_EMPLOYED",
    "CNT_CHILDREN", "REGION_RATING_CLIENT",
    "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
    "AMT_REQ_CREDIT_BUREAU_YEAR",
)
# Categorical inputs that are dummy-encoded, in model order.
CATEGORICAL_FEATURES = ("NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_INCOME_TYPE")
# Imputed columns that reach the model only through derived features.
NOT_MODEL_INPUTS = ("AMT_CREDIT", "DAYS_BIRTH", "DAYS_EMPLOYED")
DERIVED_FEATURES = ("CREDIT_INCOME_RATIO", "AGE_YEARS", "YEARS_EMPLOYED")
# Sentinel-free employment rule: positive DAYS_EMPLOYED means not employed.
DAYS_PER_YEAR = 365.0

# Logistic model: inverse L2 strength C, iteration cap, and the hold-out share.
INVERSE_REGULARISATION = 0.1
MAX_ITER = 1000
TEST_SHARE = 0.2
SPLIT_SEED = 42

# Histogram bins per class for the PD density table.
DENSITY_BINS = 50
