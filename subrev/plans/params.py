"""Default report parameters: the reporting horizon and as-of dates.

Jobs take these as keyword arguments, so a scheduler can move them forward.
"""

import datetime as dt

# First and last month of the monthly customer series.
FIRST_MONTH = dt.date(2022, 1, 1)
LAST_MONTH = dt.date(2025, 6, 1)
# Day up to which open periods are billed and exposure is counted.
AS_OF = dt.date(2025, 6, 30)
# Day of the historical customer snapshot.
SNAPSHOT_DATE = dt.date(2023, 12, 31)
# Cutoff of the churn-risk score and the length of the window it predicts.
CHURN_CUTOFF = dt.date(2024, 12, 31)
CHURN_HORIZON_DAYS = 90
# Cutoff of the cash forecast per customer and the days it looks ahead.
CASH_CUTOFF = dt.date(2024, 12, 31)
CASH_HORIZON_DAYS = 180
# First cutoff whose MRR forecast is held against what came after it.
FIRST_RANGE_CUTOFF = dt.date(2023, 12, 31)
