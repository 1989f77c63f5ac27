"""Default parameters for the sample tables. The CLI uses them only when explicitly requested."""

from datetime import date

RUN_DATE = date(2024, 10, 5)

EARLIER_PERIOD = "2024-07"
LATER_PERIOD = "2024-08"
DRILLDOWN_NAME = "Velmorix"
CLOSING_MONTH = "2024-10"

EXTRACT_MONTH = "2024-07"
SPLIT_MONTHS = ("2023-07", "2023-08")
ARCHIVE_CUTOFF = date(2023, 4, 1)
RENEWAL_HORIZON = date(2024, 12, 31)

HOME_CURRENCY = "INR"
OTHER_CURRENCY = "USD"
OPEN_USAGE_MONTH = "2024-10"
BILLED_USAGE_MONTH = date(2024, 6, 1)

FORECAST_START = date(2024, 9, 1)
CHURN_SCORING_MONTH = "2024-05"

INVOICE_PAIRS = (("G718015779", "G719021770"), ("G719021770", "G719173208"))
COMMITMENT_START = date(2024, 6, 1)
COMMITMENT_END = date(2024, 8, 31)
COMMITMENT_DISCOUNT = 0.3
