"""Domain constants and default parameters of the ledger application.

These values fix the meaning of the data, so they must stay exactly as the
card system writes them.
"""

from decimal import Decimal

# Transaction type labels as stored in the ledger: purchase, top-up, refund.
PURCHASE = "消费"
TOP_UP = "充值"
REFUND = "退款"
# Credits raise the balance; every other type (purchases, unknown types) lowers it.
CREDIT_TYPES = (TOP_UP, REFUND)

# Alert kinds: a single large purchase, and a rapid run of purchases.
LARGE_ALERT = "大额消费"
BURST_ALERT = "高频消费"
# Alert descriptions: "single > {threshold}" and "{window} min: {n} times".
LARGE_DESC_TEMPLATE = "单笔 > {threshold}"
BURST_DESC_PREFIX = "分内 "
BURST_DESC_SUFFIX = " 次"

# Default parameters.
OPENING_BALANCE = Decimal("500.00")
LARGE_THRESHOLD = Decimal("200.00")
BURST_WINDOW_MINUTES = 10
BURST_MIN_COUNT = 3
LOW_SPEND_THRESHOLD = Decimal("140.00")
PEAK_HOURS_K = 3
TOP_LOCATIONS_K = 5

# Meal slots by hour of day, inclusive ranges; every other hour is "other".
MEAL_SLOTS = (("breakfast", 6, 9), ("lunch", 11, 13), ("dinner", 17, 19))

# Money type used for every stored amount and balance.
MONEY = "decimal(18,2)"

# Ledger column order (the eleven stored fields).
LEDGER_COLUMNS = (
    "id", "student_id", "name", "major", "grade", "balance", "ts",
    "amount", "merchant_type", "location", "tx_type",
)
# The ten exported text fields, in CSV header order.
EXPORT_COLUMNS = (
    "student_id", "name", "major", "grade", "balance", "timestamp",
    "amount", "merchant_type", "location", "tx_type",
)
