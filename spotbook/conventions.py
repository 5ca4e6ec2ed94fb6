"""Business constants shared across the library."""

from datetime import timedelta

USD = "USD"
FX_SPOT = "FX_SPOT"

# A rate older than this is stale and blocks a valuation; a rate of exactly this age is still valid.
MAX_RATE_AGE = timedelta(hours=24)

# Times of day in UTC: daily rates are timestamped at the open, daily valuations at the close.
MARKET_OPEN = timedelta(hours=9)
MARKET_CLOSE = timedelta(hours=17)

# Widths of the text columns in the relational schema.
MAX_SYMBOL_LENGTH = 10
MAX_POSITION_SYMBOL_LENGTH = 50
MAX_NAME_LENGTH = 255
CURRENCY_CODE_LENGTH = 3

# Well above the 17,576 three-letter uppercase codes; jobs that list currencies reject longer lists.
MAX_CURRENCIES = 50_000
