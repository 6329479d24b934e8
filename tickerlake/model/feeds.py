"""The five feeds and their message envelope format.

An envelope is one JSON object. Its `category` key holds a tag such as `price_3`; every other key is a symbol that
maps to that symbol's record. Listing records are flat; all others are `{"symbol": ..., "metrics": <API response>}`.
"""

LISTING = "stock_info"
PROFILE = "company_info"
FINANCIALS = "basic_financial"
PRICE = "price"
NEWS = "news"

# Listed in publish order.
FEEDS = (LISTING, PROFILE, FINANCIALS, PRICE, NEWS)

TAG_KEY = "category"
MAX_MESSAGE_BYTES = 1_000_000
NEWS_LOOK_BACK_DAYS = 7

# Current price, change, percent change, daily high, low and open, and previous close.
QUOTE_VALUES = ("c", "d", "dp", "h", "l", "o", "pc")
