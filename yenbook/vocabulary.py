"""Domain constants: the codes, labels and markers used in the ledger and related tables."""

YEN = "JPY"
DOLLAR = "USD"
EURO = "EUR"
STABLECOINS = ("USDT", "USDC")

# Maps price provider coin IDs to ledger symbols.
COIN_SYMBOLS = {"bitcoin": "BTC", "ethereum": "ETH"}
COINS = tuple(COIN_SYMBOLS.values())

# Fallback USD prices that the rate matrix may show, flagged as placeholders, for months with no coin price.
PLACEHOLDER_USD_PRICES = {"BTC": 65000, "ETH": 3500}

# Maps alternative currency codes to their canonical form.
CURRENCY_ALIASES = {
    "YEN": "JPY",
    "JPN": "JPY",
    "NT$": "TWD",
    "NTD": "TWD",
    "WBTC": "BTC",
    "XBT": "BTC",
}

# Default currencies for the rate pivot and the rate matrix.
DEFAULT_PIVOT_SYMBOLS = "USD,AED,NTD,EUR"
DEFAULT_MATRIX_SYMBOLS = "USD,EUR,GBP,BTC,ETH"

# Values of the rate table's `source` column, identifying the job that wrote the row.
SOURCE_DAILY_AVERAGE = "frankfurter"
SOURCE_MONTH_END = "fixer-monthend"
SOURCE_PEG = "peg-USD"

# Flow types and legacy aliases for CF_IN.
FLOWS = ("IN", "OUT", "CF_IN", "CF_OUT")
FLOW_ALIASES = {"CF": "CF_IN", "CASHFLOW": "CF_IN", "キャッシュフロー": "CF_IN"}

# Japanese segment labels. The order is also the tie-breaker for equally frequent segments.
SEGMENT_LABELS = {
    "法人資産": "corporate",
    "個人資産": "personal",
    "法人投資": "corporate_invest",
    "個人投資": "personal_invest",
}
SEGMENTS = tuple(SEGMENT_LABELS.values())

# Segments included in each dashboard view.
VIEW_SEGMENTS = {
    "total": SEGMENTS,
    "corporate": ("corporate", "corporate_invest"),
    "personal": ("personal", "personal_invest"),
}

# Wildcard filter values that match every entry.
ANY_SEGMENT = "total"
ANY_CURRENCY = "ALL"

# Markers in category2_name: an internal transfer, its two legs, and a reported month-end balance.
TRANSFER_CATEGORY = "資金移動"
TRANSFER_SENT_CATEGORY = "資金移動(送金)"
TRANSFER_RECEIVED_CATEGORY = "資金移動(受取)"
MONTH_END_BALANCE = "月末残高"

# Soft-delete marker in the memo column.
DELETED = "削除済み"

# Joins the two category levels into one path.
CATEGORY_SEPARATOR = "｜"

# Accepted statement headers for each staging field, in priority order.
HEADER_ALIASES = {
    "trade_date": ("trade_date", "date", "csvdate", "日付"),
    "account_name": ("account_name", "account", "口座・ウォレット名"),
    "flow_type": ("flow_type", "type", "タイプ"),
    "category_name": ("category_name", "category", "カテゴリ", "カテゴリ1"),
    "category2": ("category2", "カテゴリ2"),
    "amount": ("amount", "金額"),
    "currency": ("currency", "curr", "通貨", "Currency"),
    "rate": ("rate", "レート"),
    "jpy_amount": ("jpy_amount", "円換算金額"),
    "content": ("content", "内容"),
    "memo": ("memo", "メモ"),
    "segment": ("segment", "区分"),
}

# Defaults for fields omitted from a request to create a user.
USER_DEFAULTS = {"role": "viewer", "mfa_enabled": False, "active": True}
