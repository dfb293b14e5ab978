"""Table schemas, defined as mappings from column name to Spark SQL type."""

AMOUNT_TYPE = "decimal(20,8)"
RATE_TYPE = "decimal(20,8)"
YEN_VALUE_TYPE = "decimal(20,4)"
STATED_YEN_TYPE = "decimal(24,8)"
AMOUNT_TOTAL_TYPE = "decimal(30,8)"
YEN_TOTAL_TYPE = "decimal(30,4)"

# Posted ledger entries. `id` and `source_hash` are unique. `rate` is yen per unit of `currency`, and
# `jpy_amount` is the book value, which may differ from amount times rate.
LEDGER_SCHEMA = {
    "id": "bigint",
    "trade_date": "date",
    "account_name": "string",
    "flow_type": "string",
    "category_id": "bigint",
    "category_name": "string",
    "category2_name": "string",
    "amount": AMOUNT_TYPE,
    "currency": "string",
    "rate": RATE_TYPE,
    "jpy_amount": YEN_VALUE_TYPE,
    "content": "string",
    "memo": "string",
    "source": "string",
    "source_hash": "string",
    "segment": "string",
}

# Uploaded CSV statements, with the full file contents in `body`. `upload_id` is unique; file names are not.
STATEMENT_FILES_SCHEMA = {
    "upload_id": "bigint",
    "source_file": "string",
    "uploaded_at": "timestamp",
    "body": "string",
}

# Staged statement records awaiting commit, with raw dates and codes. A higher `id` is more recent.
STAGED_ROWS_SCHEMA = {
    "id": "bigint",
    "source_file": "string",
    "row_num": "int",
    "trade_date": "string",
    "account_name": "string",
    "flow_type": "string",
    "category_name": "string",
    "category2": "string",
    "amount": AMOUNT_TYPE,
    "currency": "string",
    "rate": RATE_TYPE,
    "jpy_amount": STATED_YEN_TYPE,
    "content": "string",
    "memo": "string",
    "segment": "string",
    "created": "timestamp",
}

# A log of raw manual entry requests. As in every log, rows may be duplicated, late or out of order.
ENTRY_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "trade_date": "string",
    "account_name": "string",
    "flow_type": "string",
    "category_name": "string",
    "category2_name": "string",
    "amount": "string",
    "currency": "string",
    "rate": "string",
    "content": "string",
    "memo": "string",
    "segment": "string",
}

# A log of patches to the ledger entry identified by `entry_id`. Omitted fields are null.
ENTRY_PATCHES_SCHEMA = {
    "patch_id": "bigint",
    "received_at": "timestamp",
    "entry_id": "bigint",
    "segment": "string",
    "category_name": "string",
    "category2_name": "string",
    "amount": "string",
    "rate": "string",
    "content": "string",
    "memo": "string",
    "flow_type": "string",
    "currency": "string",
    "account": "string",
    "trade_date": "string",
}

# A log of requests to quote providers with their raw responses. `kind` is timeseries, convert, snapshot or
# chart, and `request_date` is the requested date or the first day of the requested month.
RATE_PAYLOADS_SCHEMA = {
    "payload_id": "bigint",
    "fetched_at": "timestamp",
    "kind": "string",
    "base": "string",
    "symbol": "string",
    "request_date": "date",
    "http_status": "int",
    "body": "string",
}

# Application users. `id` is unique; `email` may contain duplicates.
APP_USERS_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "email": "string",
    "role": "string",
    "mfa_enabled": "boolean",
    "active": "boolean",
    "last_login": "timestamp",
}

# A log of requests to create, update or delete (`op`) a user. Omitted fields are null.
USER_CHANGES_SCHEMA = {
    "change_id": "bigint",
    "received_at": "timestamp",
    "op": "string",
    "user_id": "bigint",
    "name": "string",
    "email": "string",
    "role": "string",
    "mfa_enabled": "boolean",
    "active": "boolean",
}

# Monthly average and bank mid (TTM) rates in yen per unit, at most one row per currency and month.
FX_MONTHLY_SCHEMA = {
    "currency": "string",
    "month_start": "date",
    "rate_month_avg": RATE_TYPE,
    "rate_ttm": RATE_TYPE,
    "source": "string",
}

# Average USD prices, at most one row per crypto asset and month.
CRYPTO_MONTHLY_SCHEMA = {
    "symbol": "string",
    "month_start": "date",
    "usd_month_avg": RATE_TYPE,
}

# Manually maintained currency reference table. `type` is fiat, crypto or pegged_usd.
CURRENCY_MASTER_SCHEMA = {"code": "string", "type": "string", "enabled": "boolean"}

# Lookup table mapping the ledger's `category_id` to a category name.
ENTRY_CATEGORIES_SCHEMA = {"id": "bigint", "category_name": "string"}

TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "statement_files": STATEMENT_FILES_SCHEMA,
    "edited_statement_files": STATEMENT_FILES_SCHEMA,
    "staged_rows": STAGED_ROWS_SCHEMA,
    "entry_requests": ENTRY_REQUESTS_SCHEMA,
    "entry_patches": ENTRY_PATCHES_SCHEMA,
    "rate_payloads": RATE_PAYLOADS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "user_changes": USER_CHANGES_SCHEMA,
    "fx_monthly": FX_MONTHLY_SCHEMA,
    "crypto_monthly": CRYPTO_MONTHLY_SCHEMA,
    "currency_master": CURRENCY_MASTER_SCHEMA,
    "entry_categories": ENTRY_CATEGORIES_SCHEMA,
}


def to_ddl(layout: dict[str, str]) -> str:
    """Convert a schema mapping to a DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in layout.items())
