"""Explicit schemas. Nothing is inferred, so a field absent from a whole batch is still a column."""

PRODUCTS = (
    "id BIGINT, title STRING, price DECIMAL(12,2), description STRING, category STRING, "
    "image STRING, rating_rate DOUBLE, rating_count INT, updated_at TIMESTAMP"
)
CUSTOMERS = (
    "id BIGINT, email STRING, username STRING, first_name STRING, last_name STRING, "
    "city STRING, street STRING, street_number INT, zipcode STRING, lat DOUBLE, lng DOUBLE, "
    "phone STRING, updated_at TIMESTAMP"
)
CARTS = (
    "id BIGINT, customer_id BIGINT, cart_date TIMESTAMP, "
    "inserted_at TIMESTAMP, updated_at TIMESTAMP"
)
CARTS_LEGACY = "id BIGINT, user_id BIGINT, cart_date TIMESTAMP, inserted_at TIMESTAMP, updated_at TIMESTAMP"
CART_ITEMS = "cart_id BIGINT, product_id BIGINT, quantity INT, inserted_at TIMESTAMP, updated_at TIMESTAMP"

_NAME_TYPE = "STRUCT<firstname: STRING, lastname: STRING>"
_ADDRESS_TYPE = (
    "STRUCT<city: STRING, street: STRING, number: INT, zipcode: STRING, "
    "geolocation: STRUCT<lat: STRING, long: STRING>>"
)

# Schemas for a single record of an API page, using the API's field names.
PRODUCT_RECORD = (
    "id BIGINT, title STRING, price DECIMAL(12,2), description STRING, category STRING, "
    "image STRING, rating STRUCT<rate: DOUBLE, count: INT>"
)
USER_RECORD = f"id BIGINT, email STRING, username STRING, name {_NAME_TYPE}, address {_ADDRESS_TYPE}, phone STRING"
CART_RECORD = (
    "id BIGINT, userId BIGINT, date STRING, "
    "products ARRAY<STRUCT<productId: BIGINT, quantity: INT>>"
)

# Feeds contain already decoded records, with at-least-once delivery.
_DELIVERY_FIELDS = "record_id BIGINT, run_at TIMESTAMP, landed_at TIMESTAMP"
PRODUCT_LIST_TYPE = "ARRAY<STRUCT<product_id: BIGINT, quantity: INT>>"
PRODUCT_FEED = f"{_DELIVERY_FIELDS}, {PRODUCT_RECORD}"
USER_FEED = (
    f"{_DELIVERY_FIELDS}, id BIGINT, email STRING, username STRING, full_name {_NAME_TYPE}, "
    f"address {_ADDRESS_TYPE}, phone STRING"
)
CART_FEED = f"{_DELIVERY_FIELDS}, id BIGINT, user_id BIGINT, date_text STRING, product_list {PRODUCT_LIST_TYPE}"

API_REQUESTS = "payload_id BIGINT, run_at TIMESTAMP, resource STRING, path STRING"
API_RESPONSES = "payload_id BIGINT, attempt INT, received_at TIMESTAMP, status_code INT, body STRING"
PAYLOADS = (
    "payload_id BIGINT, run_at TIMESTAMP, resource STRING, ok BOOLEAN, attempts INT, "
    "wait_seconds INT, element_count INT, payload STRING, last_error STRING"
)

SHOP_TABLES = ("products", "customers", "carts", "cart_items")

BY_TABLE = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
    "carts_legacy": CARTS_LEGACY,
    "product_feed": PRODUCT_FEED,
    "user_feed": USER_FEED,
    "cart_feed": CART_FEED,
    "trial_product_feed": PRODUCT_FEED,
    "trial_cart_feed": CART_FEED,
    "api_requests": API_REQUESTS,
    "api_responses": API_RESPONSES,
}

# Accepted names for the customer column of a carts table, in order of preference.
CUSTOMER_COLUMNS = ("customer_id", "user_id")


def get_customer_column(carts_columns: list[str]) -> str:
    """Return the name of the customer column in ``carts_columns``."""
    for name in CUSTOMER_COLUMNS:
        if name in carts_columns:
            return name
    raise ValueError(
        f"a carts table needs one of the columns {CUSTOMER_COLUMNS}, but has {carts_columns}"
    )
