"""Generators for small, schema-valid tables full of edge cases.

All people, contact details and malformed response bodies are synthetic. The data is skewed: one
customer, one product, one cart and one feed id each account for about a third of the related rows.
"""

import json
from datetime import timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import utc_datetime

NAN, INF = float("nan"), float("inf")
LOADED_AT = utc_datetime("2025-01-01T02:00")
FEED_RUN_TIMES = [utc_datetime(f"2025-01-0{day}T02:00") for day in (2, 3, 4, 5)] + [
    utc_datetime("2024-12-31T23:59:59.5")
]
PRODUCT_IDS = [-(2**63), -65, -1, 0, *range(1, 15), 63, 64, 2**63 - 1]
CUSTOMER_IDS = [-7, 0, *range(1, 30), 2**62]

PRICES = [
    None,
    *map(Decimal, ["0", "-2.50", "0.01", "10", "8", "12", "9.99", "9999999999.99"]),
]
QUANTITIES = [None, 0, -3, 1, 1, 1, 1, 1, 2, 2, 5, 2**31 - 1]
TEXTS = [
    None,
    "",
    "  ",
    "null",
    "Tea",
    "tea ",
    "ΟΔΟΣ",
    'a "b"\n[c] {d} \\',
    "\U0001f375 ",
]
CATEGORIES = [None, "", "tea", "tea", "Tea", "tea ", "CAFÉ"]
COORDINATES = [None, NAN, INF, -INF, -0.0, 0.0, -0.1, 90.0, -180.0, 90.5, 12.26]
COORDINATE_TEXTS = [
    None,
    "",
    " 1.5 ",
    "1,5",
    "1e3",
    "1_0.5",
    "nan",
    "-inf",
    "n/a",
    ".5",
    "-37.25",
]
EMAILS = [None, "", " ", *(f"{n}@example.com" for n in "abcdefgh"), " A@Example.com "]
PHONES = [
    None,
    "",
    "000-0",
    "n/a",
    *(f"555-01{n:02d}" for n in range(20)),
    "(555) 0100",
]
DATE_TEXTS = [
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-01-03",
    "2025-01-03T02:00Z",
    "2025-01-03T01:59:59.999999Z",
    "2025-01-03 06",
    "2025-01-04T23:30:00-05:00",
    "2025-01-05T10:00:00+0530",
    "1969-12-31T23:59:59.5Z",
]

# Minimal non-empty dataset: a single sale with null in every nullable column.
SINGLE_SALE_TABLES = {
    "products": [{"id": 1, "updated_at": LOADED_AT}],
    "customers": [{"id": 1, "updated_at": LOADED_AT}],
    "carts": [(1, 1, utc_datetime("2024-02-29"), LOADED_AT, LOADED_AT)],
    "cart_items": [(1, 1, None, LOADED_AT, LOADED_AT)],
    "product_feed": [(1, LOADED_AT, LOADED_AT)],
    "user_feed": [(1, LOADED_AT, LOADED_AT)],
    "cart_feed": [(1, LOADED_AT, LOADED_AT, 1)],
    "api_requests": [(1, LOADED_AT, "products", "")],
}


def tables(seed: int) -> dict[str, list]:
    """Generate the rows of every table in a data directory, keyed by table name."""
    rng = Random(seed)
    requests, responses = _generate_api_traffic(rng)
    return {
        **_generate_shop_tables(rng),
        **_generate_feeds(rng),
        "api_requests": requests,
        "api_responses": responses,
    }


def _skewed_choice(rng: Random, hot_key, candidates):
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidates)


def _generate_cart_line(rng: Random) -> tuple:
    return _skewed_choice(rng, 1, [None, 77, 78, *PRODUCT_IDS]), rng.choice(QUANTITIES)


def _generate_shop_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    products = [
        (
            product_id,
            choice(TEXTS),
            choice(PRICES),
            choice(TEXTS),
            choice(CATEGORIES),
            choice(TEXTS),
        )
        + (
            choice([None, NAN, INF, -0.0, 0.0, -0.5, 3.9, 5.0, 5.1]),
            choice(QUANTITIES),
            LOADED_AT,
        )
        for product_id in PRODUCT_IDS
    ]
    customers = [
        (
            customer_id,
            choice(EMAILS),
            *(choice(TEXTS) for _ in range(5)),
            choice([None, -1, 12]),
            choice(TEXTS),
        )
        + (choice(COORDINATES), choice(COORDINATES), choice(PHONES), LOADED_AT)
        for customer_id in CUSTOMER_IDS
    ]
    base_times = [
        utc_datetime("2023-11-30") + timedelta(days=rng.randrange(400))
        for _ in range(60)
    ]
    base_times += [
        utc_datetime("2024-09-30T23:50"),
        utc_datetime("2024-12-03T23:50"),
        utc_datetime("2023-12-31T23:50"),
    ] * 8
    offsets = [0, 0, 600, 600.000001, 1200, 1800, 1800.000001, 3600]
    carts, items = [], []
    for cart_id in range(-5, 400):
        date = choice(
            [None] + [choice(base_times) + timedelta(seconds=choice(offsets))] * 15
        )
        inserted_at = (date or LOADED_AT) + timedelta(days=choice([-1, 0, 1, 2, 30]))
        carts.append(
            (
                cart_id,
                _skewed_choice(rng, 1, [None, 99, *CUSTOMER_IDS]),
                date,
                inserted_at,
                LOADED_AT,
            )
        )
        common_baskets = [
            [(1, 1), (2, None)],
            [(1, None), (2, 1)],
            [(3, 1), (4, 1), (5, 1), (6, 1), (3, 1)],
        ]
        lines = choice(
            [
                *common_baskets,
                *[[_generate_cart_line(rng) for _ in range(rng.randrange(7))]] * 3,
            ]
        )
        items += [
            (cart_id, *line, LOADED_AT, LOADED_AT)
            for line in rng.sample(lines, len(lines))
        ]
    items += [
        (choice([7] * 50 + [401, 999]), *_generate_cart_line(rng), LOADED_AT, LOADED_AT)
        for _ in range(600)
    ]
    return {
        "products": products,
        "customers": customers,
        "carts": carts,
        "cart_items": items,
        "carts_legacy": carts[::9],
    }


def _generate_feeds(rng: Random) -> dict[str, list]:
    choice = rng.choice

    def generate_feed(
        size: int, run_times: list, ids: list, generate_fields
    ) -> list[tuple]:
        rows = [
            (
                record_id,
                choice(run_times),
                choice(FEED_RUN_TIMES),
                _skewed_choice(rng, 1, [None, *ids]),
                *generate_fields(),
            )
            for record_id in rng.sample(range(-(2**61), 2**61), size)
        ]
        rows += rng.choices(rows, k=size // 5) + [rows[0]] * (size // 2)
        return rng.sample(rows, len(rows))

    def generate_product() -> tuple:
        rating = choice([None, (None, None), (NAN, 0), (4.5, 12)])
        return (
            choice(TEXTS),
            choice(PRICES),
            choice(TEXTS),
            choice(CATEGORIES),
            choice(TEXTS),
            rating,
        )

    def generate_user() -> tuple:
        geolocation = choice(
            [None, *[(choice(COORDINATE_TEXTS), choice(COORDINATE_TEXTS))] * 4]
        )
        address = choice(
            [
                None,
                *[
                    (
                        choice(TEXTS),
                        choice(TEXTS),
                        choice([None, 12]),
                        "00123",
                        geolocation,
                    )
                ]
                * 4,
            ]
        )
        return (
            choice(EMAILS),
            choice(TEXTS),
            choice([None, (choice(TEXTS), None)]),
            address,
            choice(PHONES),
        )

    def generate_cart() -> tuple:
        lines = [
            choice([None, *[_generate_cart_line(rng)] * 9])
            for _ in range(rng.randrange(6))
        ]
        return (
            choice([None, 99, *CUSTOMER_IDS]),
            choice(DATE_TEXTS),
            choice([None, *[lines] * 9]),
        )

    return {
        "product_feed": generate_feed(
            80, FEED_RUN_TIMES[1:], [77, 79, *PRODUCT_IDS[::2]], generate_product
        ),
        "user_feed": generate_feed(
            70, FEED_RUN_TIMES[:3], [99, *CUSTOMER_IDS[::2]], generate_user
        ),
        "cart_feed": generate_feed(
            200, FEED_RUN_TIMES, [*range(0, 400, 9), *range(400, 410)], generate_cart
        ),
    }


def _generate_api_traffic(rng: Random) -> tuple[list, list]:
    """Generate API traffic for runs that load or fail at each stage, in every body format."""
    choice = rng.choice

    def vary_number_format(value):
        is_small_int = isinstance(value, int) and abs(value) < 10**6
        return (
            choice([value, value, str(value), float(value), f"{value}e0"])
            if is_small_int
            else value
        )

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def maybe_empty(value):
        return choice([None, False, 0, "", [], {}, *[value] * 18])

    def generate_product() -> dict:
        price = choice([None, 5, "5.505", -0.005, 1e-9, 2.675, 1e3, "9999999999.994"])
        rating = maybe_empty(
            sample_fields(
                rate=choice([None, 4, "3.5", 1e300]),
                count=vary_number_format(choice(QUANTITIES)),
            )
        )
        title = choice([*TEXTS, 17, 2.5, True, [1]])
        extra = choice([1, {"a.b": [[{"": {"deep": [[[None]]]}}], []]}])
        fields = sample_fields(
            title=title,
            price=price,
            category=choice(CATEGORIES),
            rating=rating,
            ID=extra,
        )
        return {"id": vary_number_format(choice([77, 78, *PRODUCT_IDS])), **fields}

    def generate_user() -> dict:
        geolocation = sample_fields(
            lat=choice([*COORDINATE_TEXTS, 7, True]), long=choice([-1.25, [], "1e2"])
        )
        address = maybe_empty(
            sample_fields(
                city=choice(TEXTS),
                number=vary_number_format(12),
                zipcode=123,
                geolocation=maybe_empty(geolocation),
            )
        )
        name = maybe_empty(
            sample_fields(firstname=choice(TEXTS), lastname=choice(TEXTS))
        )
        fields = sample_fields(
            email=choice(EMAILS), username=choice(TEXTS), name=name, address=address
        )
        return {
            "id": vary_number_format(choice([99, *CUSTOMER_IDS])),
            "price": "not ours",
            **fields,
        }

    def generate_cart() -> dict:
        lines = [_generate_cart_line(rng) for _ in range(rng.randrange(5))]
        products = [
            sample_fields(
                productId=vary_number_format(product_id),
                quantity=vary_number_format(quantity),
            )
            for product_id, quantity in lines
        ]
        date = choice([*DATE_TEXTS, 20250103])
        fields = sample_fields(
            userId=vary_number_format(choice([None, 1, 2, 99])),
            date=date,
            products=maybe_empty(products),
        )
        return {
            "id": vary_number_format(choice([1, 2, 3, 7, *range(395, 410)])),
            **fields,
        }

    def wrap_body(text: str) -> str:
        envelope = json.dumps({"data": {"content": f" {text}\n"}})
        preamble = "Title: [x]\nMarkdown Content:\n"
        return choice(
            [
                text,
                f"\r\n{text} ",
                f"{preamble}{text}\u00a0",
                envelope,
                f"via {envelope}",
            ]
        )

    def generate_page(factory) -> str:
        records = [factory() for _ in range(rng.randrange(1, 6))]
        text = json.dumps(records, ensure_ascii=choice([False, True]))
        return text.replace('{"id":', '{"id": "overridden", "id":', choice([0, 1]))

    factories = {
        "products": generate_product,
        "users": generate_user,
        "carts": generate_cart,
    }
    faults = [
        {
            "carts": [
                '[{"id": 1, "products": [null]}, {"id": 2, "userId": 1.5}, 1, "x", [], null]'
            ]
        },
        {},
        {
            "products": [
                '[{"id":1,"price":"9999999999.995"}, {"id":null}, {"id":2,"rating":1}]'
            ]
        },
        {"users": [None]},
        {"carts": ['{"error": "slow down"}']},
        "empty",
        "no users",
        {"products": ["{ }", "[]"]},
        {"carts": [None, '[{"id": 7, "products": [{"quantity": 2147483648}]}]']},
        "other resource",
    ]
    failed_responses = [
        (None, None),
        (500, "[]"),
        (404, None),
        (200, None),
        (200, "[1] x"),
        (200, '"[]"'),
    ]
    requests = []
    responses = []
    payload_ids = count(1000, -7)
    for day, fault in enumerate(faults):
        run_at = utc_datetime("2025-01-09T02:00:00.000001") + timedelta(days=day)
        pages = {
            resource: [generate_page(factory) for _ in range(3)]
            for resource, factory in factories.items()
        }
        if fault == "empty":
            pages = {"products": ["[]"], "users": ["{}"], "carts": ["{}"]}
        elif fault == "no users":
            del pages["users"]
        elif fault == "other resource":
            pages = {"gift cards/ä": ['[{"id": "x"}]']}
        else:
            pages = {
                resource: texts + fault.get(resource, [])
                for resource, texts in pages.items()
            }
        for resource, texts in pages.items():
            for payload_id, text in zip(payload_ids, texts):
                requests.append((payload_id, run_at, resource, f"/{resource}"))
                response_by_attempt = {0: (200, "[0]"), 6: (200, "[6]")}
                success_attempt = rng.randint(1, 5) if text else 6
                response_by_attempt |= {
                    n: choice(failed_responses)
                    for n in range(1, success_attempt)
                    if rng.random() < 0.8
                }
                if text:
                    response_by_attempt[success_attempt] = (
                        choice([200, 304]),
                        wrap_body(text),
                    )
                    response_by_attempt[success_attempt + 1] = (200, "[]")
                for attempt, response in response_by_attempt.items():
                    received_at = run_at + timedelta(
                        seconds=choice([-1, 0, 3600, 3600.000001, 9000])
                    )
                    responses += [
                        (payload_id, attempt, received_at, *response)
                    ] * choice([1, 1, 3])
    responses.append((5000, 1, LOADED_AT, 200, "[]"))
    return requests, rng.sample(responses, len(responses))
