"""A small synthetic e-commerce dataset in which every row covers an edge case."""

from martwright import schema
from tests.support import make_message


def _make_row(table: schema.RawTable, *values: str | None) -> dict:
    return dict(zip(table.columns, values, strict=False))


def make_order(
    order_id,
    customer_id,
    purchased_at,
    delivered_at=None,
    status="delivered",
    estimate=None,
) -> dict:
    return _make_row(
        schema.ORDERS,
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimate,
    )


def make_order_item(
    order_id, item_number, product_id, seller_id, price, freight
) -> dict:
    return _make_row(
        schema.ITEMS, order_id, item_number, product_id, seller_id, None, price, freight
    )


def make_payment(order_id, payment_number, amount, installments="1") -> dict:
    return _make_row(
        schema.PAYMENTS, order_id, payment_number, "wallet", installments, amount
    )


def make_review(review_id, order_id, score, text=None) -> dict:
    return _make_row(schema.REVIEWS, review_id, order_id, score, None, text)


def make_customer(customer_id, state, prefix="01001") -> dict:
    return _make_row(
        schema.CUSTOMERS, customer_id, f"person {customer_id}", prefix, "town", state
    )


def make_product(product_id, category) -> dict:
    return _make_row(schema.PRODUCTS, product_id, category)


def make_seller(seller_id, state, prefix="02002") -> dict:
    return _make_row(schema.SELLERS, seller_id, prefix, "town", state)


TABLES = {
    "raw_orders": [
        make_order("o1", "c1", "2024-01-01 23:00:00", "2024-01-03 01:00:00"),
        make_order("o2", "c2", "2024-01-01T01:00:00", "2024-01-06 01:00:00"),
        make_order("o3", "c3", "2024-01-02", status="created", estimate="2024-07-02"),
        make_order(
            "o4", "c4", "2024-01-08 12:00:00", status="shipped", estimate="2024-07-02"
        ),
        make_order("o5", "c5", "2023-06-10 12:00:00", "2023-06-09 00:00:00"),
    ],
    "raw_order_items": [
        make_order_item("o1", "1", "p1", "s1", "10", "1"),
        make_order_item("o1", "2.0", "p1", "s1", "10.0", "1"),
        make_order_item("o1", "2", "p1", "s1", "10.00", "1"),
        make_order_item("o2", "1", "p9", "s2", "5", None),
        make_order_item("o4", "1", "p2", "s9", "7", "2"),
        make_order_item("o5", "1", "p1", "s1", "20", "4"),
        make_order_item("unknown order", "1", "p1", "s1", "1000", "100"),
    ],
    "raw_order_payments": [
        make_payment("o1", "1", "30", "1"),
        make_payment("o1", "2", "3", "4.0"),
    ],
    "raw_order_reviews": [
        make_review("r1", "o1", "5"),
        make_review("r2", "o2", "1", 'never again,\nnot "once"'),
        make_review("r3", "o4", "2"),
        make_review("r4", "o4", "5.0"),
    ],
    "raw_customers": [
        make_customer("c1", "AA"),
        make_customer("c2", "BB", prefix="1001"),
        make_customer("c4", None),
        make_customer("c5", "aa"),
    ],
    "raw_products": [make_product("p1", "brinquedo"), make_product("p2", "livro")],
    "raw_sellers": [
        make_seller("s1", "AA"),
        make_seller("s2", "BB"),
        make_seller("s3", "CC"),
    ],
    "raw_category_translation": [
        _make_row(schema.CATEGORIES, "brinquedo", "toys"),
        _make_row(schema.CATEGORIES, "livro", "books"),
        _make_row(schema.CATEGORIES, "livro", "reading"),
    ],
    "raw_geolocation": [
        _make_row(schema.GEOLOCATION, "01001", "0", "-1"),
        _make_row(schema.GEOLOCATION, "01001", "0.0", "-1.00"),
        _make_row(schema.GEOLOCATION, "01001", "0", "1"),
        _make_row(schema.GEOLOCATION, "01001", "120", "1"),
        _make_row(schema.GEOLOCATION, "01001", "north", "1"),
        _make_row(schema.GEOLOCATION, "02002", "0", "90"),
    ],
}

_NEW_ORDER = make_order(
    "o7", "c1", "2024-07-01 10:00:00", status="created", estimate="2024-07-20"
)

# Entries are (table, payload, event time, arrival time if different), listed in arrival order.
_CHANGES = [
    # An order item and a payment arrive before their order, whose message is then received twice.
    (
        "raw_order_items",
        make_order_item("o7", "1", "p1", "s3", "8", "2"),
        "07-01 10:01",
    ),
    ("raw_order_payments", make_payment("o7", "1", "10"), "07-01 10:02"),
    ("raw_orders", _NEW_ORDER, "07-01 10:30"),
    # A purchase date's only order moves to another date, then its first item and its customer are inserted.
    (
        "raw_orders",
        make_order("o3", "c3", "2024-01-08", status="canceled"),
        "07-01 11:00",
    ),
    (
        "raw_order_items",
        make_order_item("o3", "1", "p1", "s1", "3", "1"),
        "07-01 11:01",
    ),
    ("raw_customers", make_customer("c3", "CC"), "07-01 11:02"),
    # A seller's only order item is reassigned, and an upsert replaces two items that share a key.
    (
        "raw_order_items",
        make_order_item("o2", "1.0", "p9", "s1", "6", "1"),
        "07-01 12:00",
    ),
    (
        "raw_order_items",
        make_order_item("o1", "2", "p1", "s1", None, None),
        "07-01 12:01",
    ),
    ("raw_orders", _NEW_ORDER, "07-01 10:30", "07-01 13:00"),
    # A state loses its only customer, a missing seller is inserted, and a product changes category.
    ("raw_customers", make_customer("c2", "AA"), "07-01 14:00"),
    ("raw_sellers", make_seller("s9", "DD"), "07-01 14:01"),
    ("raw_products", make_product("p2", "brinquedo"), "07-01 14:02"),
    ("raw_order_reviews", make_review("r5", "o1", "2"), "07-01 14:03"),
    # Deliberately invalid messages: malformed JSON, an unparseable price and an unknown table.
    ("raw_orders", '{"order_id": "o1"', "07-01 15:00"),
    (
        "raw_order_items",
        make_order_item("o1", "1", "p1", "s1", "$ 12,50", "1"),
        "07-01 15:01",
    ),
    ("raw_carriers", {"carrier": "x"}, "07-01 15:02"),
    # A payment counts as on time until a late-arriving message makes its order's creation time earlier.
    ("raw_order_payments", make_payment("o7", "2", "1"), "07-02 10:15"),
    ("raw_orders", make_order("o8", None, None, status="created"), "07-02 11:00"),
    ("raw_orders", make_order("o5", "c5", "2024-02-01"), "07-02 12:00"),
    ("raw_orders", _NEW_ORDER, "07-01 10:00", "07-03 10:00"),
    # An older change arrives after a newer one, and two changes have the same event time.
    ("raw_customers", make_customer("c2", "ZZ"), "07-01 09:00", "07-04 09:00"),
    (
        "raw_orders",
        make_order("o9", "c2", "2024-07-04", status="approved"),
        "07-04 10:00",
    ),
    (
        "raw_orders",
        make_order("o9", "c2", "2023-08-01", status="shipped"),
        "07-04 10:00",
    ),
]

FEED = [
    make_message(
        sequence_number,
        table,
        payload,
        *(f"2024-{timestamp}" for timestamp in timestamps),
    )
    for sequence_number, (table, payload, *timestamps) in enumerate(_CHANGES)
]
