"""A hand-written golden fixture: fifteen sale records and a five-row product sheet.

All names, addresses and numbers are made up for the tests. Rows 1-15 of the
feeds are labelled in ``ROW_IDS``; the expected cleaned rows and KPIs follow
the cleaning rules by hand.
"""

from pyspark.sql import types as T

DIM_SCHEMA = "_ord bigint, product_id bigint, product_name string, category string, price double"
DIM_ROWS = [
    (1, 101, "Laptop", "Electronics", 1000.0),
    (2, 102, "T-Shirt", "Clothing", 20.0),
    (3, 103, "Sofa", "Furniture", 400.0),
    (4, 103, "Sofa", "Furniture", 500.0),
    (5, 104, "Mixer", None, 80.0),
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("transaction_id", T.LongType()),
            ("customer_id", T.LongType()),
            ("customer_name", T.StringType()),
            ("product_id", T.LongType()),
            ("price", T.DoubleType()),
            ("product_name", T.StringType()),
            ("category", T.StringType()),
            ("purchase_location", T.StringType()),
            ("city", T.StringType()),
            ("transaction_date", T.StringType()),
            ("quantity", T.DoubleType()),
            ("payment_method", T.StringType()),
            ("discount", T.StringType()),
            ("email", T.StringType()),
            ("phone", T.StringType()),
            ("payment_status", T.StringType()),
        ]
    ]
)

# (row label, source, record)
FEED_ROWS = [
    (1, "A", (1, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", " mumbai ", "2024-01-15", 2.0, "upi", "0.1", "alice@example.com", "9876543210", "successful")),
    (2, "B", (1, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", " mumbai ", "2024-01-15", 2.0, "upi", "0.1", "alice@example.com", "9876543210", "successful")),
    (3, "B", (1, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", " mumbai ", "2024-01-15", 2.0, "upi", "0.1", "alice@example.com", "9876543210", "failed")),
    (4, "A", (2, 2, "Raj", 102, None, "tshirt", "CLOTH", "OFFLINE", "new-delhi", "45366", 3.0, "netbanking", None, "bob@example.com", "9123454321", "Successful")),
    (5, "A", (3, 2, "Raj", 103, None, "sofa", "misc", "Online", "new-delhi", "04/05/2024", 1.0, "card", "-0.2", None, "12", "successful")),
    (6, "A", (4, 3, "Kim", 999, 50.0, "4k cable", None, "online", None, "13/04/2024", 2.0, "net banking", "10%", "a@b@example.com", None, "successful")),
    (7, "A", (5, 3, "Kim", 104, 80.0, "mixer", "misc", "offline", "pune", "2025-01-02 10:30:00", 1.0, "cash", "15", "no-at-sign", "9000000001", "successful")),
    (8, "A", (6, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "2024-02-01", 1.0, "upi", "0", "alice@example.com", "9876543210", "failed")),
    (9, "A", (7, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "not a date", 1.0, "upi", "0", "alice@example.com", "9876543210", "successful")),
    (10, "A", (8, 1, "Ann", 999, None, "cable", "elec", "online", "mumbai", "2024-02-02", 1.0, "upi", "0", "alice@example.com", "9876543210", "successful")),
    (11, "A", (9, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "2024-02-03", 0.0, "upi", "0", "alice@example.com", "9876543210", "successful")),
    (12, "A", (10, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "2024-02-04", None, "upi", "0", "alice@example.com", "9876543210", "successful")),
    (13, "A", (11, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "2024-02-05", 1.0, "upi", "0", "alice@example.com", "9876543210", "Successful")),
    (14, "B", (11, 1, "Ann", 101, 1000.0, "laptop", "elec", "online", "mumbai", "2024-02-05", 1.0, "upi", "0", "alice@example.com", "9876543210", "failed")),
    (15, "B", (2, 2, "Raj", 102, 20.0, "tshirt", "clothing", "offline", "new-delhi", "2024-03-15", 3.0, "NetBanking", "0.5", "bob@example.com", "9123454321", "successful")),
]

# transaction_id, product_name, category, purchase_location, city, transaction_date,
# price, payment_method, discount, email, phone, revenue
EXPECTED_CLEANED = [
    (1, "Laptop", "Electronics", "Online", "Mumbai", "2024-01-15 00:00:00", 1000.0, "UPI", 0.1, "2bd806c9@example.com", "XXXXXX3210", 1800.0),
    (2, "T-Shirt", "Clothing", "Offline", "New-Delhi", "2024-03-15 00:00:00", 20.0, "NetBanking", 0.0, "81b637d8@example.com", "XXXXXX4321", 60.0),
    (3, "Sofa", "Furniture", "Online", "New-Delhi", "2024-04-05 00:00:00", 500.0, "Card", 0.0, "***", "XXXXXXXXXX", 500.0),
    (4, "4K Cable", "Unknown", "Online", None, "2024-04-13 00:00:00", 50.0, "Net Banking", 0.0, "ca978112@b@example.com", "XXXXXXXXXX", 100.0),
    (5, "Mixer", None, "Offline", "Pune", "2025-01-02 10:30:00", 80.0, "Cash", 1.0, "***", "XXXXXX0001", 0.0),
    (2, "T-Shirt", "Clothing", "Offline", "New-Delhi", "2024-03-15 00:00:00", 20.0, "NetBanking", 0.5, "81b637d8@example.com", "XXXXXX4321", 30.0),
]

EXPECTED_AUDIT = {
    "rows_retail_data1": 11,
    "rows_retail_data2": 4,
    "combined_rows": 15,
    "exact_duplicates_removed": 1,
    "key_duplicates_removed": 2,
    "failed_payments_removed": 2,
    "invalid_dates_removed": 1,
    "unknown_categories": 3,
    "prices_imputed": 2,
    "prices_irrecoverable_removed": 1,
    "invalid_quantities_removed": 2,
    "final_rows": 6,
}


def golden_inputs(spark):
    a = [r for _, s, r in FEED_ROWS if s == "A"]
    b = [r for _, s, r in FEED_ROWS if s == "B"]
    feeds = {
        "retail_data1": spark.createDataFrame(a, FEED_SCHEMA),
        "retail_data2": spark.createDataFrame(b, FEED_SCHEMA),
    }
    return feeds, spark.createDataFrame(DIM_ROWS, DIM_SCHEMA)
