"""Declared schemas of the platform's tables.

Money is ``decimal(10,2)`` and never a double; times are zone-free
timestamps.  Files are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", T.LongType()), ("email", T.StringType()), ("password_hash", T.StringType()),
        ("nickname", T.StringType()), ("registered_at", TS), ("birth_date", T.DateType()),
        ("country", T.StringType()), ("is_active", T.BooleanType())),
    "categories": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("description", T.StringType())),
    "creators": _schema(
        ("user_id", T.LongType()), ("bio", T.StringType()), ("bank_name", T.StringType()),
        ("bank_account", T.StringType()), ("is_nsfw", T.BooleanType()),
        ("category_id", T.LongType())),
    "tiers": _schema(
        ("id", T.LongType()), ("creator_id", T.LongType()), ("name", T.StringType()),
        ("description", T.StringType()), ("price", MONEY), ("is_active", T.BooleanType()),
        ("tier_rank", T.ShortType())),
    "subscriptions": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("tier_id", T.LongType()),
        ("start_date", T.DateType()), ("renewal_date", T.DateType()),
        ("end_date", T.DateType()), ("status", T.StringType()), ("agreed_price", MONEY)),
    "invoices": _schema(
        ("id", T.LongType()), ("subscription_id", T.LongType()),
        ("transaction_code", T.StringType()), ("issued_at", TS), ("subtotal", MONEY),
        ("tax", MONEY), ("total", MONEY)),
    "posts": _schema(
        ("id", T.LongType()), ("creator_id", T.LongType()), ("title", T.StringType()),
        ("published_at", TS), ("is_public", T.BooleanType()), ("content_type", T.StringType())),
    "videos": _schema(
        ("post_id", T.LongType()), ("duration_s", T.IntegerType()),
        ("resolution", T.StringType()), ("stream_url", T.StringType())),
    "comments": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("post_id", T.LongType()),
        ("parent_id", T.LongType()), ("body", T.StringType()), ("created_at", TS)),
    "reactions": _schema(
        ("user_id", T.LongType()), ("post_id", T.LongType()),
        ("reaction_type_id", T.LongType()), ("reacted_at", TS)),
    "tags": _schema(("id", T.LongType()), ("name", T.StringType())),
    "post_tags": _schema(("post_id", T.LongType()), ("tag_id", T.LongType())),
}

# The twelve stored tables, in load order (parents before children).
TABLE_NAMES = list(SCHEMAS)

# Declared as well, but delivered apart from the twelve core tables.
SCHEMAS |= {
    "payment_methods": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("last4", T.StringType()), ("brand", T.StringType()),
        ("holder", T.StringType()), ("expires_on", T.DateType()), ("is_default", T.BooleanType())),
    "requests": _schema(
        ("request_id", T.LongType()), ("user_id", T.LongType()), ("tier_id", T.LongType()),
        ("payment_method_id", T.LongType()), ("subscription_id", T.LongType())),
    "texts": _schema(
        ("post_id", T.LongType()), ("content_html", T.StringType()), ("free_summary", T.StringType())),
    "images": _schema(
        ("post_id", T.LongType()), ("width", T.IntegerType()), ("height", T.IntegerType()),
        ("format", T.StringType()), ("alt_text", T.StringType()), ("image_url", T.StringType())),
}

# Primary keys of every table, as column lists.
PRIMARY_KEYS: dict[str, list[str]] = {
    "users": ["id"], "categories": ["id"], "creators": ["user_id"], "tiers": ["id"],
    "subscriptions": ["id"], "invoices": ["id"], "posts": ["id"], "videos": ["post_id"],
    "comments": ["id"], "reactions": ["user_id", "post_id"], "tags": ["id"],
    "post_tags": ["post_id", "tag_id"],
}

# Columns that may hold null; every other column is required.
NULLABLE: dict[str, set[str]] = {
    "subscriptions": {"renewal_date"},
    "comments": {"parent_id"},
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "users": {"email": 320, "password_hash": 60, "nickname": 50, "country": 50},
    "categories": {"name": 50, "description": 320},
    "creators": {"bio": 320, "bank_name": 50, "bank_account": 50},
    "tiers": {"name": 50, "description": 320},
    "subscriptions": {"status": 9},
    "posts": {"title": 60, "content_type": 6},
    "videos": {"resolution": 5, "stream_url": 100},
    "comments": {"body": 255},
    "tags": {"name": 30},
}

# The same for payment methods and post content, whose load checks lengths and parents as well.
CONTENT_LENGTHS: dict[str, dict[str, int]] = {
    "payment_methods": {"last4": 4, "brand": 30, "holder": 30},
    "texts": {"free_summary": 500},
    "images": {"format": 30, "alt_text": 255, "image_url": 100},
}
CONTENT_PARENTS: dict[str, tuple[str, str]] = {  # column -> parent table with that id
    "payment_methods": ("user_id", "users"), "texts": ("post_id", "posts"), "images": ("post_id", "posts"),
}

# Money columns that must not be negative.
NON_NEGATIVE: dict[str, list[str]] = {
    "tiers": ["price"],
    "subscriptions": ["agreed_price"],
    "invoices": ["subtotal", "tax", "total"],
}

# Enumerated text columns and their canonical values.
SUBSCRIPTION_STATUSES = ["Activa", "Cancelada", "Vencida"]
CONTENT_TYPES = ["VIDEO", "TEXTO", "IMAGEN"]
RESOLUTIONS = ["720p", "1080p", "4K"]
ENUMS: dict[str, dict[str, list[str]]] = {
    "subscriptions": {"status": SUBSCRIPTION_STATUSES},
    "posts": {"content_type": CONTENT_TYPES},
    "videos": {"resolution": RESOLUTIONS},
}

# The reaction catalogue: type ids 1 to 7.
REACTION_TYPE_IDS = list(range(1, 8))

# Declared references, child -> parent.  ``reaction_types`` is the fixed
# catalogue above rather than a stored table.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("creators", "user_id", "users", "id"),
    ("creators", "category_id", "categories", "id"),
    ("tiers", "creator_id", "creators", "user_id"),
    ("subscriptions", "user_id", "users", "id"),
    ("subscriptions", "tier_id", "tiers", "id"),
    ("invoices", "subscription_id", "subscriptions", "id"),
    ("posts", "creator_id", "creators", "user_id"),
    ("videos", "post_id", "posts", "id"),
    ("comments", "user_id", "users", "id"),
    ("comments", "post_id", "posts", "id"),
    ("comments", "parent_id", "comments", "id"),
    ("reactions", "user_id", "users", "id"),
    ("reactions", "post_id", "posts", "id"),
    ("reactions", "reaction_type_id", "reaction_types", "id"),
    ("post_tags", "post_id", "posts", "id"),
    ("post_tags", "tag_id", "tags", "id"),
]
