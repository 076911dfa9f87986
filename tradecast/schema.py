"""Column names, types and feature layouts of the search-ad log.

Everything here is plain data: the 27 log columns in file order, the text
names the keyed record store uses for them, and the slot order of each
feature layout.  Jobs take these as defaults; every operator accepts its own
column lists as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 log columns in file order, with their Spark types.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("instance_id", T.LongType()),
    ("item_id", T.LongType()),
    ("item_category_list", T.StringType()),
    ("item_property_list", T.StringType()),
    ("item_brand_id", T.LongType()),
    ("item_city_id", T.LongType()),
    ("item_price_level", T.IntegerType()),
    ("item_sales_level", T.IntegerType()),
    ("item_collected_level", T.IntegerType()),
    ("item_pv_level", T.IntegerType()),
    ("user_id", T.LongType()),
    ("user_gender_id", T.IntegerType()),
    ("user_age_level", T.IntegerType()),
    ("user_occupation_id", T.IntegerType()),
    ("user_star_level", T.IntegerType()),
    ("context_id", T.LongType()),
    ("context_timestamp", T.LongType()),
    ("context_page_id", T.IntegerType()),
    ("predict_category_property", T.StringType()),
    ("shop_id", T.LongType()),
    ("shop_review_num_level", T.IntegerType()),
    ("shop_review_positive_rate", T.DoubleType()),
    ("shop_star_level", T.IntegerType()),
    ("shop_score_service", T.DoubleType()),
    ("shop_score_delivery", T.DoubleType()),
    ("shop_score_description", T.DoubleType()),
    ("is_trade", T.IntegerType()),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
FEATURE_COLUMNS: list[str] = LOG_COLUMNS[:-1]
LABEL = "is_trade"
ID = "instance_id"

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])
SCORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS[:-1]])

# Store qualifier of each log column, in log order.  The store also keeps a
# copy of the instance id under "id".  These names are the store's own
# vocabulary and must match it exactly.
STORE_QUALIFIERS: dict[str, str] = {
    "instance_id": "instanceid",
    "item_id": "itemid",
    "item_category_list": "itemcategorylist",
    "item_property_list": "itempropertylist",
    "item_brand_id": "itembrandid",
    "item_city_id": "itemcityid",
    "item_price_level": "itempricelevel",
    "item_sales_level": "itemsaleslevel",
    "item_collected_level": "itemcollectedlevel",
    "item_pv_level": "itempvlevel",
    "user_id": "userid",
    "user_gender_id": "usergenderid",
    "user_age_level": "useragelevel",
    "user_occupation_id": "useroccupationid",
    "user_star_level": "userstarlevel",
    "context_id": "contextid",
    "context_timestamp": "contexttimestamp",
    "context_page_id": "context_page_id",
    "predict_category_property": "predict_category_property",
    "shop_id": "shopid",
    "shop_review_num_level": "shop_review_num_level",
    "shop_review_positive_rate": "shop_review_positive_rate",
    "shop_star_level": "shop_star_level",
    "shop_score_service": "shop_score_service",
    "shop_score_delivery": "shop_score_delivery",
    "shop_score_description": "shop_score_description",
    "is_trade": "is_trade",
}
# All 28 qualifiers of one stored record, the id copy first.
RECORD_QUALIFIERS: list[str] = ["id"] + [STORE_QUALIFIERS[c] for c in LOG_COLUMNS]
STORE_FAMILY = "info"

# Missing-value code of the source.
MISSING = -1

# Item level columns and shop columns, in log order.
LEVELS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level"]
SHOP = [
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_star_level",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
]

# Filters: columns that must be known for the dense job, and the shorter
# demographic filter of the draft layouts.
DENSE_REQUIRED = ["item_sales_level", "user_gender_id", "user_age_level", "user_occupation_id"]
DEMOGRAPHIC_REQUIRED = ["user_gender_id", "user_occupation_id"]

# Fixed one-hot domains of the dense layout: gender values 0..2 and
# occupation ids 2002..2005.
GENDER_DOMAIN = [0, 1, 2]
OCCUPATION_DOMAIN = [2002, 2003, 2004, 2005]

# The 16 inputs of the dense model in SQL order.
DENSE_INPUTS = LEVELS + [
    "user_gender_id",
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_timestamp",
    "context_page_id",
] + SHOP

# The 14 numeric dense inputs and the label, converted to doubles from text.
NUMERIC_TEXT_FIELDS = LEVELS + [
    "user_age_level",
    "user_star_level",
    "context_timestamp",
    "context_page_id",
] + SHOP + ["is_trade"]

# One-hot and multi-hot features learned from data.
ONE_HOT_FEATURES = [
    "user_gender_id",
    "user_occupation_id",
    "user_age_level",
    "user_star_level",
    "item_brand_id",
    "item_city_id",
    "context_page_id",
]
TOKEN_FEATURES = ["item_category_list", "item_property_list"]
TOKEN_SEPARATOR = ";"

# Layout blocks: ("onehot", column), ("multihot", column) or ("number", column).
Block = tuple[str, str]


def _numbers(cols: list[str]) -> list[Block]:
    return [("number", c) for c in cols]


SPARSE_LAYOUT: list[Block] = (
    [("onehot", "user_gender_id"), ("onehot", "user_occupation_id"),
     ("onehot", "user_age_level"), ("onehot", "user_star_level"),
     ("multihot", "item_category_list"),
     ("onehot", "item_brand_id"), ("onehot", "item_city_id")]
    + _numbers(LEVELS + ["context_timestamp"])
    + [("onehot", "context_page_id")]
    + _numbers(SHOP)
)

CATEGORICAL_LAYOUT: list[Block] = [
    ("onehot", "user_occupation_id"), ("onehot", "user_gender_id"),
    ("onehot", "user_age_level"), ("onehot", "user_star_level"),
    ("multihot", "item_category_list"),
    ("onehot", "item_brand_id"), ("onehot", "item_city_id"),
]

MIXED_LAYOUT: list[Block] = (
    [("onehot", "user_occupation_id"), ("onehot", "user_gender_id"),
     ("number", "user_age_level"), ("number", "user_star_level"),
     ("multihot", "item_category_list"),
     ("onehot", "item_brand_id"), ("onehot", "item_city_id")]
    + _numbers(LEVELS + ["context_timestamp"])
    + [("onehot", "context_page_id")]
    + _numbers(SHOP)
)

LAYOUTS: dict[str, list[Block]] = {
    "sparse": SPARSE_LAYOUT,
    "categorical": CATEGORICAL_LAYOUT,
    "mixed": MIXED_LAYOUT,
}


def layout_columns(layout: list[Block]) -> list[str]:
    """Log columns a layout reads, in block order."""
    return [c for _, c in layout]


def vocabulary_features(layout: list[Block]) -> list[str]:
    """Columns of a layout that need a learned vocabulary."""
    return [c for kind, c in layout if kind in ("onehot", "multihot")]
