"""Declared schemas of the collector tables and the raw export files.

Money in the collector tables is in dollars (decimal); in the raw export
files it is in whole cents (bigint).  Times carry no zone (timestamp_ntz).
"""

from pyspark.sql import types as T

_DOLLARS = T.DecimalType(38, 18)

RAW_AUCTION = T.StructType([
    T.StructField("auction_id", T.LongType(), False),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("bin_price", T.LongType(), False),
    T.StructField("no_jumper_limit", T.LongType(), False),
    T.StructField("exchangeable", T.BooleanType(), False),
    T.StructField("one_per_user", T.BooleanType(), False),
    T.StructField("no_re_entry", T.BooleanType(), False),
    T.StructField("is_bindolence", T.BooleanType(), True),
    T.StructField("percent_off", T.IntegerType(), True),
    T.StructField("end_time", T.TimestampNTZType(), True),
])

RAW_BID = T.StructType([
    T.StructField("auction_id", T.LongType(), False),
    T.StructField("price", T.LongType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("username", T.StringType(), False),
])

AUCTION = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("category_id", T.IntegerType(), False),
    T.StructField("category_name", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("buy_it_now_price", _DOLLARS, False),
    T.StructField("buy_it_now_old_price", _DOLLARS, False),
    T.StructField("product_id", T.IntegerType(), False),
    T.StructField("one_per_user", T.BooleanType(), False),
    T.StructField("is_dummy_auction_for_search", T.BooleanType(), False),
    T.StructField("no_re_entry", T.BooleanType(), False),
    T.StructField("no_jumper_limit", _DOLLARS, False),
    T.StructField("exchangeable", T.BooleanType(), False),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("estimated_total_cost", _DOLLARS, True),
    T.StructField("bids_placed_by_winner", T.StringType(), True),
    T.StructField("price_after_promo_discount", _DOLLARS, True),
    T.StructField("percent_off_promo", T.StringType(), True),
    T.StructField("percent_off", T.IntegerType(), True),
    T.StructField("is_bindolence", T.BooleanType(), True),
    T.StructField("penny_started_recording", T.BooleanType(), True),
    T.StructField("penny_recorded_full", T.BooleanType(), True),
    T.StructField("auction_end", T.TimestampNTZType(), True),
])

BID = T.StructType([
    T.StructField("auction_id", T.LongType(), False),
    T.StructField("price", _DOLLARS, False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("username", T.StringType(), True),
])

# Columns the database declares NOT NULL, per table (username included: the
# database requires it even though collected rows sometimes lack it).
AUCTION_NOT_NULL = [
    "id", "category_id", "category_name", "name", "buy_it_now_price",
    "buy_it_now_old_price", "product_id", "one_per_user",
    "is_dummy_auction_for_search", "no_re_entry", "no_jumper_limit",
    "exchangeable", "start_time",
]
BID_NOT_NULL = ["auction_id", "price", "timestamp", "username"]

# Money columns that must not be negative.
AUCTION_AMOUNTS = [
    "buy_it_now_price", "buy_it_now_old_price", "no_jumper_limit",
    "estimated_total_cost", "price_after_promo_discount",
]
BID_AMOUNTS = ["price"]
