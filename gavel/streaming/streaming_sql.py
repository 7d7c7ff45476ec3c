"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

INCREMENTAL_BID_EXPORT_SQL = """
SELECT auction_id, CAST(round_even(price * 100, 0) AS BIGINT) AS price, timestamp, username
FROM bid WHERE timestamp > TIMESTAMP '2023-01-01 07:00:00'
"""

STREAMING_BID_UPSERT_SQL = """
SELECT auction_id, price, timestamp, username FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_id, price
                               ORDER BY timestamp DESC, username DESC NULLS LAST) AS r
  FROM bid) WHERE r = 1
"""

LIVE_AUCTION_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY auction_id
                               ORDER BY price DESC, timestamp DESC, username DESC NULLS LAST) AS r
  FROM bid)
SELECT b.auction_id, count(*) AS bid_rows, max(b.price) AS top_price,
  any_value(r.username) AS leader, max(b.timestamp) AS last_bid_at
FROM bid b JOIN ranked r ON r.auction_id = b.auction_id AND r.r = 1
GROUP BY b.auction_id
"""

STREAMING_BIDDER_WINDOWS_SQL = """
WITH b AS (SELECT username, price, CAST(floor(epoch_us(timestamp) / 1800000000) AS BIGINT) AS bucket FROM raw_bid),
w AS (SELECT username, price, unnest(range(bucket - 191, bucket + 1)) AS w FROM b)
SELECT username, make_timestamp(w * 1800000000) AS window_start,
  make_timestamp((w + 192) * 1800000000) AS window_end, count(*) AS bids, max(price) AS max_price
FROM w GROUP BY username, w
"""

LIVE_BID_FEATURES_SQL = """
WITH b AS (
  SELECT * FROM later_raw_bid
  QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY timestamp DESC, username DESC) = 1)
SELECT b.auction_id, price, timestamp, username,
  CAST(trunc(CASE WHEN price = 1 THEN epoch_us(start_time) - epoch_us(timestamp)
    ELSE epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY b.auction_id ORDER BY price) END / 1000000.0) AS BIGINT) AS delta,
  coalesce(price - lag(price) OVER (PARTITION BY b.auction_id, username ORDER BY price), -1) AS prior_bid_dist,
  price = max(price) OVER (PARTITION BY b.auction_id) AS leading
FROM b LEFT JOIN later_raw_auction a ON a.auction_id = b.auction_id
"""
