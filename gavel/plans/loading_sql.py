"""DuckDB reference SQL for the loading jobs and the product report."""

from gavel.plans.features_sql import FEATURE_TABLE_SQL
from gavel.sources import schemas

_AUCTION_WHOLE = " AND ".join(f"{c} IS NOT NULL" for c in schemas.AUCTION_NOT_NULL)
_BID_NULL = " OR ".join(f"b.{c} IS NULL" for c in schemas.BID_NOT_NULL)

CONSTRAINED_LOAD_SQL = f"""
WITH whole AS (SELECT DISTINCT * FROM auction WHERE {_AUCTION_WHOLE}),
ranked AS (SELECT id, rank() OVER (PARTITION BY id ORDER BY auction_end DESC NULLS LAST) AS r FROM whole),
accepted AS (SELECT id FROM ranked WHERE r = 1 GROUP BY id HAVING count(*) = 1),
checked AS (
  SELECT b.*, CASE WHEN {_BID_NULL} THEN 'null' WHEN b.price < 0 THEN 'negative'
    WHEN b.auction_id NOT IN (SELECT id FROM accepted) THEN 'auction' END AS first_reason
  FROM (SELECT DISTINCT * FROM bid) b),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY auction_id, price, first_reason IS NULL
                               ORDER BY timestamp DESC, username DESC) AS place
  FROM checked)
SELECT auction_id, price, timestamp, username, coalesce(first_reason, 'key') AS reason
FROM placed WHERE first_reason IS NOT NULL OR place > 1
"""

LATER_EXPORT_MERGE_SQL = """
WITH merged_auction AS (
  SELECT * EXCLUDE (later) FROM (
    SELECT *, false AS later FROM raw_auction UNION ALL BY NAME SELECT *, true AS later FROM later_raw_auction)
  QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY later DESC, end_time DESC NULLS LAST) = 1),
merged_bid AS (
  SELECT * EXCLUDE (later) FROM (
    SELECT *, false AS later FROM raw_bid UNION ALL BY NAME SELECT *, true AS later FROM later_raw_bid)
  QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY later DESC, timestamp DESC, username DESC) = 1),
""" + FEATURE_TABLE_SQL.replace("WITH", "", 1).replace("raw_auction", "merged_auction").replace("raw_bid", "merged_bid")

PRODUCT_BARGAINS_SQL = """
WITH last AS (
  SELECT DISTINCT id, product_id, buy_it_now_price, percent_off FROM auction WHERE auction_end IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY id ORDER BY auction_end DESC) = 1),
described AS (SELECT * FROM last QUALIFY count(*) OVER (PARTITION BY id) = 1),
won AS (
  SELECT auction_id, max(price) AS price FROM bid WHERE price > 0
  GROUP BY auction_id HAVING count(DISTINCT price) = max(price) * 100),
paid AS (
  SELECT product_id, CAST(buy_it_now_price AS DOUBLE) AS full_price,
    CAST(price AS DOUBLE) * (1 - coalesce(percent_off, 0) / 100.0) AS paid
  FROM described JOIN won ON id = auction_id)
SELECT product_id, count(*) AS auctions, avg(paid) AS avg_paid, min(paid) AS min_paid, max(paid) AS max_paid,
  avg(full_price) AS avg_buy_it_now, CASE WHEN sum(full_price) <> 0 THEN sum(paid) / sum(full_price) END AS paid_share
FROM paid GROUP BY product_id
"""

ENDING_ODDS_SQL = """
WITH whole AS (
  SELECT max(price) AS m, any_value(end_time) IS NOT NULL AS ended
  FROM raw_bid JOIN raw_auction USING (auction_id) GROUP BY auction_id HAVING count(*) = max(price)),
prices AS (SELECT m AS price, count(*) AS ended FROM whole WHERE ended GROUP BY m),
odds AS (
  SELECT price, p.ended, (SELECT count(*) FROM whole w WHERE w.m > price OR (w.ended AND w.m = price)) AS reached FROM prices p)
SELECT price, ended, reached, ended / reached AS chance, product(1 - ended / reached) OVER (ORDER BY price) AS beyond FROM odds
"""

EXPORT_CHANGES_SQL = """
WITH old_bid AS (
  SELECT * FROM raw_bid
  QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY timestamp DESC, username DESC) = 1),
new_bid AS (
  SELECT * FROM later_raw_bid
  QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY timestamp DESC, username DESC) = 1),
changes AS (
  SELECT n.auction_id, count(*) FILTER (o.price IS NULL) AS new_bids,
    count(*) FILTER (o.price IS NOT NULL AND (o.timestamp, o.username) IS DISTINCT FROM (n.timestamp, n.username)) AS corrected_bids,
    count(*) FILTER (o.price IS NOT NULL AND (o.timestamp, o.username) IS NOT DISTINCT FROM (n.timestamp, n.username)) AS same_bids
  FROM new_bid n LEFT JOIN old_bid o ON o.auction_id = n.auction_id AND o.price = n.price GROUP BY n.auction_id),
old_whole AS (SELECT auction_id FROM old_bid GROUP BY auction_id HAVING count(*) = max(price)),
new_whole AS (
  SELECT auction_id FROM (SELECT auction_id, price FROM old_bid UNION SELECT auction_id, price FROM new_bid)
  GROUP BY auction_id HAVING count(*) = max(price)),
touched AS (SELECT auction_id FROM later_raw_auction UNION SELECT auction_id FROM later_raw_bid)
SELECT t.auction_id,
  CASE WHEN l.auction_id IS NULL THEN 'none' WHEN e.auction_id IS NULL THEN 'new'
    WHEN l.auction_id IN (SELECT auction_id FROM (SELECT * FROM later_raw_auction INTERSECT SELECT * FROM raw_auction)) THEN 'same'
    ELSE 'changed' END AS auction_row,
  coalesce(new_bids, 0) AS new_bids, coalesce(corrected_bids, 0) AS corrected_bids, coalesce(same_bids, 0) AS same_bids,
  e.end_time IS NOT NULL AND t.auction_id IN (SELECT auction_id FROM old_whole) AS was_complete,
  CASE WHEN l.auction_id IS NULL THEN e.end_time ELSE l.end_time END IS NOT NULL
    AND t.auction_id IN (SELECT auction_id FROM new_whole) AS is_complete
FROM touched t LEFT JOIN raw_auction e ON e.auction_id = t.auction_id LEFT JOIN later_raw_auction l ON l.auction_id = t.auction_id
LEFT JOIN changes c ON c.auction_id = t.auction_id
"""
