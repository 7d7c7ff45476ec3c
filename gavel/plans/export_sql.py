"""Reference SQL (DuckDB dialect) for the export jobs and the constraint
report, over views ``auction`` and ``bid``."""

EXPORT_AUCTIONS_SQL = """
SELECT id AS auction_id, start_time,
  CAST(round_even(buy_it_now_price * 100, 0) AS BIGINT) AS bin_price,
  CAST(round_even(no_jumper_limit * 100, 0) AS BIGINT) AS no_jumper_limit,
  exchangeable, one_per_user, no_re_entry, is_bindolence, percent_off, auction_end AS end_time
FROM auction
"""

EXPORT_BIDS_SQL = """
SELECT auction_id, CAST(round_even(price * 100, 0) AS BIGINT) AS price, timestamp, username
FROM bid WHERE timestamp > TIMESTAMP '2023-01-01 07:00:00'
"""

DATABASE_EXPORT_SQL = """
SELECT 'auctions' AS dataset, count(*) AS rows FROM auction
UNION ALL
SELECT 'bids', count(*) FROM bid WHERE timestamp > TIMESTAMP '2023-01-01 07:00:00'
"""

_NOT_NULL = [("auction", c) for c in [
    "id", "category_id", "category_name", "name", "buy_it_now_price", "buy_it_now_old_price",
    "product_id", "one_per_user", "is_dummy_auction_for_search", "no_re_entry", "no_jumper_limit",
    "exchangeable", "start_time"]] + [("bid", c) for c in ["auction_id", "price", "timestamp", "username"]]
_NEGATIVE = [("auction", c) for c in [
    "buy_it_now_price", "buy_it_now_old_price", "no_jumper_limit", "estimated_total_cost",
    "price_after_promo_discount"]] + [("bid", "price")]

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}" for t, c in _NOT_NULL]
    + [f"SELECT '{t}', 'negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM {t}" for t, c in _NEGATIVE]
    + ["SELECT 'auction', 'primary_key', 'id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
       "(SELECT count(*) AS n FROM auction GROUP BY id HAVING count(*) > 1)",
       "SELECT 'bid', 'primary_key', 'auction_id,price', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
       "(SELECT count(*) AS n FROM bid GROUP BY auction_id, price HAVING count(*) > 1)",
       "SELECT 'bid', 'foreign_key', 'auction_id', count(*) FROM bid b "
       "WHERE NOT EXISTS (SELECT 1 FROM auction a WHERE a.id = b.auction_id)"])

RECORDING_CLAIM_CHECK_SQL = """
WITH a AS (
  SELECT id AS auction_id, coalesce(bool_or(penny_recorded_full), false) AS claimed_full,
    bool_or(auction_end IS NOT NULL) AS ended,
    max(TRY_CAST(trim(bids_placed_by_winner) AS INTEGER)) AS reported_winner_bids
  FROM auction GROUP BY id),
c AS (SELECT auction_id, CAST(round_even(price * 100, 0) AS BIGINT) AS price, timestamp, username FROM bid),
w AS (
  SELECT auction_id, username AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY auction_id
                                 ORDER BY price DESC, timestamp DESC, username DESC NULLS LAST) AS r FROM c)
  WHERE r = 1),
p AS (SELECT auction_id, count(*) AS bid_rows, max(price) AS max_price FROM c GROUP BY auction_id),
wb AS (SELECT c.auction_id, count(*) AS n FROM c JOIN w ON w.auction_id = c.auction_id AND c.username = w.winner
       GROUP BY c.auction_id)
SELECT a.auction_id, a.claimed_full,
  (a.ended AND coalesce(p.bid_rows, 0) >= 1 AND coalesce(p.bid_rows, 0) = coalesce(p.max_price, -1)) AS complete,
  coalesce(p.bid_rows, 0) AS bid_rows, p.max_price, a.reported_winner_bids,
  CASE WHEN w.winner IS NOT NULL THEN coalesce(wb.n, 0) END AS counted_winner_bids,
  a.claimed_full = (a.ended AND coalesce(p.bid_rows, 0) >= 1 AND coalesce(p.bid_rows, 0) = coalesce(p.max_price, -1))
    AS claim_holds
FROM a LEFT JOIN p ON p.auction_id = a.auction_id LEFT JOIN w ON w.auction_id = a.auction_id
LEFT JOIN wb ON wb.auction_id = a.auction_id
"""
