"""Reference SQL (DuckDB dialect) for the feature-stage jobs.

Each constant states a job's result the literal way -- expanded windows,
self-joins, plain ``row_number`` -- over views named after the tables
(``raw_auction``, ``raw_bid``).  Tests run them in DuckDB and compare with
the Spark jobs, which compute the same results with cheaper plans.
"""

# Complete auctions and their bids, with sequence features.
_BASE = """
totals AS (
  SELECT auction_id, count(*) AS entries, max(price) AS max_price
  FROM raw_bid GROUP BY auction_id),
complete AS (
  SELECT a.* FROM raw_auction a JOIN totals t ON a.auction_id = t.auction_id
  WHERE a.end_time IS NOT NULL AND t.entries >= 1 AND t.entries = t.max_price),
cb AS (
  SELECT b.*, c.start_time, t.max_price
  FROM raw_bid b JOIN complete c ON b.auction_id = c.auction_id
  JOIN totals t ON b.auction_id = t.auction_id),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY auction_id ORDER BY price, timestamp, username) AS bid_seq
  FROM cb),
feat AS (
  SELECT auction_id, price, timestamp, username, bid_seq,
    CAST(trunc((CASE WHEN price = 1 THEN epoch_us(start_time) - epoch_us(timestamp)
                ELSE epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY auction_id ORDER BY bid_seq))
                END) / 1000000) AS BIGINT) AS delta,
    coalesce(price - lag(price) OVER (PARTITION BY auction_id, username ORDER BY bid_seq), -1) AS prior_bid_dist,
    price = max_price AS final_bid,
    CAST(floor(epoch_us(timestamp) / 1800000000) AS BIGINT) AS b,
    row_number() OVER () AS rid
  FROM seq)
"""

_STATS = """
  avg(y.delta) AS avg_delta, stddev_samp(y.delta) AS std_delta, count(y.rid) AS total_spend,
  avg(y.price) AS avg_bid_price, stddev_samp(y.price) AS std_bid_price,
  count(y.rid) FILTER (WHERE y.final_bid) AS wins
"""

_FORWARD = f"""
firsts AS (SELECT username, min(b) AS fb FROM feat GROUP BY username),
fwd AS (
  SELECT x.rid, {_STATS}
  FROM feat x JOIN feat y ON y.username = x.username AND y.b BETWEEN x.b AND x.b + 191
  GROUP BY x.rid),
fwd_stats AS (
  SELECT x.*, CASE WHEN x.b <> f.fb THEN s.avg_delta END AS avg_delta,
    CASE WHEN x.b <> f.fb THEN s.std_delta END AS std_delta,
    CASE WHEN x.b <> f.fb THEN s.total_spend END AS total_spend,
    CASE WHEN x.b <> f.fb THEN s.avg_bid_price END AS avg_bid_price,
    CASE WHEN x.b <> f.fb THEN s.std_bid_price END AS std_bid_price,
    CASE WHEN x.b <> f.fb THEN s.wins END AS wins
  FROM feat x JOIN firsts f ON x.username = f.username JOIN fwd s ON s.rid = x.rid)
"""

_TRAILING = f"""
trl AS (
  SELECT x.rid, {_STATS}
  FROM feat x LEFT JOIN feat y ON y.username = x.username AND y.b BETWEEN x.b - 192 AND x.b - 1
  GROUP BY x.rid),
trail_stats AS (
  SELECT x.*, s.avg_delta, s.std_delta, s.total_spend, s.avg_bid_price, s.std_bid_price, s.wins
  FROM feat x JOIN trl s ON s.rid = x.rid)
"""

_AUCTION_FEATURES = """
afeat AS (
  SELECT auction_id, start_time, bin_price, no_jumper_limit, exchangeable, one_per_user, no_re_entry,
    coalesce(is_bindolence, false) AS is_bindolence, coalesce(percent_off, 0) AS percent_off, end_time,
    sin(2 * pi() * hour(start_time) / 23) AS start_hour_sin,
    cos(2 * pi() * hour(start_time) / 23) AS start_hour_cos,
    sin(2 * pi() * minute(start_time) / 23) AS start_minute_sin,
    cos(2 * pi() * minute(start_time) / 23) AS start_minute_cos
  FROM complete)
"""

_FEATURE_SELECT = """
  s.auction_id, s.price, s.timestamp, s.username, s.delta, s.prior_bid_dist, s.final_bid,
  s.avg_delta, s.std_delta, s.total_spend, s.avg_bid_price, s.std_bid_price, s.wins,
  a.start_time, a.bin_price, a.no_jumper_limit, a.exchangeable, a.one_per_user, a.no_re_entry,
  a.is_bindolence, a.percent_off, a.end_time,
  a.start_hour_sin, a.start_hour_cos, a.start_minute_sin, a.start_minute_cos
"""

_SPLIT = """
warm AS (
  SELECT auction_id, start_time FROM complete
  WHERE start_time > (SELECT min(start_time) FROM complete) + INTERVAL 97 HOUR),
numbered AS (
  SELECT auction_id, start_time,
    row_number() OVER (ORDER BY start_time, auction_id) - 1 AS idx,
    count(*) OVER () AS n
  FROM warm),
splits AS (
  SELECT auction_id, start_time, idx,
    CASE WHEN idx <= (n * 6) // 10 THEN 'train' WHEN idx <= (n * 8) // 10 THEN 'validation'
         ELSE 'test' END AS split
  FROM numbered)
"""

TYPED_RAW_AUCTIONS_SQL = "SELECT * FROM raw_auction"
TYPED_RAW_BIDS_SQL = "SELECT * FROM raw_bid"

AUCTION_BID_TOTALS_SQL = """
SELECT auction_id, count(*) AS entries, max(price) AS max_price FROM raw_bid GROUP BY auction_id
"""

COMPLETE_AUCTIONS_SQL = f"WITH {_BASE} SELECT * FROM complete"

COMPLETE_BIDS_SQL = f"""
WITH {_BASE} SELECT b.* FROM raw_bid b WHERE b.auction_id IN (SELECT auction_id FROM complete)
"""

INCOMPLETE_AUCTIONS_SQL = f"""
WITH {_BASE},
ids AS (SELECT auction_id FROM raw_auction UNION SELECT auction_id FROM raw_bid)
SELECT i.auction_id,
  a.auction_id IS NOT NULL AS in_auctions,
  coalesce(t.entries, 0) AS bid_rows,
  t.max_price,
  coalesce(a.end_time IS NOT NULL, false) AS ended
FROM ids i LEFT JOIN raw_auction a ON a.auction_id = i.auction_id
LEFT JOIN totals t ON t.auction_id = i.auction_id
WHERE i.auction_id NOT IN (SELECT auction_id FROM complete)
"""

FILL_DEFAULTS_SQL = f"""
WITH {_BASE}
SELECT auction_id, start_time, bin_price, no_jumper_limit, exchangeable, one_per_user, no_re_entry,
  coalesce(is_bindolence, false) AS is_bindolence, coalesce(percent_off, 0) AS percent_off, end_time
FROM complete
"""

CYCLIC_START_TIME_SQL = f"""
WITH {_BASE}, {_AUCTION_FEATURES}
SELECT auction_id, start_time, start_hour_sin, start_hour_cos, start_minute_sin, start_minute_cos
FROM afeat
"""

BID_DELTAS_SQL = f"WITH {_BASE} SELECT auction_id, price, timestamp, username, delta FROM feat"

PRIOR_BID_DISTANCE_SQL = f"""
WITH {_BASE} SELECT auction_id, price, timestamp, username, prior_bid_dist FROM feat
"""

FINAL_BIDS_SQL = f"WITH {_BASE} SELECT auction_id, price, timestamp, username, final_bid FROM feat"

TIMESTAMP_INDEX_SQL = f"""
WITH {_BASE}
SELECT auction_id, price, timestamp, username,
  row_number() OVER (ORDER BY timestamp, auction_id, price) - 1 AS idx
FROM feat
"""

BIDDER_STATS_FORWARD_SQL = f"""
WITH {_BASE}, {_FORWARD}
SELECT auction_id, price, timestamp, username, avg_delta, std_delta, total_spend,
  avg_bid_price, std_bid_price, wins
FROM fwd_stats
"""

BIDDER_STATS_TRAILING_SQL = f"""
WITH {_BASE}, {_TRAILING}
SELECT auction_id, price, timestamp, username, avg_delta, std_delta, total_spend,
  avg_bid_price, std_bid_price, wins
FROM trail_stats
"""

FEATURE_TABLE_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_AUCTION_FEATURES}
SELECT {_FEATURE_SELECT} FROM fwd_stats s JOIN afeat a ON a.auction_id = s.auction_id
"""

FEATURE_TABLE_TRAILING_SQL = f"""
WITH {_BASE}, {_TRAILING}, {_AUCTION_FEATURES}
SELECT {_FEATURE_SELECT} FROM trail_stats s JOIN afeat a ON a.auction_id = s.auction_id
"""

WARMUP_FILTER_SQL = f"WITH {_BASE}, {_SPLIT} SELECT * FROM warm"

CHRONOLOGICAL_SPLIT_SQL = f"WITH {_BASE}, {_SPLIT} SELECT * FROM splits"

SPLIT_SUMMARY_SQL = f"""
WITH {_BASE}, {_SPLIT},
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split)),
a AS (SELECT split, count(*) AS auctions FROM splits GROUP BY split),
b AS (SELECT s.split, count(*) AS bids, count(*) FILTER (WHERE f.final_bid) AS positives
      FROM feat f JOIN splits s ON s.auction_id = f.auction_id GROUP BY s.split)
SELECT n.split, coalesce(a.auctions, 0) AS auctions, coalesce(b.bids, 0) AS bids,
  coalesce(b.positives, 0) AS positives
FROM names n LEFT JOIN a ON a.split = n.split LEFT JOIN b ON b.split = n.split
"""

LABEL_FRAME_SQL = f"""
WITH {_BASE}, {_SPLIT}
SELECT f.auction_id, f.price, s.split, f.final_bid FROM feat f JOIN splits s ON s.auction_id = f.auction_id
"""

META_FEATURES_SQL = f"""
WITH {_BASE}, {_SPLIT}, {_AUCTION_FEATURES}
SELECT f.auction_id, f.price, s.split, a.bin_price, a.no_jumper_limit, a.exchangeable, a.one_per_user,
  a.no_re_entry, a.is_bindolence, a.percent_off, a.start_hour_sin, a.start_hour_cos,
  a.start_minute_sin, a.start_minute_cos
FROM feat f JOIN splits s ON s.auction_id = f.auction_id JOIN afeat a ON a.auction_id = f.auction_id
"""

BIDDER_SUMMARY_SQL = f"""
WITH {_BASE}
SELECT username, count(*) AS bids, count(DISTINCT auction_id) AS auctions,
  count(*) FILTER (WHERE final_bid) AS wins, min(timestamp) AS first_bid_at,
  max(timestamp) AS last_bid_at, avg(delta) AS avg_delta
FROM feat GROUP BY username
"""

AUCTION_OUTCOMES_SQL = f"""
WITH {_BASE},
win AS (
  SELECT auction_id, username AS winner,
    row_number() OVER (PARTITION BY auction_id ORDER BY timestamp DESC, username DESC) AS r
  FROM cb WHERE price = max_price),
agg AS (
  SELECT auction_id, max(price) AS final_price, count(*) AS bids, count(DISTINCT username) AS bidders
  FROM cb GROUP BY auction_id)
SELECT c.auction_id, g.final_price, w.winner, g.bids, g.bidders,
  CAST(trunc((epoch_us(c.end_time) - epoch_us(c.start_time)) / 1000000) AS BIGINT) AS duration_s,
  c.bin_price, (g.final_price * (1 - coalesce(c.percent_off, 0) / 100.0))::DOUBLE AS paid
FROM complete c JOIN agg g ON g.auction_id = c.auction_id JOIN win w ON w.auction_id = c.auction_id AND w.r = 1
"""

LABEL_LEAK_CHECK_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_TRAILING},
grid AS (SELECT * FROM (VALUES ('forward', false), ('forward', true), ('trailing', false), ('trailing', true))
         v(direction, final_bid)),
both_dirs AS (
  SELECT 'forward' AS direction, final_bid, wins FROM fwd_stats
  UNION ALL SELECT 'trailing', final_bid, wins FROM trail_stats),
agg AS (
  SELECT direction, final_bid, count(*) AS rows, count(*) FILTER (WHERE wins > 0) AS with_wins
  FROM both_dirs GROUP BY direction, final_bid)
SELECT g.direction, g.final_bid, coalesce(a.rows, 0) AS rows, coalesce(a.with_wins, 0) AS with_wins,
  CASE WHEN coalesce(a.rows, 0) > 0 THEN a.with_wins / a.rows END AS share
FROM grid g LEFT JOIN agg a ON a.direction = g.direction AND a.final_bid = g.final_bid
"""

USER_STATS_TABLE_SQL = f"""
WITH {_BASE},
ix AS (SELECT *, row_number() OVER (ORDER BY timestamp, auction_id, price) - 1 AS idx FROM feat),
firsts AS (SELECT username, min(b) AS fb FROM ix GROUP BY username),
starts AS (
  SELECT f.username, w.w
  FROM firsts f, LATERAL (SELECT unnest(range(f.fb + 1, (SELECT max(b) FROM ix x WHERE x.username = f.username) + 1)) AS w) w),
win AS (
  SELECT s.username, s.w, min(y.idx) AS idx, {_STATS}
  FROM starts s JOIN ix y ON y.username = s.username AND y.b BETWEEN s.w AND s.w + 191
  GROUP BY s.username, s.w)
SELECT DISTINCT username, idx, avg_delta, std_delta, total_spend, avg_bid_price, std_bid_price, wins
FROM win
"""

USER_STATS_ASOF_SQL = f"""
WITH {_BASE},
ix AS (SELECT *, row_number() OVER (ORDER BY timestamp, auction_id, price) - 1 AS idx FROM feat),
firsts AS (SELECT username, min(b) AS fb FROM ix GROUP BY username),
starts AS (
  SELECT f.username, w.w
  FROM firsts f, LATERAL (SELECT unnest(range(f.fb + 1, (SELECT max(b) FROM ix x WHERE x.username = f.username) + 1)) AS w) w),
win AS (
  SELECT s.username, s.w, min(y.idx) AS idx, {_STATS}
  FROM starts s JOIN ix y ON y.username = s.username AND y.b BETWEEN s.w AND s.w + 191
  GROUP BY s.username, s.w),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username, idx ORDER BY w DESC) AS r FROM win)
  WHERE r = 1)
SELECT l.auction_id, l.price, l.timestamp, l.username, l.idx, r.avg_delta, r.std_delta, r.total_spend,
  r.avg_bid_price, r.std_bid_price, r.wins
FROM ix l ASOF LEFT JOIN best r ON l.username = r.username AND l.idx >= r.idx
"""

_SEQ_FEATURES = ["prior_bid_dist", "delta", "avg_delta", "std_delta", "total_spend", "avg_bid_price",
                 "std_bid_price", "wins"]
_META = ["price", "bin_price", "no_jumper_limit", "exchangeable", "one_per_user", "no_re_entry",
         "is_bindolence", "percent_off", "start_hour_sin", "start_hour_cos", "start_minute_sin",
         "start_minute_cos"]
_LAG_COLUMNS = [f"{f}_{k}" for k in range(9) for f in _SEQ_FEATURES]
_LAG_EXPRS = ",\n    ".join(
    (f"s.{f} AS {f}_{k}" if k == 0 else f"lag(s.{f}, {k}) OVER w AS {f}_{k}")
    for k in range(9) for f in _SEQ_FEATURES)

_LAGGED = f"""
lagged AS (
  SELECT s.auction_id, s.price, sp.split, s.final_bid, a.bin_price, a.no_jumper_limit, a.exchangeable,
    a.one_per_user, a.no_re_entry, a.is_bindolence, a.percent_off, a.start_hour_sin, a.start_hour_cos,
    a.start_minute_sin, a.start_minute_cos,
    {_LAG_EXPRS}
  FROM fwd_stats s JOIN splits sp ON sp.auction_id = s.auction_id JOIN afeat a ON a.auction_id = s.auction_id
  WINDOW w AS (PARTITION BY s.auction_id ORDER BY s.bid_seq))
"""

_MODEL_INPUTS = f"""
inputs AS (
  SELECT auction_id, price, split, bin_price,
    [{", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in _LAG_COLUMNS + _META)}] AS features,
    CAST(final_bid AS INTEGER) AS label
  FROM lagged)
"""

SEQUENCE_TENSOR_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_AUCTION_FEATURES}, {_SPLIT}, {_LAGGED}
SELECT auction_id, price, split,
  [{", ".join("[" + ", ".join(f"CAST({f}_{k} AS DOUBLE)" for f in _SEQ_FEATURES) + "]" for k in range(9))}] AS seq
FROM lagged
"""

MODEL_INPUTS_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_AUCTION_FEATURES}, {_SPLIT}, {_LAGGED}, {_MODEL_INPUTS}
SELECT auction_id, price, split, features, label FROM inputs
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_BASE}, {_SPLIT},
train AS (SELECT CAST(f.final_bid AS INTEGER) AS label FROM feat f JOIN splits s ON s.auction_id = f.auction_id
          WHERE s.split = 'train'),
labels AS (SELECT * FROM (VALUES (0), (1)) v(label)),
c AS (SELECT l.label, count(t.label) AS rows FROM labels l LEFT JOIN train t ON t.label = l.label GROUP BY l.label)
SELECT label, rows, CASE WHEN rows > 0 THEN (SELECT count(*) FROM train) / (2 * rows) END::DOUBLE AS weight FROM c
"""

VALUE_WEIGHTS_SQL = f"""
WITH {_BASE}, {_SPLIT}, {_AUCTION_FEATURES},
train AS (SELECT f.auction_id, f.price, a.bin_price FROM feat f JOIN splits s ON s.auction_id = f.auction_id
          JOIN afeat a ON a.auction_id = f.auction_id WHERE s.split = 'train')
SELECT auction_id, price,
  CASE WHEN (SELECT max(bin_price) FROM train) <> 0 THEN 2 * bin_price / (SELECT max(bin_price) FROM train) END::DOUBLE
    AS value_weight
FROM train
"""

DATABASE_FEATURE_REFRESH_SQL = f"""
WITH exported AS (
  SELECT DISTINCT id AS auction_id, start_time,
    CAST(round_even(buy_it_now_price * 100, 0) AS BIGINT) AS bin_price,
    CAST(round_even(no_jumper_limit * 100, 0) AS BIGINT) AS no_jumper_limit,
    exchangeable, one_per_user, no_re_entry, is_bindolence, percent_off, auction_end AS end_time
  FROM auction),
raw_auction AS (
  SELECT * FROM exported WHERE auction_id IN (SELECT auction_id FROM exported GROUP BY auction_id HAVING count(*) = 1)),
raw_bid AS (
  SELECT auction_id, CAST(round_even(price * 100, 0) AS BIGINT) AS price, timestamp, username
  FROM bid WHERE timestamp > TIMESTAMP '2023-01-01 07:00:00'),
{_BASE}, {_SPLIT},
names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split)),
a AS (SELECT split, count(*) AS auctions FROM splits GROUP BY split),
b AS (SELECT s.split, count(*) AS bids, count(*) FILTER (WHERE f.final_bid) AS positives
      FROM feat f JOIN splits s ON s.auction_id = f.auction_id GROUP BY s.split)
SELECT n.split, coalesce(a.auctions, 0) AS auctions, coalesce(b.bids, 0) AS bids,
  coalesce(b.positives, 0) AS positives
FROM names n LEFT JOIN a ON a.split = n.split LEFT JOIN b ON b.split = n.split
"""

LAG_MATRIX_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_AUCTION_FEATURES}, {_SPLIT}, {_LAGGED}
SELECT auction_id, price, split, {", ".join(_LAG_COLUMNS)} FROM lagged
"""

SPLIT_FILES_SQL = f"""
WITH {_BASE}, {_FORWARD}, {_AUCTION_FEATURES}, {_SPLIT}, {_LAGGED}
SELECT auction_id, price, {", ".join(_LAG_COLUMNS)}, {", ".join(_META[1:])}, final_bid, split FROM lagged
"""
