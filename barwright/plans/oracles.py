"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the landed tables registered as views under their own
names and is written independently of the Spark plans, as a cross-check.
"""

from __future__ import annotations

# Valid polled bars, the newest version of each, and the closed candles with
# their row number in each symbol's series.
_CANDLES = """
WITH valid AS (
  SELECT symbol, fetched_at, bar FROM bar_polls
  WHERE bar IS NOT NULL AND len(bar) = 6
    AND len(list_filter(bar, lambda x: x IS NULL OR isnan(x))) = 0
    AND abs(bar[1]) < 9.2e15 AND bar[1] = floor(bar[1])
    AND bar[2] > 0 AND bar[3] > 0 AND bar[4] > 0 AND bar[5] > 0 AND bar[6] >= 0
    AND bar[4] <= least(bar[2], bar[5]) AND greatest(bar[2], bar[5]) <= bar[3]
), versions AS (
  SELECT symbol, to_timestamp(bar[1] / 1000.0) AS ts, bar[2] AS open, bar[3] AS high, bar[4] AS low,
         bar[5] AS close, bar[6] AS volume, fetched_at,
         row_number() OVER (PARTITION BY symbol, bar[1] ORDER BY fetched_at DESC) AS version
  FROM valid
), latest AS (
  SELECT symbol, ts, open, high, low, close, volume, fetched_at,
         fetched_at >= ts + INTERVAL 1 HOUR AS closed
  FROM versions WHERE version = 1
), c AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
         lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc,
         lag(high) OVER (PARTITION BY symbol ORDER BY ts) AS ph,
         lag(low) OVER (PARTITION BY symbol ORDER BY ts) AS pl
  FROM latest WHERE closed
)
"""


def _w(n: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


CANDLE_VERSIONS_SQL = _CANDLES + "SELECT symbol, ts, open, high, low, close, volume, fetched_at, closed FROM latest"

MOVING_AVERAGES_SQL = _CANDLES + "SELECT symbol, ts, " + ", ".join(
    f"CASE WHEN rn >= {n} THEN avg(close) {_w(n)} END AS SMA{n}" for n in (10, 20, 50, 100, 200)
) + " FROM c"

BOLLINGER_SQL = _CANDLES + f"""
, b AS (
  SELECT symbol, ts, close,
         CASE WHEN rn >= 20 THEN avg(close) {_w(20)} END AS mid,
         CASE WHEN rn >= 20 THEN stddev_samp(close) {_w(20)} END AS sd
  FROM c)
SELECT symbol, ts, mid + 2 * sd AS BB_upper, mid AS BB_middle, mid - 2 * sd AS BB_lower,
       (4 * sd) / nullif(mid, 0) AS BB_width,
       (close - (mid - 2 * sd)) / (4 * sd + 1e-10) AS BB_position
FROM b
"""

RSI_SQL = _CANDLES + f"""
, d AS (SELECT *, coalesce(close - pc, 0) AS delta FROM c)
, g AS (
  SELECT symbol, ts, rn, avg(greatest(delta, 0)) {_w(14)} AS gain, avg(greatest(-delta, 0)) {_w(14)} AS loss FROM d)
, r AS (
  SELECT symbol, ts,
         CASE WHEN rn >= 14 THEN least(greatest(100 - 100 / (1 + gain / (loss + 1e-10)), 0), 100) END AS RSI
  FROM g)
SELECT symbol, ts, RSI, CAST(coalesce(RSI < 30, false) AS INTEGER) AS RSI_oversold,
       CAST(coalesce(RSI > 70, false) AS INTEGER) AS RSI_overbought
FROM r
"""

TRUE_RANGE_SQL = _CANDLES + f"""
, t AS (
  SELECT *, CASE WHEN pc IS NULL THEN high - low
                 ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS TR FROM c)
SELECT symbol, ts, TR, CASE WHEN rn >= 14 THEN avg(TR) {_w(14)} END AS ATR,
       CASE WHEN rn >= 14 THEN avg(TR) {_w(14)} END / nullif(close, 0) AS ATR_pct
FROM t
"""

ROC_MOMENTUM_SQL = _CANDLES + """
SELECT symbol, ts,
       (close / nullif(lag(close, 12) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1) * 100 AS ROC,
       close - lag(close, 10) OVER (PARTITION BY symbol ORDER BY ts) AS Momentum
FROM c
"""

VOLUME_RATIO_SQL = _CANDLES + f"""
, v AS (SELECT symbol, ts, volume, CASE WHEN rn >= 20 THEN avg(volume) {_w(20)} END AS Volume_SMA FROM c)
SELECT symbol, ts, Volume_SMA, volume / (Volume_SMA + 1e-10) AS Volume_ratio FROM v
"""

PRICE_PATTERNS_SQL = _CANDLES + """
SELECT symbol, ts, CAST(coalesce(high > ph, false) AS INTEGER) AS Higher_high,
       CAST(coalesce(low < pl, false) AS INTEGER) AS Lower_low
FROM c
"""

CANDLE_SHAPE_SQL = _CANDLES + """
SELECT symbol, ts, abs(close - open) / nullif(open, 0) AS Body_size,
       (high - greatest(open, close)) / nullif(open, 0) AS Upper_shadow,
       (least(open, close) - low) / nullif(open, 0) AS Lower_shadow
FROM c
"""

BAR_RETURNS_SQL = _CANDLES + "SELECT symbol, ts, " + ", ".join(
    f"close / nullif(lag(close, {k}) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS Return_{k}" for k in (1, 5, 10)
) + " FROM c"

SMA_DISTANCE_SQL = _CANDLES + ", s AS (SELECT symbol, ts, close, " + ", ".join(
    f"CASE WHEN rn >= {n} THEN avg(close) {_w(n)} END AS s{n}" for n in (20, 50, 200)
) + " FROM c) SELECT symbol, ts, " + ", ".join(
    f"(close - s{n}) / nullif(s{n}, 0) AS Distance_SMA{n}" for n in (20, 50, 200)
) + " FROM s"

WILLIAMS_R_SQL = _CANDLES + f"""
SELECT symbol, ts,
       CASE WHEN rn >= 14 THEN -100 * (max(high) {_w(14)} - close) / (max(high) {_w(14)} - min(low) {_w(14)} + 1e-10) END
         AS Williams_R
FROM c
"""

STOCHASTIC_SQL = _CANDLES + f"""
, k AS (
  SELECT symbol, ts, rn,
         CASE WHEN rn >= 14 THEN least(greatest(
           100 * (close - min(low) {_w(14)}) / (max(high) {_w(14)} - min(low) {_w(14)} + 1e-10), 0), 100) END AS Stoch_K
  FROM c)
SELECT symbol, ts, Stoch_K, CASE WHEN rn >= 16 THEN avg(Stoch_K) {_w(3)} END AS Stoch_D FROM k
"""

RANGE_POSITION_SQL = _CANDLES + f"""
SELECT symbol, ts,
       CASE WHEN rn >= 50 THEN (close - min(low) {_w(50)}) / (max(high) {_w(50)} - min(low) {_w(50)} + 1e-10) END
         AS Range_position
FROM c
"""

DIRECTIONAL_SQL = _CANDLES + f"""
, m AS (
  SELECT *, CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS TR,
         CASE WHEN ph IS NULL THEN NULL ELSE greatest(high - ph, 0) END AS pdm,
         CASE WHEN pl IS NULL THEN NULL ELSE greatest(pl - low, 0) END AS mdm
  FROM c)
SELECT symbol, ts,
       CASE WHEN rn >= 15 THEN 100 * sum(pdm) {_w(14)} / nullif(sum(TR) {_w(14)}, 0) END AS Plus_DI,
       CASE WHEN rn >= 15 THEN 100 * sum(mdm) {_w(14)} / nullif(sum(TR) {_w(14)}, 0) END AS Minus_DI
FROM m
"""

ADX_SQL = DIRECTIONAL_SQL.replace("SELECT symbol, ts,\n       CASE WHEN rn >= 15", ", di AS (SELECT symbol, ts,\n       CASE WHEN rn >= 15", 1).rstrip() + f"""
FROM m)
, dx AS (SELECT symbol, ts, 100 * abs(Plus_DI - Minus_DI) / (Plus_DI + Minus_DI + 1e-10) AS dx FROM di)
SELECT symbol, ts, CASE WHEN count(dx) {_w(14)} = 14 THEN avg(dx) {_w(14)} END AS ADX FROM dx
"""
ADX_SQL = ADX_SQL.replace("END AS Minus_DI\nFROM m\nFROM m)", "END AS Minus_DI\nFROM m)")

VOLATILITY_SQL = _CANDLES + f"""
, r AS (SELECT *, close / nullif(pc, 0) - 1 AS r1 FROM c)
, v AS (SELECT symbol, ts, rn, CASE WHEN rn >= 21 THEN stddev_samp(r1) {_w(20)} * sqrt(252) END AS Volatility FROM r)
SELECT symbol, ts, Volatility,
       CASE WHEN rn >= 70 THEN Volatility / nullif(avg(Volatility) {_w(50)}, 0) END AS Volatility_ratio
FROM v
"""

FORWARD_RETURNS_SQL = _CANDLES + "SELECT symbol, ts, " + ", ".join(
    f"lead(close, {h}) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS Future_return_{h}"
    for h in (1, 4, 24)
) + " FROM c"

TRADE_LABELS_SQL = _CANDLES + f"""
, t AS (
  SELECT *, CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS TR
  FROM c)
, a AS (
  SELECT symbol, ts, close,
         CASE WHEN rn >= 14 THEN avg(TR) {_w(14)} END / nullif(close, 0) AS atr_pct,
         lead(close, 1) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS f1,
         lead(close, 4) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS f4,
         lead(close, 24) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS f24
  FROM t)
, th AS (
  SELECT *, CASE WHEN atr_pct < 0.002 THEN 0.002 WHEN atr_pct > 0.03 THEN 0.03 ELSE atr_pct END AS Threshold FROM a)
, votes AS (
  SELECT symbol, ts, Threshold,
         CAST(coalesce(f1 > Threshold, false) AS INTEGER) + CAST(coalesce(f4 > Threshold, false) AS INTEGER)
           + CAST(coalesce(f24 > Threshold, false) AS INTEGER) AS buy_votes,
         CAST(coalesce(f1 < -Threshold, false) AS INTEGER) + CAST(coalesce(f4 < -Threshold, false) AS INTEGER)
           + CAST(coalesce(f24 < -Threshold, false) AS INTEGER) AS sell_votes
  FROM th)
SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,
       CASE WHEN greatest(buy_votes, sell_votes) / 3.0 < 0.33 THEN 0
            WHEN buy_votes > 0 THEN 1 WHEN sell_votes > 0 THEN -1 ELSE 0 END AS signal
FROM votes
"""

MIN_HISTORY_SQL = _CANDLES + """
SELECT symbol, ts, open, high, low, close, volume FROM c
WHERE symbol IN (SELECT symbol FROM c GROUP BY symbol HAVING count(*) >= 100)
"""

TRAILING_BARS_SQL = _CANDLES + """
SELECT symbol, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS k FROM c) WHERE k <= 500
"""

LATEST_FEATURES_SQL = RSI_SQL.replace(
    "SELECT symbol, ts, RSI, CAST(coalesce(RSI < 30, false) AS INTEGER) AS RSI_oversold,\n"
    "       CAST(coalesce(RSI > 70, false) AS INTEGER) AS RSI_overbought\nFROM r",
    f"""SELECT r.symbol, r.ts, c.close, CASE WHEN c.rn >= 20 THEN avg(c.close) OVER (PARTITION BY c.symbol ORDER BY c.ts
         ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS SMA20, r.RSI,
       CAST(coalesce(r.RSI > 70, false) AS INTEGER) AS RSI_overbought,
       row_number() OVER (PARTITION BY r.symbol ORDER BY r.ts DESC) AS newest
FROM r JOIN c ON r.symbol = c.symbol AND r.ts = c.ts""",
)
LATEST_FEATURES_SQL = (
    "SELECT symbol, ts, close, SMA20, RSI, RSI_overbought FROM (" + LATEST_FEATURES_SQL + ") WHERE newest = 1"
)

# Clean ticks: normalized symbol of a listed instrument, positive price and quantity, copies once.
CLEAN_TICKS_SQL = """
SELECT DISTINCT ON (symbol, seq) symbol, seq, ts, price, qty, side, recv_ts FROM (
  SELECT upper(trim(t.symbol)) AS symbol, t.seq, t.ts, t.price, t.qty, t.side, t.recv_ts
  FROM tick_feed t JOIN instruments i ON upper(trim(t.symbol)) = i.symbol
  WHERE t.price IS NOT NULL AND NOT isnan(t.price) AND t.price > 0 AND t.qty IS NOT NULL AND t.qty > 0)
"""

TICK_CANDLES_SQL = f"""
WITH t AS ({CLEAN_TICKS_SQL})
SELECT symbol, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS ts,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close,
       sum(qty) AS volume, count(*) AS trades
FROM t GROUP BY 1, 2
"""

# Ledger from fills: normalized actions, valid prices, copies once, balances and counters per account.
_LEDGER = """
WITH f AS (
  SELECT DISTINCT ON (account, seq) account, seq, ts, upper(trim(action)) AS action, price, qty, confidence
  FROM fill_events
  WHERE upper(trim(action)) IN ('BUY', 'SELL') AND price IS NOT NULL AND NOT isnan(price)
), e AS (
  SELECT f.*, a.opening_cash, a.opening_base_qty,
         CASE WHEN action = 'BUY' THEN price END AS entry_after
  FROM f LEFT JOIN bot_accounts a USING (account)
), p AS (
  SELECT *, lag(entry_after) OVER (PARTITION BY account ORDER BY seq) AS entry_before FROM e
), t AS (
  SELECT *,
    CASE WHEN action = 'SELL' AND entry_before > 0 THEN (price - entry_before) * qty END AS trade_pnl,
    CASE WHEN action = 'SELL' AND entry_before > 0 THEN price / entry_before - 1 END AS trade_return
  FROM p
), l AS (
  SELECT *,
    opening_base_qty + sum(CASE WHEN action = 'BUY' THEN qty ELSE -qty END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS base_qty,
    opening_cash + sum(CASE WHEN action = 'BUY' THEN -qty * price ELSE qty * price END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cash,
    sum(coalesce(trade_pnl, 0)) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pnl,
    count(*) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total_trades,
    count(CASE WHEN trade_pnl > 0 THEN 1 END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS winning_trades,
    count(CASE WHEN trade_pnl <= 0 THEN 1 END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS losing_trades,
    avg(CASE WHEN trade_pnl > 0 THEN trade_return END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mean_win,
    avg(CASE WHEN trade_pnl <= 0 THEN trade_return END)
      OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mean_loss,
    count(*) OVER (PARTITION BY account, CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY seq
      ROWS UNBOUNDED PRECEDING) AS daily_trades,
    CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM t
)
"""

RUNNING_BALANCES_SQL = _LEDGER + "SELECT account, seq, base_qty, cash, cash + base_qty * price AS capital FROM l"
ENTRY_PRICE_SQL = _LEDGER + "SELECT account, seq, entry_before, entry_after FROM l"
REALIZED_PNL_SQL = _LEDGER + "SELECT account, seq, trade_pnl, trade_return, pnl FROM l"
TRADE_COUNTERS_SQL = _LEDGER + "SELECT account, seq, total_trades, winning_trades, losing_trades FROM l"
WIN_LOSS_SQL = _LEDGER + """
SELECT account, seq, winning_trades / total_trades AS win_rate, coalesce(mean_win, 0.05) AS avg_win,
       coalesce(abs(mean_loss), 0.03) AS avg_loss FROM l
"""
DAILY_COUNTERS_SQL = _LEDGER + "SELECT account, seq, day, daily_trades, opening_cash AS daily_start_capital FROM l"

# Trade log parsed from CSV lines, then per-account analytics.
_TRADE_LOG = r"""
WITH raw AS (
  SELECT account, line_no, trim(regexp_replace(line, '\r$', '')) AS text FROM log_lines
), lines AS (
  SELECT account, line_no, string_split(text, ',') AS f FROM raw
  WHERE text <> '' AND text <> 'timestamp,action,price,confidence,btc,usdt,capital,pnl'
), typed AS (
  SELECT account, line_no, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(f[1], ' ', 'T') AS TIMESTAMP) END AS ts,
    upper(trim(f[2])) AS action,
    TRY_CAST(f[3] AS DOUBLE) AS price, TRY_CAST(f[4] AS DOUBLE) AS confidence,
    TRY_CAST(f[5] AS DOUBLE) AS base_qty, TRY_CAST(f[6] AS DOUBLE) AS cash,
    TRY_CAST(f[7] AS DOUBLE) AS capital, TRY_CAST(f[8] AS DOUBLE) AS pnl
  FROM lines
), valid AS (
  SELECT * FROM typed
  WHERE n = 8 AND ts IS NOT NULL AND action IN ('BUY', 'SELL')
    AND isfinite(price) AND isfinite(confidence) AND isfinite(base_qty)
    AND isfinite(cash) AND isfinite(capital) AND isfinite(pnl)
), log AS (
  SELECT account, row_number() OVER (PARTITION BY account ORDER BY line_no) AS seq, ts, action,
         price, confidence, base_qty, cash, capital, pnl
  FROM valid
)
"""

TRADE_LOG_SQL = _TRADE_LOG + "SELECT * FROM log"

SHARPE_SQL = _TRADE_LOG + """
, r AS (SELECT account, capital / nullif(lag(capital) OVER (PARTITION BY account ORDER BY seq), 0) - 1 AS r FROM log)
, s AS (SELECT account, count(r) AS n, avg(r) AS m, stddev_samp(r) AS sd FROM r GROUP BY account)
SELECT account, n AS n_returns,
       CASE WHEN n = 0 THEN 0.0 WHEN n = 1 THEN NULL WHEN sd = 0 THEN 0.0 ELSE m / sd * sqrt(250) END AS sharpe
FROM s
"""

DRAWDOWN_SQL = _TRADE_LOG + """
, p AS (SELECT account, capital, max(capital) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS peak
        FROM log)
SELECT account, CASE WHEN count(*) < 2 THEN 0.0 ELSE min((capital - peak) / nullif(peak, 0) * 100) END AS max_drawdown
FROM p GROUP BY account
"""

STREAKS_SQL = _TRADE_LOG + """
, w AS (SELECT account, seq, pnl > 0 AS win FROM log)
, p AS (SELECT *, lag(win) OVER (PARTITION BY account ORDER BY seq) AS prev_win FROM w)
, g AS (SELECT *, sum(CASE WHEN prev_win IS DISTINCT FROM win THEN 1 ELSE 0 END)
          OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM p)
, runs AS (SELECT account, run, win, count(*) AS len FROM g GROUP BY ALL)
SELECT account, CAST(coalesce(max(CASE WHEN win THEN len END), 0) AS INTEGER) AS longest_win,
       CAST(coalesce(max(CASE WHEN NOT win THEN len END), 0) AS INTEGER) AS longest_loss
FROM runs WHERE account IN (SELECT account FROM log GROUP BY account HAVING count(*) >= 5)
GROUP BY account
"""

BEST_WORST_SQL = _TRADE_LOG + """
SELECT account, max(CASE WHEN pnl <> 0 THEN pnl END) AS best, min(CASE WHEN pnl <> 0 THEN pnl END) AS worst
FROM log GROUP BY account HAVING count(*) >= 5
"""

HOURLY_STATS_SQL = _TRADE_LOG + """
SELECT account, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, round(avg(pnl), 2) AS mean_pnl
FROM log WHERE account IN (SELECT account FROM log GROUP BY account HAVING count(*) >= 10)
GROUP BY account, hour(ts)
"""

RECENT_TRADES_SQL = _TRADE_LOG + """
, top AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY seq DESC) AS k FROM log)
SELECT account, seq, CAST(count(*) OVER (PARTITION BY account) - k + 1 AS INTEGER) AS pos,
       strftime(ts, '%Y-%m-%d %H:%M') AS time, action, price, confidence, capital, pnl
FROM top WHERE k <= 10
"""

# Member outputs combined per bar.
_MEMBERS = """
WITH s AS (SELECT DISTINCT * FROM member_scores),
m AS (
  SELECT run_id, symbol, ts,
         max(CASE WHEN member = 'boost_colsample' THEN pred END) AS a,
         max(CASE WHEN member = 'forest' THEN pred END) AS b,
         max(CASE WHEN member = 'boost' THEN pred END) AS c
  FROM s GROUP BY run_id, symbol, ts
)
"""

MAJORITY_VOTE_SQL = _MEMBERS + """
SELECT run_id, symbol, ts,
       CAST(CASE WHEN a = b THEN a WHEN a = c THEN a WHEN b = c THEN b ELSE least(a, b, c) END AS INTEGER) AS vote
FROM m WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
"""


def _also(ctes: str) -> str:
    """Continue a WITH list with the CTEs of another block."""
    return ", " + ctes.strip()[len("WITH "):]


_AS_OF = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"

_VALUATION = _CANDLES + _also(_LEDGER) + f"""
, last AS (
  SELECT account, arg_max(base_qty, seq) AS base_qty, arg_max(cash, seq) AS cash,
         arg_max(total_trades, seq) AS total_trades, arg_max(winning_trades, seq) AS winning_trades,
         arg_max(losing_trades, seq) AS losing_trades, arg_max(pnl, seq) AS pnl,
         arg_max(winning_trades / total_trades, seq) AS win_rate,
         arg_max(coalesce(mean_win, 0.05), seq) AS avg_win, arg_max(coalesce(abs(mean_loss), 0.03), seq) AS avg_loss
  FROM l WHERE ts <= {_AS_OF} GROUP BY account)
, closes AS (SELECT symbol, arg_max(close, ts) AS close FROM c WHERE ts + INTERVAL 1 HOUR <= {_AS_OF} GROUP BY symbol)
, mtm AS (
  SELECT a.account, coalesce(last.base_qty, a.opening_base_qty) AS base_qty, coalesce(last.cash, a.opening_cash) AS cash,
         closes.close, a.opening_cash
  FROM bot_accounts a LEFT JOIN last USING (account) LEFT JOIN closes ON closes.symbol = a.symbol)
, valued AS (
  SELECT *, CASE WHEN base_qty = 0 THEN cash ELSE cash + base_qty * close END AS capital FROM mtm)
"""

MARK_TO_MARKET_SQL = _VALUATION + """
SELECT account, base_qty, cash, close, capital, (capital / nullif(opening_cash, 0) - 1) * 100 AS roi FROM valued
"""

METRICS_SNAPSHOT_SQL = _VALUATION + """
SELECT v.account, coalesce(l.total_trades, 0) AS total_trades, coalesce(l.winning_trades, 0) AS winning_trades,
       coalesce(l.losing_trades, 0) AS losing_trades, coalesce(l.win_rate, 0.5) AS win_rate,
       coalesce(l.pnl, 0.0) AS total_pnl, v.capital AS current_capital,
       (v.capital / nullif(v.opening_cash, 0) - 1) * 100 AS roi,
       coalesce(l.avg_win, 0.05) * 100 AS avg_win, coalesce(l.avg_loss, 0.03) * 100 AS avg_loss
FROM valued v LEFT JOIN last l USING (account)
"""

_CONTEXT = _LEDGER + """
, sig AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, symbol, ts ORDER BY scored_at DESC) AS rk FROM signal_feed)
  WHERE rk = 1)
, pairs AS (
  SELECT s.run_id, s.symbol, s.ts, s.signal, s.decision, s.confidence, s.price, s.volatility_ratio,
         s.ts + INTERVAL 1 HOUR AS d, a.account, a.opening_cash, a.opening_base_qty
  FROM sig s JOIN bot_accounts a ON a.symbol = s.symbol AND a.opened_at <= s.ts + INTERVAL 1 HOUR)
, lr AS (
  SELECT account, ts AS l_ts, seq AS l_seq, base_qty AS l_base, cash AS l_cash, entry_after, total_trades AS l_trades,
         winning_trades / total_trades AS l_win_rate, coalesce(mean_win, 0.05) AS l_avg_win,
         coalesce(abs(mean_loss), 0.03) AS l_avg_loss, daily_trades AS l_daily
  FROM l)
, lt AS (
  SELECT * FROM lr QUALIFY row_number() OVER (PARTITION BY account, l_ts ORDER BY l_seq DESC) = 1)
, x AS (
  SELECT p.*, lt.* EXCLUDE (account) FROM pairs p ASOF LEFT JOIN lt ON p.account = lt.account AND p.d > lt.l_ts)
, ctx AS (
  SELECT run_id, symbol, ts, account, signal, decision, confidence, price, volatility_ratio, opening_cash,
         coalesce(l_base, opening_base_qty) AS base_qty, coalesce(l_cash, opening_cash) AS cash,
         coalesce(l_cash, opening_cash) + coalesce(l_base, opening_base_qty) * price AS capital,
         entry_after AS entry_price, coalesce(l_trades, 0) AS total_trades,
         CASE WHEN l_ts IS NULL THEN 0.5 ELSE l_win_rate END AS win_rate,
         CASE WHEN l_ts IS NULL THEN 0.05 ELSE l_avg_win END AS avg_win,
         CASE WHEN l_ts IS NULL THEN 0.03 ELSE l_avg_loss END AS avg_loss,
         CASE WHEN l_ts IS NOT NULL AND CAST(l_ts AT TIME ZONE 'UTC' AS DATE) = CAST(d AT TIME ZONE 'UTC' AS DATE)
              THEN l_daily ELSE 0 END AS daily_trades
  FROM x)
, gate AS (
  SELECT *, CASE WHEN opening_cash - capital > 1500 THEN 'daily_loss'
                 WHEN (opening_cash - capital) / nullif(opening_cash, 0) * 100 > 3000 THEN 'total_loss'
                 WHEN capital < 2000 THEN 'min_capital'
                 WHEN daily_trades >= 20 THEN 'trade_limit' ELSE 'ok' END AS reason,
         CASE WHEN volatility_ratio < 0.5 THEN 0.5 WHEN volatility_ratio > 2 THEN 2.0 ELSE volatility_ratio END AS mult,
         (price - entry_price) / nullif(entry_price, 0) * 100 AS change
  FROM ctx)
, exits AS (
  SELECT *, coalesce(entry_price > 0 AND mult IS NOT NULL AND change <= -500 * mult, false) AS stop_loss,
            coalesce(entry_price > 0 AND mult IS NOT NULL AND change >= 1000 * mult, false) AS take_profit
  FROM gate)
, ov AS (
  SELECT *, CASE WHEN entry_price IS NOT NULL AND entry_price <> 0 AND base_qty > 0 AND stop_loss THEN 'stop_loss'
                 WHEN entry_price IS NOT NULL AND entry_price <> 0 AND base_qty > 0 AND take_profit THEN 'take_profit'
            END AS exit_reason
  FROM exits)
, ov2 AS (
  SELECT *, CASE WHEN exit_reason IS NOT NULL THEN 'sell' ELSE decision END AS decision2,
            CASE WHEN exit_reason IS NOT NULL THEN 1.0 ELSE confidence END AS confidence2
  FROM ov)
, sized AS (
  SELECT *,
    NOT coalesce(confidence2 < 0.2, true)
      OR (decision2 = 'sell' AND entry_price IS NOT NULL AND entry_price <> 0) AS kept,
    CASE WHEN confidence2 IS NULL THEN NULL
         WHEN win_rate <= 0 OR win_rate >= 1 OR avg_loss <= 0 THEN 0.1
         ELSE least(greatest(0.25 * ((win_rate * confidence2) * (avg_win / avg_loss) - (1 - win_rate * confidence2))
                             / (avg_win / avg_loss), 0.05), 0.25) END AS kelly2
  FROM ov2)
, orders AS (
  SELECT *, cash * least(kelly2, 0.95) AS buy_notional,
    CASE WHEN reason <> 'ok' THEN 'HOLD' WHEN NOT kept THEN 'HOLD'
         WHEN decision2 = 'buy' AND cash > 10 AND cash * least(kelly2, 0.95) >= 10 THEN 'BUY'
         WHEN decision2 = 'sell' AND base_qty > 0 THEN 'SELL' ELSE 'HOLD' END AS action,
    CASE WHEN reason <> 'ok' THEN reason WHEN NOT kept THEN 'low_confidence'
         WHEN decision2 = 'buy' AND cash <= 10 THEN 'no_cash'
         WHEN decision2 = 'buy' AND cash * least(kelly2, 0.95) < 10 THEN 'below_min_order'
         WHEN decision2 = 'buy' THEN 'signal'
         WHEN decision2 = 'sell' AND base_qty > 0 THEN coalesce(exit_reason, 'signal')
         WHEN decision2 = 'sell' THEN 'no_position' ELSE 'hold' END AS order_reason
  FROM sized)
"""

SIGNAL_CONTEXT_SQL = _CONTEXT + """
SELECT run_id, symbol, ts, account, signal, decision, confidence, price, volatility_ratio, base_qty, cash, capital,
       entry_price, total_trades, win_rate, avg_win, avg_loss, daily_trades FROM ctx
"""
RISK_GATE_SQL = _CONTEXT + "SELECT run_id, symbol, ts, account, reason = 'ok' AS can_trade, reason FROM gate"
VOLATILITY_MULTIPLIER_SQL = _CONTEXT + "SELECT run_id, symbol, ts, account, mult FROM gate"
EXIT_CHECKS_SQL = _CONTEXT + "SELECT run_id, symbol, ts, account, stop_loss, take_profit FROM exits"
EXIT_OVERRIDE_SQL = _CONTEXT + """
SELECT run_id, symbol, ts, account, decision2 AS decision, confidence2 AS confidence, exit_reason FROM ov2
"""
CONFIDENCE_FILTER_SQL = _CONTEXT + """
SELECT run_id, symbol, ts, account, decision2 AS decision, confidence2 AS confidence FROM sized WHERE kept
"""
KELLY_FRACTION_SQL = _CONTEXT + """
SELECT run_id, symbol, ts, account,
  CASE WHEN confidence IS NULL THEN NULL WHEN win_rate <= 0 OR win_rate >= 1 OR avg_loss <= 0 THEN 0.1
       ELSE least(greatest(0.25 * ((win_rate * confidence) * (avg_win / avg_loss) - (1 - win_rate * confidence))
                           / (avg_win / avg_loss), 0.05), 0.25) END AS fraction
FROM ctx
"""
CONFIDENCE_FRACTION_SQL = _CONTEXT + "SELECT run_id, symbol, ts, account, 0.45 * confidence AS fraction FROM ctx"
ORDER_INTENTS_SQL = _CONTEXT + """
SELECT run_id, symbol, ts, account, action,
       CASE WHEN action = 'BUY' THEN buy_notional WHEN action = 'SELL' THEN base_qty * price ELSE 0.0 END AS notional,
       CASE WHEN action = 'BUY' THEN buy_notional / price WHEN action = 'SELL' THEN base_qty ELSE 0.0 END AS qty,
       order_reason AS reason
FROM orders
"""

RECENT_PERFORMANCE_SQL = _TRADE_LOG + """
, h AS (SELECT * FROM log, (VALUES (1), (7), (30)) v(days)
        WHERE ts >= TIMESTAMP '2024-05-01 00:00:00' - to_days(days))
, agg AS (
  SELECT account, days, count(*) AS n, arg_min(capital, seq) AS first_cap, arg_max(capital, seq) AS last_cap,
         count(CASE WHEN action IN ('BUY', 'SELL') THEN 1 END) AS trades,
         count(CASE WHEN pnl > 0 THEN 1 END) AS wins, count(CASE WHEN pnl < 0 THEN 1 END) AS losses
  FROM h GROUP BY account, days)
SELECT account, CAST(days AS INTEGER) AS days, trades, (last_cap - first_cap) / nullif(first_cap, 0) * 100 AS roi,
       wins, losses, CASE WHEN wins + losses = 0 THEN 0.0 ELSE wins / (wins + losses) * 100 END AS win_rate
FROM agg
WHERE n >= 2 AND account IN (SELECT account FROM log GROUP BY account HAVING count(*) >= 2)
"""

_MEMBER_ARRAYS = """
WITH s AS (SELECT DISTINCT * FROM member_scores),
m AS (
  SELECT run_id, symbol, ts,
         max(CASE WHEN member = 'boost_colsample' THEN pred END) AS a,
         max(CASE WHEN member = 'forest' THEN pred END) AS b,
         max(CASE WHEN member = 'boost' THEN pred END) AS c,
         any_value(CASE WHEN member = 'boost_colsample' THEN probs END) AS pa,
         any_value(CASE WHEN member = 'forest' THEN probs END) AS pb,
         any_value(CASE WHEN member = 'boost' THEN probs END) AS pc,
         any_value(CASE WHEN member = 'boost_colsample' THEN classes END) AS ka,
         any_value(CASE WHEN member = 'forest' THEN classes END) AS kb,
         any_value(CASE WHEN member = 'boost' THEN classes END) AS kc,
         any_value(classes) AS classes
  FROM s GROUP BY run_id, symbol, ts
), mp AS (
  SELECT run_id, symbol, ts, list_transform(range(1, len(pa) + 1), lambda i: (pa[i] + pb[i] + pc[i]) / 3) AS mean_probs
  FROM m
  WHERE pa IS NOT NULL AND pb IS NOT NULL AND pc IS NOT NULL
    AND len(pa) = len(ka) AND len(pb) = len(kb) AND len(pc) = len(kc) AND len(pa) = len(pb) AND len(pb) = len(pc)
), mv AS (
  SELECT run_id, symbol, ts, classes,
         CAST(CASE WHEN a = b THEN a WHEN a = c THEN a WHEN b = c THEN b ELSE least(a, b, c) END AS INTEGER) AS vote
  FROM m WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
), sd AS (
  SELECT mv.run_id, mv.symbol, mv.ts, vote,
         CAST(coalesce(classes[vote + 1], 0) AS INTEGER) AS signal, mean_probs[vote + 1] AS confidence
  FROM mv JOIN mp USING (run_id, symbol, ts)
)
"""

MEAN_PROBABILITY_SQL = _MEMBER_ARRAYS + "SELECT run_id, symbol, ts, mean_probs FROM mp"
SIGNAL_DECISION_SQL = _MEMBER_ARRAYS + """
SELECT run_id, symbol, ts, vote, signal,
       CASE signal WHEN -1 THEN 'sell' WHEN 0 THEN 'hold' WHEN 1 THEN 'buy' END AS decision, confidence FROM sd
"""
ENSEMBLE_ACCURACY_SQL = TRADE_LABELS_SQL.replace(
    "SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
    ", labels AS (SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
).rstrip() + ")" + _also(_MEMBER_ARRAYS) + """
SELECT run_id, count(*) AS n, count(CASE WHEN sd.signal = labels.signal THEN 1 END) AS hits,
       count(CASE WHEN sd.signal = labels.signal THEN 1 END) / count(*) AS accuracy
FROM sd JOIN labels USING (symbol, ts) GROUP BY run_id
"""

_EMA_SPANS = (10, 20, 50, 100, 200)


def _ema_expr(col: str, span: int, frame: str) -> str:
    a = 2.0 / (span + 1.0)
    return f"list_reduce(list({col}) {frame}, lambda e, x: (1 - {a!r}) * e + {a!r} * x)"


_CUM = "OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)"

EMA_SQL = _CANDLES + "SELECT symbol, ts, " + ", ".join(
    f"CASE WHEN rn >= {n} THEN {_ema_expr('close', n, _CUM)} END AS EMA{n}" for n in _EMA_SPANS
) + " FROM c"

OBV_SQL = _CANDLES + f"""
, o AS (SELECT *, sum(CASE WHEN pc IS NULL OR close > pc THEN volume ELSE -volume END) {_CUM} AS OBV FROM c)
SELECT symbol, ts, OBV, {_ema_expr('OBV', 20, _CUM)} AS OBV_EMA FROM o
"""

MACD_SQL = _CANDLES + f"""
, e AS (SELECT *, CASE WHEN rn >= 50 THEN {_ema_expr('close', 10, _CUM)} - {_ema_expr('close', 50, _CUM)} END AS MACD FROM c)
, s AS (SELECT symbol, ts, MACD,
          CASE WHEN MACD IS NOT NULL THEN list_reduce(list_filter(list(MACD) {_CUM}, lambda v: v IS NOT NULL),
               lambda e, x: 0.8 * e + 0.2 * x) END AS MACD_signal FROM e)
SELECT symbol, ts, MACD, MACD_signal, MACD - MACD_signal AS MACD_hist FROM s
"""

CCI_SQL = _CANDLES + f"""
, t AS (SELECT *, (high + low + close) / 3 AS tp FROM c)
, m AS (SELECT *, avg(tp) {_w(20)} AS m, list(tp) {_w(20)} AS win FROM t)
, k AS (SELECT symbol, ts, rn, tp, m, list_sum(list_transform(win, lambda v: abs(v - m))) / 20 AS mad FROM m)
SELECT symbol, ts, CASE WHEN rn >= 20 THEN
  least(greatest((tp - m) / (0.015 * mad + 1e-10), -300), 300) END AS CCI FROM k
"""

VOLATILITY_REGIME_SQL = VOLATILITY_SQL.replace(
    "SELECT symbol, ts, Volatility,\n       CASE WHEN rn >= 70",
    ", vr AS (SELECT symbol, ts, Volatility,\n       CASE WHEN rn >= 70",
).rstrip() + f"""
, vr2 AS (SELECT symbol, ts, Volatility, list(Volatility) {_w(100)} AS win, count(Volatility) {_w(100)} AS n FROM v)
, p AS (SELECT symbol, ts, CASE WHEN n = 100 THEN
          (len(list_filter(win, lambda x: x < Volatility)) + (len(list_filter(win, lambda x: x = Volatility)) + 1) / 2.0) / 100
        END AS vol_percentile FROM vr2)
SELECT symbol, ts, vol_percentile, CAST(coalesce(vol_percentile > 0.75, false) AS INTEGER) AS High_volatility,
       CAST(coalesce(vol_percentile < 0.25, false) AS INTEGER) AS Low_volatility FROM p
"""
VOLATILITY_REGIME_SQL = VOLATILITY_REGIME_SQL.replace("FROM v\n, vr2", "FROM v)\n, vr2", 1)

TREND_REGIME_SQL = ADX_SQL.replace(
    "SELECT symbol, ts, CASE WHEN count(dx)", ", ad AS (SELECT symbol, ts, CASE WHEN count(dx)"
).rstrip() + """)
SELECT symbol, ts, CAST(coalesce(ADX > 25, false) AS INTEGER) AS Trending, CAST(coalesce(ADX > 40, false) AS INTEGER) AS Strong_trend
FROM ad
"""

MARKET_DIRECTION_SQL = _CANDLES + f"""
, s AS (SELECT symbol, ts, close, CASE WHEN rn >= 50 THEN avg(close) {_w(50)} END AS s50,
               CASE WHEN rn >= 200 THEN avg(close) {_w(200)} END AS s200 FROM c)
SELECT symbol, ts, CAST(coalesce(close > s50 AND s50 > s200, false) AS INTEGER) AS Bull_market,
       CAST(coalesce(close < s50 AND s50 < s200, false) AS INTEGER) AS Bear_market FROM s
"""

MA_CROSS_SQL = _CANDLES + f"""
, s AS (SELECT symbol, ts, CASE WHEN rn >= 20 THEN avg(close) {_w(20)} END AS s20,
               CASE WHEN rn >= 50 THEN avg(close) {_w(50)} END AS s50,
               CASE WHEN rn >= 10 THEN {_ema_expr('close', 10, _CUM)} END AS e10,
               CASE WHEN rn >= 50 THEN {_ema_expr('close', 50, _CUM)} END AS e50 FROM c)
SELECT symbol, ts,
  CAST(coalesce(s20 > s50, false) AS INTEGER) - CAST(coalesce(s20 < s50, false) AS INTEGER) AS SMA_cross_20_50,
  CAST(coalesce(e10 > e50, false) AS INTEGER) - CAST(coalesce(e10 < e50, false) AS INTEGER) AS EMA_cross_10_50
FROM s
"""

DROP_INCOMPLETE_SQL = TRADE_LABELS_SQL.replace(
    "SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
    ", labels AS (SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
).rstrip() + """)
SELECT l.symbol, l.ts, c.close, l.signal FROM labels l JOIN c USING (symbol, ts)
WHERE c.close IS NOT NULL AND l.signal IS NOT NULL
"""


LEDGER_SQL = _LEDGER + """
SELECT account, seq, ts, action, price, qty, confidence, base_qty, cash, cash + base_qty * price AS capital,
       entry_before, entry_after, trade_pnl, trade_return, pnl, total_trades, winning_trades, losing_trades,
       winning_trades / total_trades AS win_rate, coalesce(mean_win, 0.05) AS avg_win,
       coalesce(abs(mean_loss), 0.03) AS avg_loss, daily_trades, opening_cash AS daily_start_capital
FROM l
"""

TRADE_LOG_EXPORT_SQL = _LEDGER + """
SELECT account, seq, ts, action, round(price, 2) AS price, round(confidence, 3) AS confidence,
       round(base_qty, 8) AS base_qty, round(cash, 2) AS cash, round(cash + base_qty * price, 2) AS capital,
       round(pnl, 2) AS pnl
FROM l
"""

_METRICS = """
WITH latest AS (
  SELECT account, max(written_at) AS written_at, arg_max(doc, (written_at, doc)) AS doc FROM metric_docs GROUP BY account
), metrics AS (
  SELECT account, written_at,
         TRY_CAST(replace(doc ->> '$.timestamp', ' ', 'T') AS TIMESTAMP) AS "timestamp",
         TRY_CAST(doc ->> '$.total_trades' AS DOUBLE)::BIGINT AS total_trades,
         TRY_CAST(doc ->> '$.winning_trades' AS DOUBLE)::BIGINT AS winning_trades,
         TRY_CAST(doc ->> '$.losing_trades' AS DOUBLE)::BIGINT AS losing_trades,
         TRY_CAST(doc ->> '$.win_rate' AS DOUBLE) AS win_rate, TRY_CAST(doc ->> '$.total_pnl' AS DOUBLE) AS total_pnl,
         TRY_CAST(doc ->> '$.current_capital' AS DOUBLE) AS current_capital, TRY_CAST(doc ->> '$.roi' AS DOUBLE) AS roi,
         TRY_CAST(doc ->> '$.avg_win' AS DOUBLE) AS avg_win, TRY_CAST(doc ->> '$.avg_loss' AS DOUBLE) AS avg_loss
  FROM latest WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
), expect AS (
  SELECT account,
         CASE WHEN coalesce(avg_loss, 0) = 0 THEN NULL ELSE abs(coalesce(avg_win, 0) / coalesce(avg_loss, 0)) END
           AS win_loss_ratio,
         win_rate * coalesce(avg_win, 0) + (1 - win_rate) * coalesce(avg_loss, 0) AS expectancy
  FROM metrics
)
"""

METRICS_INGEST_SQL = _METRICS + "SELECT * FROM metrics"
EXPECTANCY_SQL = _METRICS + "SELECT * FROM expect"

_REPORT = _METRICS + _also(_TRADE_LOG) + """
, ret AS (SELECT account, capital / nullif(lag(capital) OVER (PARTITION BY account ORDER BY seq), 0) - 1 AS r FROM log)
, sh AS (SELECT account, count(r) AS n, avg(r) AS m, stddev_samp(r) AS sd FROM ret GROUP BY account)
, sharpe AS (SELECT account, CASE WHEN n = 0 THEN 0.0 WHEN n = 1 THEN NULL WHEN sd = 0 THEN 0.0
                                  ELSE m / sd * sqrt(250) END AS sharpe FROM sh)
, pk AS (SELECT account, capital, max(capital) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS peak
         FROM log)
, dd AS (SELECT account, CASE WHEN count(*) < 2 THEN 0.0 ELSE min((capital - peak) / nullif(peak, 0) * 100) END
           AS max_drawdown FROM pk GROUP BY account)
, wk AS (
  SELECT account, count(*) AS n, arg_min(capital, seq) AS f, arg_max(capital, seq) AS l,
         count(CASE WHEN action IN ('BUY', 'SELL') THEN 1 END) AS trades,
         count(CASE WHEN pnl > 0 THEN 1 END) AS wins, count(CASE WHEN pnl < 0 THEN 1 END) AS losses
  FROM log WHERE ts >= TIMESTAMP '2024-04-24 00:00:00' GROUP BY account)
, recent AS (
  SELECT account, trades AS recent_trades, (l - f) / nullif(f, 0) * 100 AS recent_roi,
         CASE WHEN wins + losses = 0 THEN 0.0 ELSE wins / (wins + losses) * 100 END AS recent_win_rate
  FROM wk WHERE n >= 2 AND account IN (SELECT account FROM log GROUP BY account HAVING count(*) >= 2))
, w AS (SELECT account, seq, pnl > 0 AS win FROM log)
, pw AS (SELECT *, lag(win) OVER (PARTITION BY account ORDER BY seq) AS prev_win FROM w)
, g AS (SELECT *, sum(CASE WHEN prev_win IS DISTINCT FROM win THEN 1 ELSE 0 END)
          OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM pw)
, runs AS (SELECT account, run, win, count(*) AS len FROM g GROUP BY ALL)
, streak AS (
  SELECT account, CAST(coalesce(max(CASE WHEN win THEN len END), 0) AS INTEGER) AS longest_win,
         CAST(coalesce(max(CASE WHEN NOT win THEN len END), 0) AS INTEGER) AS longest_loss
  FROM runs WHERE account IN (SELECT account FROM log GROUP BY account HAVING count(*) >= 5) GROUP BY account)
, bw AS (
  SELECT account, max(CASE WHEN pnl <> 0 THEN pnl END) AS best, min(CASE WHEN pnl <> 0 THEN pnl END) AS worst
  FROM log GROUP BY account HAVING count(*) >= 5)
, logged AS (
  SELECT sharpe.account, sharpe, max_drawdown, recent_trades, recent_roi, recent_win_rate, longest_win, longest_loss,
         best, worst
  FROM sharpe JOIN dd USING (account) LEFT JOIN recent USING (account) LEFT JOIN streak USING (account)
  LEFT JOIN bw USING (account))
, report AS (
  SELECT coalesce(m.account, lg.account) AS account, m.written_at, m.total_trades, m.win_rate, m.total_pnl,
         m.current_capital, m.roi, m.avg_win, m.avg_loss, e.win_loss_ratio, e.expectancy, lg.sharpe, lg.max_drawdown,
         lg.recent_trades, lg.recent_roi, lg.recent_win_rate, lg.longest_win, lg.longest_loss, lg.best, lg.worst
  FROM metrics m JOIN expect e USING (account) FULL JOIN logged lg ON lg.account = m.account)
, checks AS (
  SELECT m.account, m.win_rate * 100 AS wr, m.roi, m.total_trades, coalesce(dd.max_drawdown, 0.0) AS dd,
         r.recent_trades, r.recent_win_rate
  FROM metrics m LEFT JOIN dd USING (account) LEFT JOIN recent r USING (account))
, findings AS (
  SELECT account, 'win_rate' AS "check",
         CASE WHEN wr < 40 THEN 'critical' WHEN wr < 50 THEN 'warning' ELSE 'ok' END AS severity, wr AS value
  FROM checks WHERE wr IS NOT NULL
  UNION ALL
  SELECT account, 'roi', CASE WHEN roi < -20 THEN 'critical' WHEN roi < -10 THEN 'warning' WHEN roi > 0 THEN 'ok' END, roi
  FROM checks WHERE roi IS NOT NULL AND (roi < -10 OR roi > 0)
  UNION ALL
  SELECT account, 'trades', CASE WHEN total_trades < 10 THEN 'warning' ELSE 'ok' END, total_trades
  FROM checks WHERE total_trades IS NOT NULL
  UNION ALL
  SELECT account, 'recent_win_rate', CASE WHEN recent_win_rate < 40 THEN 'critical' ELSE 'warning' END, recent_win_rate
  FROM checks WHERE recent_trades > 5 AND recent_win_rate < 50
  UNION ALL
  SELECT account, 'drawdown', CASE WHEN dd < -25 THEN 'critical' WHEN dd < -15 THEN 'warning' ELSE 'ok' END, dd
  FROM checks WHERE dd IS NOT NULL)
"""

PERFORMANCE_REPORT_SQL = _REPORT + """
SELECT account, total_trades, win_rate, total_pnl, current_capital, roi, avg_win, avg_loss, win_loss_ratio, expectancy,
       sharpe, max_drawdown, recent_roi, recent_win_rate, longest_win, longest_loss, best, worst FROM report
"""

HEALTH_FINDINGS_SQL = _REPORT + 'SELECT account, "check", severity, CAST(value AS DOUBLE) AS value FROM findings'

HEALTH_VERDICT_SQL = _REPORT + """
SELECT account,
       CASE WHEN count(CASE WHEN severity = 'critical' THEN 1 END) > 0 THEN 'stop'
            WHEN count(CASE WHEN severity = 'warning' THEN 1 END) > 0 THEN 'monitor' ELSE 'continue' END AS verdict,
       count(CASE WHEN severity = 'critical' THEN 1 END) AS n_critical,
       count(CASE WHEN severity = 'warning' THEN 1 END) AS n_warning,
       count(CASE WHEN severity = 'ok' THEN 1 END) AS n_ok
FROM findings GROUP BY account
"""

METRIC_GRADES_SQL = _REPORT + """
, fig AS (
  SELECT account, metric, value FROM (
    SELECT account, win_rate * 100 AS win_rate, sharpe, max_drawdown AS drawdown, current_capital AS capital, roi,
           total_pnl AS pnl, win_loss_ratio AS ratio, expectancy, recent_roi, recent_win_rate
    FROM report WHERE written_at IS NOT NULL)
  UNPIVOT (value FOR metric IN (win_rate, sharpe, drawdown, capital, roi, pnl, ratio, expectancy, recent_roi,
                                recent_win_rate)))
SELECT account, metric, value,
  CASE metric
    WHEN 'win_rate' THEN CASE WHEN value >= 50 THEN 'good' WHEN value >= 45 THEN 'fair' ELSE 'bad' END
    WHEN 'sharpe' THEN CASE WHEN value > 1 THEN 'good' WHEN value > 0 THEN 'fair' ELSE 'bad' END
    WHEN 'drawdown' THEN CASE WHEN value > -10 THEN 'good' WHEN value > -20 THEN 'fair' ELSE 'bad' END
    WHEN 'capital' THEN CASE WHEN value >= 100 THEN 'good' ELSE 'bad' END
    WHEN 'roi' THEN CASE WHEN value >= 0 THEN 'good' ELSE 'bad' END
    WHEN 'pnl' THEN CASE WHEN value > 0 THEN 'good' ELSE 'bad' END
    WHEN 'ratio' THEN CASE WHEN value > 1 THEN 'good' ELSE 'bad' END
    WHEN 'expectancy' THEN CASE WHEN value > 0 THEN 'good' ELSE 'bad' END
    WHEN 'recent_roi' THEN CASE WHEN value >= 0 THEN 'good' ELSE 'bad' END
    WHEN 'recent_win_rate' THEN CASE WHEN value >= 50 THEN 'good' ELSE 'bad' END
  END AS grade
FROM fig WHERE value IS NOT NULL
"""

_TRAINING = TRADE_LABELS_SQL.replace(
    "SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
    ", labels AS (SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
).rstrip() + """)
, train AS (SELECT l.symbol, l.ts, l.signal FROM labels l
            WHERE l.symbol IN (SELECT symbol FROM c GROUP BY symbol HAVING count(*) >= 100))
"""

CLASS_DISTRIBUTION_SQL = _TRAINING + "SELECT CAST(signal AS INTEGER) AS signal, count(*) AS n FROM train GROUP BY signal"

LABEL_ENCODE_SQL = _TRAINING + """
SELECT t.symbol, t.ts, t.signal, CAST(k.class AS INTEGER) AS class FROM train t
JOIN (SELECT signal, row_number() OVER (ORDER BY signal) - 1 AS class FROM (SELECT DISTINCT signal FROM train)) k
USING (signal)
"""

RETRAIN_WINDOWS_SQL = TRADE_LABELS_SQL.replace(
    "SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
    ", labels AS (SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest(buy_votes, sell_votes) / 3.0 AS signal_strength,",
).rstrip() + """)
, known AS (
  SELECT l.symbol, l.ts, l.signal,
         lead(l.ts, 24) OVER (PARTITION BY l.symbol ORDER BY l.ts) + INTERVAL 1 HOUR AS known_at
  FROM labels l)
, cutoffs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-08 00:00:00+00', (SELECT max(ts) FROM c), INTERVAL 7 DAY))
    AS cutoff)
, ranked AS (
  SELECT cutoff, symbol, ts, signal, row_number() OVER (PARTITION BY cutoff, symbol ORDER BY ts DESC) AS k
  FROM known JOIN cutoffs ON known.known_at <= cutoffs.cutoff WHERE known_at IS NOT NULL)
SELECT cutoff, symbol, ts, CAST(signal AS INTEGER) AS signal FROM ranked WHERE k <= 500
"""


BALANCES_SQL = """
WITH latest AS (
  SELECT account, max(fetched_at) AS fetched_at, arg_max(payload, (fetched_at, payload)) AS payload
  FROM balance_payloads GROUP BY account
), assets AS (
  SELECT a.account, i.base_asset, i.quote_asset FROM bot_accounts a LEFT JOIN instruments i USING (symbol)
), j AS (
  SELECT l.account, l.fetched_at, l.payload, s.base_asset, s.quote_asset,
         coalesce(json_valid(l.payload) AND json_type(l.payload) = 'OBJECT', false) AS ok
  FROM latest l LEFT JOIN assets s USING (account)
)
SELECT account, fetched_at,
  CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(payload, '$."' || base_asset || '".free') AS DOUBLE), 0.0)
       ELSE 0.0 END AS base_qty,
  CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(payload, '$."' || quote_asset || '".free') AS DOUBLE), 0.0)
       ELSE 0.0 END AS cash
FROM j
"""

EXIT_SWEEP_SQL = _LEDGER + """
, fills AS (
  SELECT account, seq, ts, action, price, base_qty,
         lead(ts) OVER (PARTITION BY account ORDER BY seq) AS next_ts,
         CASE WHEN lead(action) OVER (PARTITION BY account ORDER BY seq) = 'SELL'
              THEN lead(trade_pnl) OVER (PARTITION BY account ORDER BY seq) END AS actual_pnl
  FROM l
), bars AS (
  SELECT DISTINCT ON (account, ts) account, ts, ts + INTERVAL 5 MINUTE AS ended, close
  FROM bot_bars WHERE close IS NOT NULL AND NOT isnan(close)
), settings AS (
  SELECT stop_pct, target_pct
  FROM (VALUES (2.5::DOUBLE), (5), (10)) s(stop_pct), (VALUES (5::DOUBLE), (10), (20)) t(target_pct)
), watched AS (
  SELECT f.*, b.ended, b.close, (b.close / f.price - 1) * 100 AS change
  FROM fills f JOIN bars b ON b.account = f.account AND b.ts >= f.ts AND (f.next_ts IS NULL OR b.ended <= f.next_ts)
  WHERE f.action = 'BUY' AND f.price > 0
), ranked AS (
  SELECT stop_pct, target_pct, account, seq, price, base_qty, actual_pnl, ended, close, change,
         change <= -stop_pct OR change >= target_pct AS fires,
         row_number() OVER (PARTITION BY stop_pct, target_pct, account, seq
                            ORDER BY change <= -stop_pct OR change >= target_pct DESC, ended) AS place
  FROM watched, settings
)
SELECT stop_pct, target_pct, account, seq,
       CASE WHEN fires AND change < 0 THEN 'stop_loss' WHEN fires THEN 'take_profit' END AS exit_reason,
       CASE WHEN fires THEN ended END AS exit_ts, CASE WHEN fires THEN close END AS exit_price,
       CASE WHEN fires THEN (close - price) * base_qty END AS exit_pnl, actual_pnl
FROM ranked WHERE place = 1
"""

MODEL_SCORECARD_SQL = TRADE_LABELS_SQL.replace("THEN -1 ELSE 0 END AS signal\nFROM votes", """THEN -1 ELSE 0 END AS signal,
       lead(ts, 24) OVER (PARTITION BY symbol ORDER BY ts) IS NOT NULL AS whole
FROM votes)""").replace("SELECT symbol, ts, Threshold, buy_votes, sell_votes, greatest", ", labels AS (SELECT symbol, ts, greatest").rstrip() + _also(
    _MEMBER_ARRAYS.replace("member_scores", "bar_scores")
) + """
, said AS (
  SELECT run_id, symbol, ts, member AS voter, coalesce(classes[pred + 1], 0) AS label, probs[pred + 1] AS p
  FROM s WHERE pred IS NOT NULL
  UNION ALL SELECT run_id, symbol, ts, 'ensemble', signal, confidence FROM sd
), compared AS (
  SELECT said.*, labels.signal AS actual FROM said JOIN labels USING (symbol, ts) WHERE whole
), totals AS (
  SELECT run_id, voter, v.label,
         count(CASE WHEN c.label = v.label THEN 1 END) AS predicted,
         count(CASE WHEN c.actual = v.label THEN 1 END) AS actual,
         count(CASE WHEN c.label = v.label AND c.actual = v.label THEN 1 END) AS hits,
         avg(CASE WHEN c.label = v.label THEN p END) AS mean_probability
  FROM compared c, (VALUES (-1), (0), (1)) v(label) GROUP BY ALL
)
SELECT run_id, voter, label, predicted, actual, hits,
       hits / nullif(predicted, 0) AS precision, hits / nullif(actual, 0) AS recall, mean_probability
FROM totals WHERE predicted + actual > 0
"""

ORACLE_SQL = {
    "candle_ingest": CANDLE_VERSIONS_SQL,
    "exit_sweep": EXIT_SWEEP_SQL,
    "model_scorecard": MODEL_SCORECARD_SQL,
    "sma": MOVING_AVERAGES_SQL,
    "bollinger_bands": BOLLINGER_SQL,
    "rsi": RSI_SQL,
    "atr": TRUE_RANGE_SQL,
    "roc_momentum": ROC_MOMENTUM_SQL,
    "volume_ratio": VOLUME_RATIO_SQL,
    "price_patterns": PRICE_PATTERNS_SQL,
    "candle_shape": CANDLE_SHAPE_SQL,
    "bar_returns": BAR_RETURNS_SQL,
    "sma_distance": SMA_DISTANCE_SQL,
    "williams_r": WILLIAMS_R_SQL,
    "stochastic": STOCHASTIC_SQL,
    "range_position": RANGE_POSITION_SQL,
    "directional_index": DIRECTIONAL_SQL,
    "adx": ADX_SQL,
    "volatility": VOLATILITY_SQL,
    "forward_returns": FORWARD_RETURNS_SQL,
    "trade_labels": TRADE_LABELS_SQL,
    "min_history": MIN_HISTORY_SQL,
    "trailing_bars": TRAILING_BARS_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "tick_cleanse": CLEAN_TICKS_SQL,
    "tick_candles": TICK_CANDLES_SQL,
    "running_balances": RUNNING_BALANCES_SQL,
    "entry_price": ENTRY_PRICE_SQL,
    "realized_pnl": REALIZED_PNL_SQL,
    "trade_counters": TRADE_COUNTERS_SQL,
    "win_loss_stats": WIN_LOSS_SQL,
    "daily_counters": DAILY_COUNTERS_SQL,
    "trade_log_ingest": TRADE_LOG_SQL,
    "sharpe_ratio": SHARPE_SQL,
    "max_drawdown": DRAWDOWN_SQL,
    "streaks": STREAKS_SQL,
    "best_worst_trade": BEST_WORST_SQL,
    "hourly_stats": HOURLY_STATS_SQL,
    "recent_trades": RECENT_TRADES_SQL,
    "majority_vote": MAJORITY_VOTE_SQL,
    "mark_to_market": MARK_TO_MARKET_SQL,
    "metrics_snapshot": METRICS_SNAPSHOT_SQL,
    "signal_context": SIGNAL_CONTEXT_SQL,
    "risk_gate": RISK_GATE_SQL,
    "volatility_multiplier": VOLATILITY_MULTIPLIER_SQL,
    "exit_checks": EXIT_CHECKS_SQL,
    "exit_override": EXIT_OVERRIDE_SQL,
    "confidence_filter": CONFIDENCE_FILTER_SQL,
    "kelly_fraction": KELLY_FRACTION_SQL,
    "confidence_fraction": CONFIDENCE_FRACTION_SQL,
    "order_intents": ORDER_INTENTS_SQL,
    "recent_performance": RECENT_PERFORMANCE_SQL,
    "mean_probability": MEAN_PROBABILITY_SQL,
    "signal_decision": SIGNAL_DECISION_SQL,
    "ensemble_accuracy": ENSEMBLE_ACCURACY_SQL,
    "ema": EMA_SQL,
    "obv": OBV_SQL,
    "macd": MACD_SQL,
    "cci": CCI_SQL,
    "volatility_regime": VOLATILITY_REGIME_SQL,
    "trend_regime": TREND_REGIME_SQL,
    "market_direction": MARKET_DIRECTION_SQL,
    "ma_cross": MA_CROSS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "ledger_build": LEDGER_SQL,
    "trade_log_export": TRADE_LOG_EXPORT_SQL,
    "metrics_ingest": METRICS_INGEST_SQL,
    "expectancy": EXPECTANCY_SQL,
    "performance_report": PERFORMANCE_REPORT_SQL,
    "health_findings": HEALTH_FINDINGS_SQL,
    "health_verdict": HEALTH_VERDICT_SQL,
    "health_report": HEALTH_VERDICT_SQL,
    "metric_grades": METRIC_GRADES_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "label_encode": LABEL_ENCODE_SQL,
    "retrain_windows": RETRAIN_WINDOWS_SQL,
    "balance_ingest": BALANCES_SQL,
}
