"""Constants shared by the jobs.

Trading limits, indicator periods and the model's feature order.  Values that
decide results are kept here in one place; operators take them as defaults so
a caller can override any of them per call.
"""

from __future__ import annotations

from dataclasses import dataclass

# Small constant added to denominators where the formulas call for it.
EPS = 1e-10


@dataclass(frozen=True)
class RiskLimits:
    """Bot risk settings as the trading code ships them.

    The documentation suggests stop 5, target 10 and confidence 0.6; the code
    values below are the defaults and every field can be overridden.
    """

    initial_capital: float = 10000.0
    min_capital: float = 2000.0
    max_daily_loss: float = 1500.0
    max_total_loss_pct: float = 3000.0
    stop_loss_pct: float = 500.0
    take_profit_pct: float = 1000.0
    max_position_pct: float = 0.45
    min_confidence: float = 0.2
    max_trades_per_day: int = 20
    min_order_size: float = 10.0
    max_cash_fraction: float = 0.95
    kelly_floor: float = 0.05
    kelly_cap: float = 0.25
    kelly_fallback: float = 0.1
    kelly_scale: float = 0.25


LIMITS = RiskLimits()

# Defaults used by the win/loss statistics before any closed trade.
DEFAULT_WIN_RATE = 0.5
DEFAULT_AVG_WIN = 0.05
DEFAULT_AVG_LOSS = 0.03

# Indicator periods.
SMA_PERIODS = (10, 20, 50, 100, 200)
EMA_SPANS = (10, 20, 50, 100, 200)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 10, 50, 9
ANNUALIZE_BARS = 252
ANNUALIZE_TRADES = 250
LABEL_HORIZONS = (1, 4, 24)
THRESHOLD_MIN, THRESHOLD_MAX = 0.002, 0.03
MIN_STRENGTH = 0.33
MIN_CANDLES = 100
MIN_TRAINING_ROWS = 50
TRAILING_BARS = 500

# The 53 model inputs, in the order the model expects them.
FEATURES = (
    "SMA10 SMA20 SMA50 SMA100 SMA200 EMA10 EMA20 EMA50 EMA100 MACD MACD_signal MACD_hist "
    "BB_width BB_position RSI RSI_oversold RSI_overbought Stoch_K Stoch_D CCI Williams_R "
    "ATR ATR_pct Volatility Volatility_ratio ROC Momentum Volume_ratio OBV OBV_EMA "
    "Body_size Upper_shadow Lower_shadow Higher_high Lower_low ADX Plus_DI Minus_DI "
    "Return_1 Return_5 Return_10 Distance_SMA20 Distance_SMA50 Distance_SMA200 "
    "SMA_cross_20_50 EMA_cross_10_50 Trending Strong_trend High_volatility Low_volatility "
    "Bull_market Bear_market Range_position"
).split()

# Features that are 0/1 or -1/0/1 states; all others are doubles.
INT_FEATURES = frozenset(
    "RSI_oversold RSI_overbought Higher_high Lower_low SMA_cross_20_50 EMA_cross_10_50 "
    "Trending Strong_trend High_volatility Low_volatility Bull_market Bear_market".split()
)

# Label values and their decisions.
DECISIONS = {-1: "sell", 0: "hold", 1: "buy"}

# Ensemble members, in the order their predictions are reported.
MEMBERS = ("boost_colsample", "forest", "boost")

# Trade-log CSV header as the bot writes it.
TRADE_LOG_HEADER = "timestamp,action,price,confidence,btc,usdt,capital,pnl"

# Default valuation time for snapshots: the end of the covered period.
DEFAULT_AS_OF = "2024-05-01 00:00:00"

# First weekly retraining cutoff and the spacing between cutoffs.
FIRST_CUTOFF = "2024-02-08 00:00:00"
RETRAIN_DAYS = 7
