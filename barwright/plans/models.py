"""Model jobs: training sets, the ensemble's training steps, scoring and retraining.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The
training set is written once to the work folder and read back, so the many
MLlib passes over it start from stored rows instead of the feature plan.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import config
from barwright.functions.columns import series_window
from barwright.operators import ensemble as ens_ops
from barwright.operators import features as feat
from barwright.operators import indicators as ind
from barwright.operators import regimes as reg
from barwright.operators import training as tr
from barwright.plans.market import candles_of, feature_rows
from barwright.session import fresh_path, stored, table_path, work_root, write_table
from barwright.sources.tables import read_raw

HOUR_US = 3_600_000_000


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled feature-matrix rows of symbols with enough history; rejects sets under 50 rows.

    The rows are checkpointed once, since the count guard, class counts,
    scaler statistics and label set each read them again.
    """
    rows = stored(feat.feature_matrix(feature_rows(spark, data_dir)))
    return require_rows(rows)


def require_rows(rows: DataFrame, n: int = config.MIN_TRAINING_ROWS) -> DataFrame:
    if rows.limit(n).count() < n:
        raise ValueError(f"a training set needs at least {n} rows")
    return rows


def class_distribution(spark, data_dir):
    return tr.class_distribution(training_rows(spark, data_dir)).select(
        F.col("signal").cast("int"), F.col("n").cast("long")
    )


def standard_scale(spark, data_dir):
    rows = training_rows(spark, data_dir)
    means, stds = tr.scaler_stats(rows)
    return rows.select("symbol", "ts", tr.scale(F.col("features"), means, stds).alias("scaled"))


def label_encode(spark, data_dir):
    rows = training_rows(spark, data_dir)
    return tr.label_encode(rows, tr.labels_present(rows)).select("symbol", "ts", "signal", "class")


def single_class_pad(spark, data_dir):
    rows = training_rows(spark, data_dir)
    encoded = tr.label_encode(rows, tr.labels_present(rows))
    return tr.single_class_pad(encoded).select("symbol", "ts", "class", "padded")


def smote_oversample(spark, data_dir):
    return tr.smote(training_rows(spark, data_dir)).select("symbol", "ts", "features", "signal", "synthetic")


# -- fitting ---------------------------------------------------------------------------


def prepared(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, tr.Ensemble]:
    """Balance, scale, encode and pad the rows; stored once for the fitting passes.

    The balanced rows are stored too: the scaler, the labels and the padding each read
    them, and would search for neighbours again.
    """
    balanced = stored(tr.smote(rows))
    means, stds = tr.scaler_stats(balanced)
    labels = tr.labels_present(balanced)
    encoded = tr.single_class_pad(tr.label_encode(balanced, labels))
    ens = tr.Ensemble(labels, means, stds)
    train = write_table(encoded, fresh_path(spark, "training"))
    return tr.with_vector(train, ens), ens


def fit(spark: SparkSession, rows: DataFrame, settings: tr.MemberSettings = tr.SETTINGS) -> tuple[DataFrame, tr.Ensemble]:
    train, ens = prepared(spark, rows)
    ens.members = tr.fit_members(train, ens.n_classes, settings)
    return train, ens


def _member_query(spark, data_dir, member: str):
    train, ens = prepared(spark, training_rows(spark, data_dir))
    ens.members = tr.fit_members(train, ens.n_classes, only=(member,))
    out = tr.member_outputs(ens, train)
    return out.select("symbol", "ts", "class", F.col(f"pred_{member}").alias("pred"), F.col(f"probs_{member}").alias("probs"))


def train_boosted_colsample(spark, data_dir):
    return _member_query(spark, data_dir, "boost_colsample")


def train_random_forest(spark, data_dir):
    return _member_query(spark, data_dir, "forest")


def train_gradient_boosting(spark, data_dir):
    return _member_query(spark, data_dir, "boost")


def train_and_save(
    spark: SparkSession, rows: DataFrame, as_of: str, source: str, settings: tr.MemberSettings = tr.SETTINGS
) -> str:
    """Fit the ensemble on ``rows`` and save it under a name stamped with ``as_of``."""
    _, ens = fit(spark, rows, settings)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    path = f"{work_root(spark)}/models/{tag}/{tr.stamp(as_of)}"
    tr.save(spark, ens, path)
    return path


def score(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Vote of the saved ensemble for feature rows (``features`` array per row)."""
    ens = tr.load(spark, model_path)
    scored = tr.member_outputs(ens, tr.with_vector(rows, ens))
    return tr.ensemble_vote(scored, ens.labels)


def train_ensemble(spark, data_dir, as_of: str = config.DEFAULT_AS_OF, settings: tr.MemberSettings = tr.SETTINGS):
    rows = training_rows(spark, data_dir)
    path = train_and_save(spark, rows, as_of, data_dir, settings)
    voted = score(spark, path, rows)
    return voted.select(
        "symbol", "ts", "signal",
        *[F.col(f"pred_{m}").alias(f"p_{m}") for m in config.MEMBERS],
        "vote", "confidence",
    )


# -- retraining schedule ------------------------------------------------------------------


def weekly_cutoffs(candles: DataFrame, first: str = config.FIRST_CUTOFF, days: int = config.RETRAIN_DAYS) -> list[datetime]:
    """UTC cutoffs from ``first`` every ``days`` while at or before the last candle (one scalar read)."""
    last = candles.agg(F.max(F.unix_micros("ts"))).first()[0]
    start = datetime.fromisoformat(first).replace(tzinfo=timezone.utc)
    out = []
    while last is not None and start.timestamp() * 1_000_000 <= last:
        out.append(start)
        start += timedelta(days=days)
    return out


def retrain_rows(candles: DataFrame, cutoffs: list[datetime], window: int = config.TRAILING_BARS) -> DataFrame:
    """Training rows per cutoff: each symbol's latest ``window`` candles whose
    24-bar label was fully known by the cutoff.

    A candle belongs to a cutoff when its label was known by then and that of the
    candle ``window`` places later was not, so it is repeated only for those.
    """
    horizon = max(config.LABEL_HORIZONS)
    w = series_window("symbol", "ts")
    known = F.unix_micros(F.lead("ts", horizon).over(w)) + F.lit(HOUR_US)
    labeled = reg.add_labels(candles).withColumn("_known", known).where(F.col("_known").isNotNull())
    labeled = labeled.withColumn("_left", F.lead("_known", window).over(w))
    cut_us = F.array(*[F.lit(int(c.timestamp() * 1_000_000)) for c in cutoffs]).cast("array<bigint>")
    inside = F.filter(cut_us, lambda c: (c >= F.col("_known")) & (F.col("_left").isNull() | (F.col("_left") > c)))
    return labeled.withColumn("_cut", F.explode(inside)).withColumn("cutoff", F.timestamp_micros("_cut"))


def retrain_windows(spark, data_dir, first: str = config.FIRST_CUTOFF, days: int = config.RETRAIN_DAYS, window: int = config.TRAILING_BARS):
    """Training rows of every cutoff from ``first`` on, each ``days`` apart and ``window`` candles long."""
    candles = candles_of(spark, data_dir)
    return retrain_rows(candles, weekly_cutoffs(candles, first, days), window).select("cutoff", "symbol", "ts", "signal")


def _features_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_matrix(feature_rows(spark, data_dir))


def score_signals(spark, data_dir, settings: tr.MemberSettings = tr.SETTINGS):
    """Train at the last cutoff that leaves a week of candles, then score every later candle."""
    candles = candles_of(spark, data_dir)
    cutoffs = weekly_cutoffs(candles)
    cutoff = cutoffs[-2] if len(cutoffs) > 1 else cutoffs[-1]
    signals = signals_after(spark, data_dir, candles, cutoff, None, settings)
    return write_table(signals, table_path(spark, "signals", data_dir))


def models_path(spark: SparkSession, data_dir: str, candles: DataFrame, settings=tr.SETTINGS) -> str:
    """Folder of the models of all cutoffs; other candles or settings get another folder."""
    version = candles.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(candles.columns)))).first()
    tag = hashlib.sha1(repr((data_dir, tuple(version), settings)).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/ensembles/{tag}"


def model_path(models: str, cutoff: datetime) -> str:
    """Folder of one cutoff's model among ``models_path``."""
    return f"{models}/{tr.stamp(cutoff.isoformat(sep=' '))}"


def model_at(spark: SparkSession, data_dir: str, candles: DataFrame, cutoff: datetime, settings=tr.SETTINGS) -> str:
    """The ensemble trained on the cutoff's training rows; a model already saved for it is reused."""
    path = model_path(models_path(spark, data_dir, candles, settings), cutoff)
    if tr.exists(spark, path):
        return path
    matrix = stored(_features_by_key(spark, data_dir))
    window = retrain_rows(candles, [cutoff]).select("symbol", "ts")
    rows = require_rows(matrix.join(window, ["symbol", "ts"]))
    _, ens = fit(spark, rows, settings)
    tr.save(spark, ens, path)
    return path


def signals_after(spark, data_dir, candles, cutoff: datetime, until: datetime | None, settings=tr.SETTINGS) -> DataFrame:
    path = model_at(spark, data_dir, candles, cutoff, settings)
    later = _features_by_key(spark, data_dir).where(F.col("ts") >= F.lit(cutoff))
    if until is not None:
        later = later.where(F.col("ts") < F.lit(until))
    context = ind.add_volatility(candles).select("symbol", "ts", F.col("close").alias("price"), "Volatility_ratio")
    return scored_signals(spark, path, later, context)


def scored_signals(spark: SparkSession, path: str, rows: DataFrame, context: DataFrame) -> DataFrame:
    """Signals for feature rows: price = close, decision, confidence and volatility ratio.

    ``context`` gives ``price`` and ``Volatility_ratio`` per (symbol, ts).
    """
    voted = score(spark, path, rows.select("symbol", "ts", "features"))
    out = voted.join(context, ["symbol", "ts"], "left")
    return out.select(
        "symbol", "ts", "price",
        F.col("pred_signal").alias("signal"),
        ens_ops.decision_of(F.col("pred_signal")).alias("decision"),
        "confidence",
        "Volatility_ratio",
    )


def walk_forward_signals(spark, data_dir, parallel: int = 4, settings: tr.MemberSettings = tr.SETTINGS):
    """Retrain at each weekly cutoff on its training rows and score the following week.

    The feature rows and the training windows of all cutoffs are stored once; the fits are independent, so up
    to ``parallel`` of them run at the same time.  A cutoff with fewer than 50
    training rows is skipped.
    """
    candles = stored(candles_of(spark, data_dir))
    matrix = stored(_features_by_key(spark, data_dir))
    context = stored(ind.add_volatility(candles).select("symbol", "ts", F.col("close").alias("price"), "Volatility_ratio"))
    cutoffs = weekly_cutoffs(candles)
    windows = stored(retrain_rows(candles, cutoffs).select("cutoff", "symbol", "ts"))
    models = models_path(spark, data_dir, candles, settings)

    def week(c: datetime):
        path = model_path(models, c)
        if not tr.exists(spark, path):
            window = windows.where(F.col("cutoff") == F.lit(c)).select("symbol", "ts")
            rows = matrix.join(window, ["symbol", "ts"])
            if rows.limit(config.MIN_TRAINING_ROWS).count() < config.MIN_TRAINING_ROWS:
                return None
            _, ens = fit(spark, rows, settings)
            tr.save(spark, ens, path)
        nxt = c + timedelta(days=config.RETRAIN_DAYS)
        later = matrix.where((F.col("ts") >= F.lit(c)) & (F.col("ts") < F.lit(nxt)))
        return scored_signals(spark, path, later, context).withColumn("cutoff", F.lit(c))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = [p for p in pool.map(week, cutoffs) if p is not None]
    if not parts:
        return spark.createDataFrame([], "symbol STRING, ts TIMESTAMP, price DOUBLE, signal INT, decision STRING, "
                                     "confidence DOUBLE, Volatility_ratio DOUBLE, cutoff TIMESTAMP")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_table(out, table_path(spark, "walk_forward_signals", data_dir))


# -- member scores from a scoring service ----------------------------------------------------


def members_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens_ops.member_table(read_raw(spark, data_dir, "member_scores"))


def majority_vote(spark, data_dir):
    return ens_ops.majority_vote(members_of(spark, data_dir))


def mean_probability(spark, data_dir):
    return ens_ops.mean_probability(members_of(spark, data_dir))


def signal_decision(spark, data_dir):
    return ens_ops.signal_decision(members_of(spark, data_dir))


def ensemble_accuracy(spark, data_dir):
    labels = reg.add_labels(candles_of(spark, data_dir))
    return ens_ops.ensemble_accuracy(ens_ops.signal_decision(members_of(spark, data_dir)), labels)


def model_scorecard(spark, data_dir):
    """How well each member and the vote predicted the labels of candles whose future is fully known."""
    labels = reg.add_labels(candles_of(spark, data_dir))
    whole = F.lead(F.lit(1), max(config.LABEL_HORIZONS)).over(series_window("symbol", "ts"))
    labels = labels.select("symbol", "ts", "signal", whole.alias("_whole")).where(F.col("_whole").isNotNull())
    return ens_ops.scorecard(ens_ops.predicted_labels(read_raw(spark, data_dir, "bar_scores")), labels)
