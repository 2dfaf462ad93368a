"""Named reports over the published tick tables and the staging table."""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.functions.text import strip_ws
from tickframe.functions.timecols import floor_to
from tickframe.operators import quality
from tickframe.operators.dedup import latest_quotes, latest_trades
from tickframe.operators.market import daily_bars, latest_earlier_close, minute_bars
from tickframe.operators.timeseries import asof_backward, ewma, latest_per_member, sessions
from tickframe.plans.analytics import enrich_quotes, trades_with_average
from tickframe.schema import EVENT_KEY, SERIES_KEY, STAGED_SCHEMA
from tickframe.sources.tables import read_quotes, read_table, read_trades
from tickframe.sources.workspace import published_result, scratch_tables


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return latest_trades(read_trades(spark, root))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return latest_quotes(read_quotes(spark, root))


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_events", STAGED_SCHEMA)


# ------------------------------------------------------------ staging reports

def distinct_trade_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business dates per record type in the staged batch: the folders publishing replaces."""
    return quality.batch_dates(_staged(spark, root))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with several versions, their arrival span and first and final price."""
    return quality.correction_audit(_staged(spark, root))


def correction_rate_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Share of staged events corrected after first arrival, per date, symbol and type."""
    return quality.correction_rates(_staged(spark, root))


def ambiguous_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Staged events whose latest arrival is shared by differing versions."""
    return quality.ambiguous_corrections(_staged(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late staged events arrive, per record type and business date."""
    return quality.late_arrivals(_staged(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile arrival lag per record type and date."""
    s = _staged(spark, root).where(F.col("partition").isin("T", "Q")
                                   & F.col("event_tm").isNotNull() & F.col("arrival_tm").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("event_tm"), F.col("arrival_tm")).cast("double") / 1e6
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    return s.groupBy("rec_type", "trade_dt").agg(q.alias("_q")).select(
        "rec_type", "trade_dt", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_symbols(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Symbols holding more than ``share`` of all staged trade and quote rows.

    Counts per symbol combine partially before the shuffle, so a hot symbol
    costs one row per task; the total is a scalar subquery.
    """
    rows = _staged(spark, root).where(F.col("partition").isin("T", "Q"))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") > F.lit(share) * total)


def restated_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each date's trade bars as known when the date ended, beside the bars after all corrections."""
    return quality.restated_bars(_staged(spark, root))


# -------------------------------------------------------------- tick reports

def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trades, quotes and dropped repeats per date, symbol and venue."""
    def per_series(df: DataFrame, kind: str) -> DataFrame:
        per_key = df.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.groupBy(*SERIES_KEY).agg(
            F.count(F.lit(1)).alias("_kept"), F.sum(F.col("_n") - 1).alias("_dropped")) \
            .withColumn("_kind", F.lit(kind))
    both = per_series(read_trades(spark, root), "T").unionByName(per_series(read_quotes(spark, root), "Q"))
    return both.groupBy(*SERIES_KEY).agg(
        F.sum(F.when(F.col("_kind") == "T", F.col("_kept")).otherwise(0)).alias("trades"),
        F.sum(F.when(F.col("_kind") == "Q", F.col("_kept")).otherwise(0)).alias("quotes"),
        F.sum("_dropped").alias("repeated_rows"))


def zero_price_events(spark: SparkSession, root: str) -> DataFrame:
    """Published events with a zero price, per record type, date, symbol and venue."""
    t = _trades(spark, root).where(F.col("trade_pr") == 0).withColumn("rec_type", F.lit("T"))
    q = _quotes(spark, root).where((F.col("bid_pr") == 0) | (F.col("ask_pr") == 0)) \
        .withColumn("rec_type", F.lit("Q"))
    cols = ["rec_type"] + SERIES_KEY
    return t.select(*cols).unionByName(q.select(*cols)).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("events"))


def _positive_quotes(spark: SparkSession, root: str) -> DataFrame:
    return _quotes(spark, root).where((F.col("bid_pr") > 0) & (F.col("ask_pr") > 0))


def crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose bid is at or above their ask: crossed or locked."""
    q = _positive_quotes(spark, root).where(F.col("bid_pr") >= F.col("ask_pr"))
    return q.select(*EVENT_KEY, "bid_pr", "ask_pr",
                    F.when(F.col("bid_pr") > F.col("ask_pr"), "crossed").otherwise("locked").alias("state"))


def _spread_quotes(spark: SparkSession, root: str) -> DataFrame:
    return _positive_quotes(spark, root).where(F.col("ask_pr") >= F.col("bid_pr")) \
        .withColumn("spread", (F.col("ask_pr") - F.col("bid_pr")).cast("decimal(19,4)"))


def quote_spread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily bid-ask spread statistics per symbol and venue."""
    q = _spread_quotes(spark, root)
    bps = F.lit(10000.0) * F.col("spread").cast("double") \
        / ((F.col("ask_pr").cast("double") + F.col("bid_pr").cast("double")) / 2)
    return q.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("quotes"), F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"), F.avg("spread").cast("double").alias("avg_spread"),
        F.avg(bps).alias("avg_spread_bps"))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile spread per date, symbol and venue."""
    q = _spread_quotes(spark, root)
    p = F.percentile_approx(F.col("spread").cast("double"), [0.5, 0.9, 0.99], 10000)
    return q.groupBy(*SERIES_KEY).agg(p.alias("_p")).select(
        *SERIES_KEY, F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def sequence_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the shared trade and quote sequence numbers of each date."""
    seqs = read_trades(spark, root).select("trade_dt", "event_seq_nb").unionByName(
        read_quotes(spark, root).select("trade_dt", "event_seq_nb")).distinct()
    return seqs.groupBy("trade_dt").agg(
        F.min("event_seq_nb").alias("min_seq"), F.max("event_seq_nb").alias("max_seq"),
        F.count("event_seq_nb").alias("distinct_seqs")).withColumn(
        "missing", F.col("max_seq").cast("long") - F.col("min_seq") + 1 - F.col("distinct_seqs"))


def top_symbols_by_activity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most traded symbols of each date over all venues."""
    counts = _trades(spark, root).groupBy("trade_dt", "symbol").agg(F.count(F.lit(1)).alias("trades"))
    rank = F.row_number().over(Window.partitionBy("trade_dt").orderBy(F.desc("trades"), F.asc("symbol")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("trade_dt", "rank", "symbol", "trades")


def trade_burst_sessions(spark: SparkSession, root: str, gap: int = 60) -> DataFrame:
    """Bursts of trading per symbol and date, split by quiet gaps longer than ``gap`` seconds."""
    bursts = sessions(_trades(spark, root), ["trade_dt", "symbol"], "event_tm", "trade_pr", gap)
    return bursts.withColumnsRenamed({"start": "session_start", "end": "session_end", "n": "trades",
                                      "high": "high_pr", "low": "low_pr"})


def daily_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and trade counts per symbol and venue."""
    return daily_bars(_trades(spark, root))


def minute_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol over all venues."""
    return minute_bars(_trades(spark, root))


def daily_close_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return per symbol and venue against its previous date with a close."""
    closes = daily_bars(_trades(spark, root)).where(F.col("close_pr").isNotNull()) \
        .select(*SERIES_KEY, "close_pr")
    spec = Window.partitionBy("symbol", "exchange").orderBy("trade_dt")
    r = closes.withColumn("prev_dt", F.lag("trade_dt").over(spec)) \
        .withColumn("prev_close_pr", F.lag("close_pr").over(spec)).where(F.col("prev_dt").isNotNull())
    ret = F.when(F.col("prev_close_pr") != 0,
                 F.col("close_pr").cast("double") / F.col("prev_close_pr").cast("double") - 1)
    return r.select(*SERIES_KEY, "prev_dt", "close_pr", "prev_close_pr", ret.alias("ret"))


def last_known_close(spark: SparkSession, root: str) -> DataFrame:
    """For each series and date: the latest close on any earlier date, bridging gaps."""
    closes = daily_bars(_trades(spark, root)).where(F.col("close_pr").isNotNull())
    days = read_trades(spark, root).select(*SERIES_KEY).unionByName(read_quotes(spark, root).select(*SERIES_KEY))
    return latest_earlier_close(closes.select(*SERIES_KEY, "close_pr"), days)


def trade_deviation_from_average(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's distance from its 30-minute moving average, absolute and in basis points."""
    t = trades_with_average(_trades(spark, root))
    dev = (F.col("trade_pr") - F.col("mov_avg_pr")).cast("decimal(23,8)")
    bps = F.when(F.col("mov_avg_pr") != 0,
                 F.lit(10000.0) * dev.cast("double") / F.col("mov_avg_pr").cast("double"))
    return t.select(*EVENT_KEY, "trade_pr", "mov_avg_pr", dev.alias("deviation"), bps.alias("deviation_bps"))


def cross_venue_trade_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Seconds in which a symbol traded on two or more venues, with the price spread between them."""
    t = _trades(spark, root).where(F.col("event_tm").isNotNull()) \
        .withColumn("second", floor_to(F.col("event_tm"), 1))
    per_venue = t.groupBy("trade_dt", "symbol", "second", "exchange").agg(
        F.count(F.lit(1)).alias("_n"), F.max("trade_pr").alias("_hi"), F.min("trade_pr").alias("_lo"))
    g = per_venue.groupBy("trade_dt", "symbol", "second").agg(
        F.count(F.lit(1)).alias("exchanges"), F.sum("_n").alias("trades"),
        (F.max("_hi") - F.min("_lo")).cast("decimal(19,4)").alias("dispersion"))
    return g.where(F.col("exchanges") >= 2)


def analytics_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date: enriched quotes lacking a last trade or a prior close."""
    with scratch_tables(spark, "analytics_coverage_report") as keep:
        a = enrich_quotes(read_trades(spark, root), read_quotes(spark, root), keep)
        return published_result(a.groupBy("trade_dt").agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count(F.when(F.col("last_trade_pr").isNull(), 1)).alias("no_trade"),
            F.count(F.when(F.col("close_pr").isNull(), 1)).alias("no_close"),
            F.countDistinct("symbol").alias("symbols"),
            F.avg(F.abs(F.col("bid_pr_mv"))).cast("double").alias("avg_abs_bid_move")), "analytics_coverage_report")


def symbol_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Instruments published under several spellings differing in case or white space."""
    syms = read_trades(spark, root).select("symbol").unionByName(read_quotes(spark, root).select("symbol"))
    per_spelling = syms.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("canonical_symbol", F.upper(strip_ws(F.col("symbol"))))
    return per_spelling.groupBy("canonical_symbol").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("rows")).where(F.col("spellings") >= 2)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols per date over trades and quotes.

    Distinct (date, symbol) pairs are few (symbols times days), so the
    count is exact at the cost of a small partial aggregate.
    """
    pairs = read_trades(spark, root).select("trade_dt", "symbol").unionByName(
        read_quotes(spark, root).select("trade_dt", "symbol")).distinct()
    return pairs.groupBy("trade_dt").agg(F.count(F.lit(1)).alias("symbols_approx"))


def sampled_quotes(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of corrected quotes, each kept with probability ``fraction``.

    The draw is a hash of the event key and the seed, not a random number,
    so a recomputed partition keeps the same rows.
    """
    q = _quotes(spark, root)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in EVENT_KEY])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return q.where(u < F.lit(fraction))


def prevailing_quote_for_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each trade with the last quote strictly before it on the same date, symbol and venue."""
    with scratch_tables(spark, "prevailing_quote_for_trades") as keep:
        t = keep(_trades(spark, root).select(*EVENT_KEY, "trade_pr"), "trades")
        q = keep(_quotes(spark, root).select(*EVENT_KEY, "bid_pr", "ask_pr"), "quotes")
        m = asof_backward(t, q, by=SERIES_KEY, order=["event_tm", "event_seq_nb"], values=["bid_pr", "ask_pr"],
                          out="_quote", right_first_on_tie=False)
        return published_result(m.select(
            *EVENT_KEY, "trade_pr", F.col("_quote.bid_pr").alias("bid_pr"), F.col("_quote.ask_pr").alias("ask_pr"),
            F.col("_quote.event_tm").alias("quote_event_tm"),
            F.col("_quote.event_seq_nb").alias("quote_event_seq_nb")), "prevailing_quote_for_trades")


def consolidated_best_quote(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and ask over all venues at each quote, from each venue's latest quote."""
    with scratch_tables(spark, "consolidated_best_quote") as keep:
        q = keep(_quotes(spark, root).select(*EVENT_KEY, "bid_pr", "ask_pr"), "quotes")
        shown = latest_per_member(q, ["trade_dt", "symbol"], ["event_tm", "event_seq_nb"], "exchange", ["bid_pr", "ask_pr"])
        bid, ask = F.col("_latest.bid_pr"), F.col("_latest.ask_pr")
        best = shown.groupBy(*EVENT_KEY).agg(
            F.max(F.when(bid > 0, bid)).alias("best_bid_pr"), F.min(F.when(ask > 0, ask)).alias("best_ask_pr"),
            F.count("_latest").cast("int").alias("exchanges"))
        return published_result(best.withColumn("crossed", F.col("best_bid_pr") > F.col("best_ask_pr")), "consolidated_best_quote")


def ewma_trade_price(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted trade price per symbol and venue, restarting each date."""
    t = _trades(spark, root).where(F.col("event_tm").isNotNull())
    e = ewma(t, SERIES_KEY, ["event_tm", "event_seq_nb"], "trade_pr", alpha)
    return e.select(*EVENT_KEY, "trade_pr", "ewma")
