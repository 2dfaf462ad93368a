"""A plain-Python, line-at-a-time statement of the feed decoding rules.

Tests compare the Spark decoders with it line by line.  It is deliberately
simple and slow: one Python call per line, no Spark.
"""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
                   r"(?:\.([0-9]{1,6}))?")
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_NOT_FINITE = re.compile(r"[+-]?(s?nan[0-9]*|inf|infinity)", re.IGNORECASE)
BAD = object()


def date_of(s):
    if not _DATE.fullmatch(s):
        return None
    try:
        d = dt.date.fromisoformat(s)
    except ValueError:
        return None
    return d


def time_of(s):
    m = _TIME.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def int_of(s):
    if not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if INT_MIN <= v <= INT_MAX else None


def price_of(s):
    """Decimal, or BAD for a number that cannot be a price."""
    if s is None:
        return Decimal("0.0000")
    if _NOT_FINITE.fullmatch(s):
        return BAD
    if _NUM.fullmatch(s):
        v = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        return BAD if abs(v) >= Decimal(10) ** 14 else v
    return Decimal("0.0000")


def _event(rec, trade_dt, symbol, exchange, tm, seq, arr, prices, sizes):
    out = {"trade_dt": trade_dt, "rec_type": rec, "symbol": symbol, "exchange": exchange,
           "event_tm": tm, "event_seq_nb": seq, "arrival_tm": arr,
           "trade_pr": None, "bid_pr": None, "bid_size": None, "ask_pr": None, "ask_size": None}
    if rec == "T":
        out["trade_pr"] = prices[0]
    else:
        out["bid_pr"], out["ask_pr"] = prices
        out["bid_size"], out["ask_size"] = sizes
    return out


def decode_csv_line(line):
    """(reason, event) for one CSV line; reason is None when it decodes."""
    f = line.split(",")
    if len(f) < 7:
        return "too_few_fields", None
    rec = f[2].strip()
    if rec not in ("T", "Q"):
        return "unknown_type", None
    if len(f) < (8 if rec == "T" else 11):
        return "too_few_fields", None
    trade_dt = date_of(f[0].strip())
    if trade_dt is None:
        return "bad_date", None
    seq = int_of(f[5].strip())
    sizes = (int_of(f[8].strip()), int_of(f[10].strip())) if rec == "Q" else ()
    if seq is None or None in sizes:
        return "bad_integer", None
    prices = (price_of(f[7].strip()),) if rec == "T" else (price_of(f[7].strip()), price_of(f[9].strip()))
    if any(p is BAD for p in prices):
        return "bad_price", None
    return None, _event(rec, trade_dt, f[1].strip(), f[3].strip(), time_of(f[4].strip()), seq,
                        time_of(f[6].strip()), prices, sizes)


# Python's json module reads the NaN and Infinity literals, as the feed's
# decoder does; they then fail as prices or integers.
_DECODER = json.JSONDecoder(object_pairs_hook=dict, parse_float=Decimal)
TRADE_KEYS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm", "trade_pr"]
QUOTE_KEYS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
              "bid_pr", "bid_size", "ask_pr", "ask_size"]


def _json_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, Decimal)):
        v = int(v)
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(v, str):
        return int_of(v.strip())
    return None


def _json_price(v):
    if v is None or isinstance(v, bool):
        return Decimal("0.0000")
    if isinstance(v, (int, float, Decimal)):
        return price_of(str(v))
    if isinstance(v, str):
        return price_of(v.strip())
    return Decimal("0.0000")


def _json_time(v):
    return time_of(v.strip()) if isinstance(v, str) else None


def decode_json_line(line):
    """(reason, event) for one JSON line; reason is None when it decodes."""
    text = line.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return "malformed", None
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return "malformed", None
    rec = obj.get("event_type")
    rec = rec.strip() if isinstance(rec, str) else None
    if rec not in ("T", "Q"):
        return "unknown_type", None
    if any(k not in obj for k in (TRADE_KEYS if rec == "T" else QUOTE_KEYS)):
        return "missing_key", None
    if not all(isinstance(obj[k], str) for k in ("trade_dt", "symbol", "exchange")):
        return "wrong_type", None
    trade_dt = date_of(obj["trade_dt"].strip())
    if trade_dt is None:
        return "bad_date", None
    seq = _json_int(obj["event_seq_nb"])
    sizes = (_json_int(obj["bid_size"]), _json_int(obj["ask_size"])) if rec == "Q" else ()
    if seq is None or None in sizes:
        return "bad_integer", None
    prices = ((_json_price(obj["trade_pr"]),) if rec == "T"
              else (_json_price(obj["bid_pr"]), _json_price(obj["ask_pr"])))
    if any(p is BAD for p in prices):
        return "bad_price", None
    return None, _event(rec, trade_dt, obj["symbol"].strip(), obj["exchange"].strip(),
                        _json_time(obj["event_tm"]), seq, _json_time(obj["arrival_tm"]), prices, sizes)
