"""Text builders for the DuckDB statements that state what queries return.

The statements run over the tables registered as views under their own
names; tests compare each job with its statement.
"""

from __future__ import annotations

PARTITION = "PARTITION BY instrument_id ORDER BY bar_date"

# Latest fetch of every (instrument_id, bar_date), NaN prices as NULL.  NaN is
# recognised by its text form, which stays right when a filter reaches the scan.
CURRENT_BARS = """
SELECT d.instrument_id, d.symbol, d.bar_date,
  CASE WHEN d.open::VARCHAR ILIKE '%nan' THEN NULL ELSE d.open END AS open,
  CASE WHEN d.high::VARCHAR ILIKE '%nan' THEN NULL ELSE d.high END AS high,
  CASE WHEN d.low::VARCHAR ILIKE '%nan' THEN NULL ELSE d.low END AS low,
  CASE WHEN d.close::VARCHAR ILIKE '%nan' THEN NULL ELSE d.close END AS close,
  CASE WHEN d.adj_close::VARCHAR ILIKE '%nan' THEN NULL ELSE d.adj_close END AS adj_close,
  d.volume, d.fetched_at, c.n_fetches
FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, bar_date ORDER BY fetched_at DESC) AS rn
  FROM daily_bars
) d
JOIN (
  SELECT instrument_id, bar_date, count(DISTINCT fetched_at)::BIGINT AS n_fetches
  FROM daily_bars GROUP BY instrument_id, bar_date
) c USING (instrument_id, bar_date)
WHERE d.rn = 1
"""


def frame(n: int, partition: str = PARTITION) -> str:
    return f"OVER ({partition} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def full(fn: str, x: str, n: int, partition: str = PARTITION) -> str:
    return f"(CASE WHEN count({x}) {frame(n, partition)} = {n} THEN {fn}({x}) {frame(n, partition)} END)"


def lag(x: str, k: int, partition: str = PARTITION) -> str:
    return f"lag({x}, {k}) OVER ({partition})"


def div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) <> 0 THEN sign({a}) * 'inf'::DOUBLE END)"


def change(a: str, b: str) -> str:
    return f"({div(a, b)} - 1)"


def rsi(x: str = "close", n: int = 14, partition: str = PARTITION) -> str:
    """Expression over a relation holding ``gain`` and ``loss`` columns."""
    g = f"(CASE WHEN count(*) {frame(n, partition)} = {n} THEN avg(gain) {frame(n, partition)} END)"
    lo = f"(CASE WHEN count(*) {frame(n, partition)} = {n} THEN avg(loss) {frame(n, partition)} END)"
    return (f"(CASE WHEN {lo} > 0 THEN 100 - 100 / (1 + {g} / {lo}) "
            f"WHEN {g} > 0 THEN 100.0 END)")


def gains(x: str = "close", partition: str = PARTITION) -> str:
    d = f"({x} - {lag(x, 1, partition)})"
    return (f"COALESCE(CASE WHEN {d} > 0 THEN {d} ELSE 0 END, 0.0) AS gain, "
            f"COALESCE(CASE WHEN {d} < 0 THEN -{d} ELSE 0 END, 0.0) AS loss")


def ema_recursive(source: str, value: str, spans: dict[str, int], keys: str = "instrument_id",
                  order: str = "bar_date") -> str:
    """A recursive statement of exponential averages over ``source``.

    ``spans`` maps output names to spans.  Output columns: keys, order and
    one column per span.  It walks each series row by row, carrying the
    average and the weight of the old state across missing values.
    """
    init, step, cols = [], [], []
    for name, s in spans.items():
        a = 2.0 / (s + 1)
        b = 1.0 - a
        cols += [name, f"w_{name}"]
        init += [f"x AS {name}", "1.0::DOUBLE AS w_" + name]
        step += [
            f"CASE WHEN s.x IS NULL THEN r.{name} WHEN r.{name} IS NULL THEN s.x "
            f"ELSE (r.w_{name} * {b!r} * r.{name} + {a!r} * s.x) / (r.w_{name} * {b!r} + {a!r}) END",
            f"CASE WHEN s.x IS NULL AND r.{name} IS NOT NULL THEN r.w_{name} * {b!r} ELSE 1.0 END",
        ]
    return f"""
WITH RECURSIVE s AS (
  SELECT {keys} AS k, {order} AS o, {value} AS x, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn
  FROM {source}
), r(k, o, rn, {", ".join(cols)}) AS (
  SELECT k, o, rn, {", ".join(init)} FROM s WHERE rn = 1
  UNION ALL
  SELECT s.k, s.o, s.rn, {", ".join(step)}
  FROM r JOIN s ON s.k = r.k AND s.rn = r.rn + 1
)
SELECT k AS {keys}, o AS {order}, {", ".join(spans)} FROM r
"""


def ema_relation(source: str, value: str, spans: dict[str, int]) -> str:
    """:func:`ema_recursive` as the body of a CTE (one relation)."""
    return ema_recursive(source, value, spans).strip()


def _lags(cols, ks=(1, 2, 3)) -> str:
    parts = []
    for c in cols:
        for k in ks:
            parts.append(f"{lag(c, k)} AS {c}_lag{k}")
            parts.append(f"{c} - {lag(c, k)} AS {c}_diff{k}")
    return ", ".join(parts)


LAGGED = ("ma5", "ma10", "ma20", "rsi", "macd", "macd_signal", "bb_upper", "bb_lower")


def volatility_frame(r: str, n: int) -> str:
    """Sample std of ``r`` over n rows, NULL unless all n values are finite."""
    finite = f"CASE WHEN abs({r}) < 'inf'::DOUBLE THEN {r} END"
    return (f"(CASE WHEN count({finite}) {frame(n)} = {n} "
            f"THEN stddev_samp({r}) {frame(n)} END)")


# Every per-bar indicator of current bars, as CTEs ending in relation ``ind``.
INDICATOR_CTES = f"""
cur AS ({CURRENT_BARS}),
gl AS (
  SELECT instrument_id, bar_date, open, high, low, close, adj_close, volume::DOUBLE AS volume,
    {gains()}
  FROM cur
),
em AS ({ema_relation("cur", "close", {"ema9": 9, "ema12": 12, "ema26": 26})}),
mc AS (SELECT instrument_id, bar_date, ema9, ema12, ema26, ema12 - ema26 AS macd FROM em),
sg AS ({ema_relation("mc", "macd", {"macd_signal": 9})}),
w1 AS (
  SELECT gl.*, mc.ema9, mc.ema12, mc.ema26, mc.macd, sg.macd_signal,
    {full("avg", "close", 5)} AS ma5,
    {full("avg", "close", 10)} AS ma10,
    {full("avg", "close", 20)} AS ma20,
    {full("avg", "close", 50)} AS ma50,
    {full("avg", "close", 20)} AS bb_mid,
    {full("stddev_samp", "close", 20)} AS bb_std,
    {rsi()} AS rsi,
    {", ".join(f"{change('close', lag('close', n))} AS price_change_{n}" for n in (1, 3, 5, 10))},
    {", ".join(f"{change('volume', lag('volume', n))} AS volume_change_{n}" for n in (1, 3, 5, 10))},
    {", ".join(f"close - {lag('close', n)} AS momentum_{n}" for n in (1, 5, 10, 20))},
    {", ".join(f"{div(full('stddev_samp', 'close', n), full('avg', 'close', n))} AS volatility_{n}" for n in (5, 10, 20))},
    CASE WHEN lead(close, 1) OVER ({PARTITION}) > close THEN 1 ELSE 0 END AS target
  FROM gl JOIN mc USING (instrument_id, bar_date) JOIN sg USING (instrument_id, bar_date)
),
w2 AS (
  SELECT *, bb_mid + 2 * bb_std AS bb_upper, bb_mid - 2 * bb_std AS bb_lower,
    {volatility_frame("price_change_1", 20)} AS tr_volatility
  FROM w1
),
ind AS (
  SELECT *, {_lags(LAGGED)},
    {", ".join(f"{change(f'ma{n}', lag(f'ma{n}', 1))} AS ma{n}_slope" for n in (5, 10, 20, 50))},
    {div("bb_upper - bb_lower", "bb_mid")} AS bb_width,
    {", ".join(f"{change(x, lag(x, 1))} AS {x}_change" for x in ("rsi", "macd", "macd_signal"))},
    CASE WHEN ma5 > ma20 THEN 1 ELSE 0 END AS trend_short,
    CASE WHEN ma20 > ma50 THEN 1 ELSE 0 END AS trend_medium,
    {", ".join(f"{div(f'close - ma{n}', f'ma{n}')} AS ma{n}_distance" for n in (5, 10, 20, 50))}
  FROM w2
)
"""


def over_indicators(select: str) -> str:
    """A statement selecting from the per-bar indicator relation ``ind``."""
    return f"WITH {INDICATOR_CTES.strip()}\n{select.strip()}\n"
