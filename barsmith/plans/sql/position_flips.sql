-- Bars whose 8-row-average label differs from the stock's previous bar.
WITH current AS (
  SELECT stock, open, high, low, close, volume, date, load_id, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, date
      ORDER BY loaded_at DESC, load_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM market_bars WHERE stock IS NOT NULL AND date IS NOT NULL) t WHERE rn = 1),
labelled AS (
  SELECT stock, date, close,
         AVG(close) OVER (PARTITION BY stock ORDER BY date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg_7d
  FROM current),
flagged AS (
  SELECT *, CASE WHEN close > moving_avg_7d THEN 'ABOVE_7D_MA' ELSE 'BELOW_7D_MA' END AS price_position_7d
  FROM labelled),
ordered AS (
  SELECT *, LAG(price_position_7d) OVER (PARTITION BY stock ORDER BY date) AS previous_position_7d FROM flagged)
SELECT stock, date, close, moving_avg_7d, price_position_7d, previous_position_7d
FROM ordered WHERE previous_position_7d IS NOT NULL AND price_position_7d <> previous_position_7d
