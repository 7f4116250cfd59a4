-- Raw rows whose prices contradict each other, with the first rule broken.
SELECT * FROM (
  SELECT CASE WHEN low > high THEN 'low_above_high'
              WHEN open < low OR open > high THEN 'open_outside_range'
              WHEN close < low OR close > high THEN 'close_outside_range'
              WHEN volume < 0 THEN 'negative_volume' END AS rule, *
  FROM market_bars) t
WHERE rule IS NOT NULL
