-- Of all periods between two failure days of a vault, the one whose failures exceed most what its disk models explain.
WITH reports AS (
  SELECT serial_number, event_time::DATE AS day, vault_id, model, coalesce(failure = 1, false) AS failed
  FROM drive_days WHERE vault_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY serial_number, event_time::DATE ORDER BY coalesce(failure = 1, false) DESC, seq) = 1
), alive AS (
  SELECT * FROM reports
  QUALIFY day <= coalesce(min(CASE WHEN failed THEN day END) OVER (PARTITION BY serial_number), day)
), rated AS (
  SELECT *, avg(failed::INTEGER) OVER (PARTITION BY model) AS rate FROM alive
), days AS (
  SELECT vault_id, day, sum(failed::INTEGER) AS failures, sum(rate) AS expected FROM rated GROUP BY vault_id, day
), periods AS (
  SELECT a.vault_id, a.day AS first_day, b.day AS last_day, sum(d.failures)::BIGINT AS failures, sum(d.expected) AS expected
  FROM days a JOIN days b ON a.vault_id = b.vault_id AND a.day <= b.day AND a.failures > 0 AND b.failures > 0
  JOIN days d ON d.vault_id = a.vault_id AND d.day BETWEEN a.day AND b.day
  GROUP BY ALL
)
SELECT *, round(failures * ln(failures / expected) - failures + expected, 9) AS score
FROM periods WHERE failures >= 2 AND failures > expected
QUALIFY row_number() OVER (PARTITION BY vault_id ORDER BY score DESC, first_day, last_day) = 1
