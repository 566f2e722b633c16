-- Nelson-Aalen survival of each model by age in power-on days.
WITH ages AS (
  SELECT model, serial_number, failure, CAST(floor(c12 / 24) AS BIGINT) AS age
  FROM drive_days
  WHERE model IS NOT NULL AND isfinite(c12) AND c12 >= 0
), disks AS (
  SELECT model, serial_number, min(age) AS entry, min(age) FILTER (failure = 1) AS failed_at,
         coalesce(min(age) FILTER (failure = 1), max(age)) AS exit
  FROM ages GROUP BY ALL
), failures AS (
  SELECT model, failed_at AS age_days, count(*) AS failed FROM disks WHERE failed_at IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT f.model, f.age_days, count(*) AS at_risk, any_value(f.failed) AS failed
  FROM failures f JOIN disks d ON d.model = f.model AND f.age_days BETWEEN d.entry AND d.exit
  GROUP BY ALL
)
SELECT model, age_days, at_risk, failed,
       exp(-sum(failed / at_risk) OVER (PARTITION BY model ORDER BY age_days)) AS survival
FROM risk
