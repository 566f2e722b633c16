-- Every feed line in which an error counter of a disk exceeds all values before it, starting from 0.
WITH pieces AS (
  SELECT partition, "offset", string_split(decode(value), chr(10)) AS pieces FROM feed_messages
), lines AS (
  SELECT partition, "offset", (i - 1)::INTEGER AS line_index, string_split(pieces[i], ',') AS fs
  FROM pieces, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i)
), reports AS (
  SELECT * FROM lines
  WHERE len(fs) = 39
    AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND abs(TRY_CAST(fs[1] AS BIGINT)) <= 9223372036854775
    AND regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL
), counters AS (
  SELECT partition, "offset", line_index, 'c' || lpad(c::VARCHAR, 2, '0') AS counter, fs[2] AS serial_number,
         make_timestamp(CAST(fs[1] AS BIGINT) * 1000) AS event_time, CAST(fs[5] AS INTEGER) AS vault_id,
         TRY_CAST(trim(fs[c + 1]) AS DOUBLE) AS value
  FROM reports, (SELECT unnest([9, 22, 23, 28, 29]) AS c)
), highs AS (
  SELECT *, greatest(0, coalesce(max(value) OVER (
    PARTITION BY partition, serial_number, counter ORDER BY "offset", line_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS previous
  FROM counters WHERE isfinite(value)
)
SELECT partition, "offset", line_index, counter, serial_number, event_time, vault_id, previous::DOUBLE AS previous, value
FROM highs WHERE value > previous
