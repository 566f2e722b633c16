-- Temperature readings of feed lines: at least 38 fields, integer time and vault.
WITH feed_pieces AS (
    SELECT partition, "offset", string_split(decode(value), chr(10)) AS pieces FROM feed_messages
),
lines AS (
    SELECT partition, "offset", (i - 1)::INTEGER AS line_index, pieces[i] AS line
    FROM feed_pieces, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i)
    WHERE pieces[i] <> ''
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines)
SELECT partition, "offset", line_index,
       make_timestamp(CAST(fs[1] AS BIGINT) * 1000) AS event_time,
       CAST(fs[5] AS INTEGER) AS vault_id,
       CASE WHEN regexp_full_match(fs[26], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[26]) AS DOUBLE)) THEN TRY_CAST(trim(fs[26]) AS DOUBLE) END AS temperature
FROM f
WHERE len(fs) >= 38 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL)
