-- Disk events of feed lines: exactly 39 fields, integer time, flag and vault.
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
       fs[2] AS serial_number, fs[3] AS model,
       CAST(fs[4] AS INTEGER) = 1 AS failure,
       CAST(fs[5] AS INTEGER) AS vault_id
FROM f
WHERE len(fs) = 39 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL)
