-- Top-ten failure ranking over 1-day windows of the feed, with failed disks.
WITH feed_pieces AS (
    SELECT partition, "offset", string_split(decode(value), chr(10)) AS pieces FROM feed_messages
),
lines AS (
    SELECT partition, "offset", (i - 1)::INTEGER AS line_index, pieces[i] AS line
    FROM feed_pieces, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i)
    WHERE pieces[i] <> ''
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
ev AS (
    SELECT ((CAST(fs[1] AS BIGINT) // 86400000 - 0) // 1 * 1 + 0 + 1) * 86400000 AS ts,
           CAST(fs[5] AS INTEGER) AS vault_id, fs[3] AS model, fs[2] AS serial_number,
           partition, "offset", line_index
    FROM f
    WHERE len(fs) = 39 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL) AND CAST(fs[4] AS INTEGER) = 1
),
per_model AS (
    SELECT ts, vault_id, model, count(*) AS n, list(serial_number ORDER BY partition, "offset", line_index) AS serials FROM ev GROUP BY ALL
),
per_vault AS (
    SELECT ts, vault_id, sum(n)::BIGINT AS failures,
           list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT ts, rank::INTEGER AS rank, vault_id, failures, disks FROM ranked WHERE rank <= 10
