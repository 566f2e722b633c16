-- Feed readings with missing temperatures filled per partition in (offset, line_index) order.
WITH RECURSIVE feed_pieces AS (
    SELECT partition, "offset", string_split(decode(value), chr(10)) AS pieces FROM feed_messages
),
lines AS (
    SELECT partition, "offset", (i - 1)::INTEGER AS line_index, pieces[i] AS line
    FROM feed_pieces, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i)
    WHERE pieces[i] <> ''
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
readings AS (
    SELECT partition, "offset", line_index,
           CAST(fs[1] AS BIGINT) AS t,
           CAST(fs[5] AS INTEGER) AS vault_id,
           CASE WHEN regexp_full_match(fs[26], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[26]) AS DOUBLE)) THEN TRY_CAST(trim(fs[26]) AS DOUBLE) END AS x,
           row_number() OVER (PARTITION BY partition ORDER BY "offset", line_index) AS rn
    FROM f
    WHERE len(fs) >= 38 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL)
),
walk(partition, rn, s, v) AS (
    SELECT partition, rn, CASE WHEN x IS NULL THEN 0.0 ELSE printf('%.3f', x / 2.0)::DOUBLE END, coalesce(x, 0.0)
    FROM readings WHERE rn = 1
    UNION ALL
    SELECT r.partition, r.rn, CASE WHEN r.x IS NULL THEN w.s ELSE printf('%.3f', (r.x + w.s) / 2.0)::DOUBLE END, coalesce(r.x, w.s)
    FROM walk w JOIN readings r ON r.partition = w.partition AND r.rn = w.rn + 1
)
SELECT r.partition, r."offset", r.line_index, make_timestamp(r.t * 1000) AS event_time, r.vault_id,
       w.v AS temperature, r.x IS NULL AS imputed
FROM readings r JOIN walk w USING (partition, rn)
