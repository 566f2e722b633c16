-- Per feed partition: records, empty and re-sent records, lines, readings and time ranges.
WITH feed_pieces AS (
    SELECT partition, "offset", string_split(decode(value), chr(10)) AS pieces FROM feed_messages
),
lines AS (
    SELECT partition, "offset", (i - 1)::INTEGER AS line_index, pieces[i] AS line
    FROM feed_pieces, LATERAL (SELECT unnest(generate_series(1, len(pieces))) AS i)
    WHERE pieces[i] <> ''
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
rec AS (
    SELECT partition, count(*) AS records, count(*) FILTER (WHERE octet_length(value) = 0) AS empty_records,
           min(timestamp) AS first_sent, max(timestamp) AS last_sent
    FROM feed_messages GROUP BY ALL
),
resent AS (
    SELECT partition, count(*) AS resent_records FROM (
        SELECT partition, "offset", min("offset") OVER (PARTITION BY partition, key, value) AS first_offset FROM feed_messages
    ) WHERE "offset" > first_offset GROUP BY ALL
),
ln AS (SELECT partition, count(*) AS lines FROM lines GROUP BY ALL),
rd AS (
    SELECT partition, count(*) AS readings,
           min(make_timestamp(CAST(fs[1] AS BIGINT) * 1000)) AS first_event,
           max(make_timestamp(CAST(fs[1] AS BIGINT) * 1000)) AS last_event
    FROM f WHERE len(fs) >= 38 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL) GROUP BY ALL
)
SELECT rec.partition, records, empty_records, coalesce(resent_records, 0) AS resent_records,
       coalesce(lines, 0) AS lines, coalesce(readings, 0) AS readings, first_event, last_event, first_sent, last_sent
FROM rec LEFT JOIN resent USING (partition) LEFT JOIN ln USING (partition) LEFT JOIN rd USING (partition)
