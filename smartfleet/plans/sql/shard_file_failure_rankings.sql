-- Top-ten failure rankings for 1-, 3- and 23-day windows from shard files.
WITH lines AS (
    SELECT split_part(file_name, '/', 1) AS shard, file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM report_lines
    WHERE line_no > 1
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
windows(w, o) AS (VALUES (1, 0), (3, 0), (23, 13)),
ev AS (
    SELECT w, ((CAST(fs[1] AS BIGINT) // 86400000 - o) // w * w + o + w) * 86400000 AS ts,
           CAST(fs[5] AS INTEGER) AS vault_id, fs[3] AS model, fs[2] AS serial_number, file_name, line_no
    FROM f, windows
    WHERE len(fs) = 39 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL) AND CAST(fs[4] AS INTEGER) = 1
),
per_model AS (
    SELECT w, ts, vault_id, model, count(*) AS n, list(serial_number ORDER BY file_name, line_no) AS serials FROM ev GROUP BY ALL
),
per_vault AS (
    SELECT w, ts, vault_id, sum(n)::BIGINT AS failures,
           list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w, ts ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT w AS window_days, ts, rank::INTEGER AS rank, vault_id, failures, disks FROM ranked WHERE rank <= 10
