-- Shard file lines failing the 39-field layout, with the first failed check.
WITH lines AS (
    SELECT split_part(file_name, '/', 1) AS shard, file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM report_lines
    WHERE line_no > 1
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
checked AS (
    SELECT file_name, line_no, line,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(fs) <> 39 THEN 'field_count'
                WHEN NOT (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) THEN 'time'
                WHEN NOT (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL) THEN 'flag'
                WHEN NOT (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL) THEN 'vault'
           END AS reason
    FROM f
)
SELECT * FROM checked WHERE reason IS NOT NULL
