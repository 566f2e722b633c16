-- Lines after each shard file's header, tagged with the shard, one trailing CR removed.
WITH lines AS (
    SELECT split_part(file_name, '/', 1) AS shard, file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM report_lines
    WHERE line_no > 1
)
SELECT shard, file_name, line_no, line FROM lines
