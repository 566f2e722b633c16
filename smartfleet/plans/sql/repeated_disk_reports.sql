-- Disk and report-time groups with more than one row, and whether all rows are equal.
SELECT serial_number, event_time,
       count(*) AS rows,
       count(DISTINCT seq) AS distinct_seq,
       count(DISTINCT d) = 1 AS identical
FROM drive_days d
GROUP BY serial_number, event_time
HAVING count(*) > 1
