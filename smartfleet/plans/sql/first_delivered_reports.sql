-- One report per disk and report time: the row with the smallest seq.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, event_time ORDER BY seq) AS rn FROM drive_days
) WHERE rn = 1
