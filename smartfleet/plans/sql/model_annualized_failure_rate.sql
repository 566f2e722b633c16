-- Annualized failure rate per model from distinct disk-days and distinct failed disks.
WITH dd AS (SELECT model, count(*) AS drive_days FROM (SELECT DISTINCT model, serial_number, event_time FROM drive_days) GROUP BY ALL),
fd AS (SELECT model, count(DISTINCT serial_number) AS failed_disks FROM drive_days WHERE failure = 1 GROUP BY ALL)
SELECT dd.model, dd.drive_days, coalesce(fd.failed_disks, 0) AS failed_disks,
       coalesce(fd.failed_disks, 0) / dd.drive_days * 365 * 100 AS afr_percent
FROM dd LEFT JOIN fd ON dd.model IS NOT DISTINCT FROM fd.model
