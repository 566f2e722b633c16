-- Per model and raw counter: rows, filled, zeros, minimum and maximum (NaN as null).
    SELECT model, 'c05' AS counter, count(*) AS rows, count(CASE WHEN isnan(c05) THEN NULL ELSE c05 END) AS filled, count(*) FILTER (WHERE c05 = 0) AS zeros, min(CASE WHEN isnan(c05) THEN NULL ELSE c05 END) AS min_value, max(CASE WHEN isnan(c05) THEN NULL ELSE c05 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c06' AS counter, count(*) AS rows, count(CASE WHEN isnan(c06) THEN NULL ELSE c06 END) AS filled, count(*) FILTER (WHERE c06 = 0) AS zeros, min(CASE WHEN isnan(c06) THEN NULL ELSE c06 END) AS min_value, max(CASE WHEN isnan(c06) THEN NULL ELSE c06 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c07' AS counter, count(*) AS rows, count(CASE WHEN isnan(c07) THEN NULL ELSE c07 END) AS filled, count(*) FILTER (WHERE c07 = 0) AS zeros, min(CASE WHEN isnan(c07) THEN NULL ELSE c07 END) AS min_value, max(CASE WHEN isnan(c07) THEN NULL ELSE c07 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c08' AS counter, count(*) AS rows, count(CASE WHEN isnan(c08) THEN NULL ELSE c08 END) AS filled, count(*) FILTER (WHERE c08 = 0) AS zeros, min(CASE WHEN isnan(c08) THEN NULL ELSE c08 END) AS min_value, max(CASE WHEN isnan(c08) THEN NULL ELSE c08 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c09' AS counter, count(*) AS rows, count(CASE WHEN isnan(c09) THEN NULL ELSE c09 END) AS filled, count(*) FILTER (WHERE c09 = 0) AS zeros, min(CASE WHEN isnan(c09) THEN NULL ELSE c09 END) AS min_value, max(CASE WHEN isnan(c09) THEN NULL ELSE c09 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c10' AS counter, count(*) AS rows, count(CASE WHEN isnan(c10) THEN NULL ELSE c10 END) AS filled, count(*) FILTER (WHERE c10 = 0) AS zeros, min(CASE WHEN isnan(c10) THEN NULL ELSE c10 END) AS min_value, max(CASE WHEN isnan(c10) THEN NULL ELSE c10 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c11' AS counter, count(*) AS rows, count(CASE WHEN isnan(c11) THEN NULL ELSE c11 END) AS filled, count(*) FILTER (WHERE c11 = 0) AS zeros, min(CASE WHEN isnan(c11) THEN NULL ELSE c11 END) AS min_value, max(CASE WHEN isnan(c11) THEN NULL ELSE c11 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c12' AS counter, count(*) AS rows, count(CASE WHEN isnan(c12) THEN NULL ELSE c12 END) AS filled, count(*) FILTER (WHERE c12 = 0) AS zeros, min(CASE WHEN isnan(c12) THEN NULL ELSE c12 END) AS min_value, max(CASE WHEN isnan(c12) THEN NULL ELSE c12 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c13' AS counter, count(*) AS rows, count(CASE WHEN isnan(c13) THEN NULL ELSE c13 END) AS filled, count(*) FILTER (WHERE c13 = 0) AS zeros, min(CASE WHEN isnan(c13) THEN NULL ELSE c13 END) AS min_value, max(CASE WHEN isnan(c13) THEN NULL ELSE c13 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c14' AS counter, count(*) AS rows, count(CASE WHEN isnan(c14) THEN NULL ELSE c14 END) AS filled, count(*) FILTER (WHERE c14 = 0) AS zeros, min(CASE WHEN isnan(c14) THEN NULL ELSE c14 END) AS min_value, max(CASE WHEN isnan(c14) THEN NULL ELSE c14 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c15' AS counter, count(*) AS rows, count(CASE WHEN isnan(c15) THEN NULL ELSE c15 END) AS filled, count(*) FILTER (WHERE c15 = 0) AS zeros, min(CASE WHEN isnan(c15) THEN NULL ELSE c15 END) AS min_value, max(CASE WHEN isnan(c15) THEN NULL ELSE c15 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c16' AS counter, count(*) AS rows, count(CASE WHEN isnan(c16) THEN NULL ELSE c16 END) AS filled, count(*) FILTER (WHERE c16 = 0) AS zeros, min(CASE WHEN isnan(c16) THEN NULL ELSE c16 END) AS min_value, max(CASE WHEN isnan(c16) THEN NULL ELSE c16 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c17' AS counter, count(*) AS rows, count(CASE WHEN isnan(c17) THEN NULL ELSE c17 END) AS filled, count(*) FILTER (WHERE c17 = 0) AS zeros, min(CASE WHEN isnan(c17) THEN NULL ELSE c17 END) AS min_value, max(CASE WHEN isnan(c17) THEN NULL ELSE c17 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c18' AS counter, count(*) AS rows, count(CASE WHEN isnan(c18) THEN NULL ELSE c18 END) AS filled, count(*) FILTER (WHERE c18 = 0) AS zeros, min(CASE WHEN isnan(c18) THEN NULL ELSE c18 END) AS min_value, max(CASE WHEN isnan(c18) THEN NULL ELSE c18 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c19' AS counter, count(*) AS rows, count(CASE WHEN isnan(c19) THEN NULL ELSE c19 END) AS filled, count(*) FILTER (WHERE c19 = 0) AS zeros, min(CASE WHEN isnan(c19) THEN NULL ELSE c19 END) AS min_value, max(CASE WHEN isnan(c19) THEN NULL ELSE c19 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c20' AS counter, count(*) AS rows, count(CASE WHEN isnan(c20) THEN NULL ELSE c20 END) AS filled, count(*) FILTER (WHERE c20 = 0) AS zeros, min(CASE WHEN isnan(c20) THEN NULL ELSE c20 END) AS min_value, max(CASE WHEN isnan(c20) THEN NULL ELSE c20 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c21' AS counter, count(*) AS rows, count(CASE WHEN isnan(c21) THEN NULL ELSE c21 END) AS filled, count(*) FILTER (WHERE c21 = 0) AS zeros, min(CASE WHEN isnan(c21) THEN NULL ELSE c21 END) AS min_value, max(CASE WHEN isnan(c21) THEN NULL ELSE c21 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c22' AS counter, count(*) AS rows, count(CASE WHEN isnan(c22) THEN NULL ELSE c22 END) AS filled, count(*) FILTER (WHERE c22 = 0) AS zeros, min(CASE WHEN isnan(c22) THEN NULL ELSE c22 END) AS min_value, max(CASE WHEN isnan(c22) THEN NULL ELSE c22 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c23' AS counter, count(*) AS rows, count(CASE WHEN isnan(c23) THEN NULL ELSE c23 END) AS filled, count(*) FILTER (WHERE c23 = 0) AS zeros, min(CASE WHEN isnan(c23) THEN NULL ELSE c23 END) AS min_value, max(CASE WHEN isnan(c23) THEN NULL ELSE c23 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c24' AS counter, count(*) AS rows, count(CASE WHEN isnan(c24) THEN NULL ELSE c24 END) AS filled, count(*) FILTER (WHERE c24 = 0) AS zeros, min(CASE WHEN isnan(c24) THEN NULL ELSE c24 END) AS min_value, max(CASE WHEN isnan(c24) THEN NULL ELSE c24 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'temperature' AS counter, count(*) AS rows, count(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS filled, count(*) FILTER (WHERE temperature = 0) AS zeros, min(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS min_value, max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c26' AS counter, count(*) AS rows, count(CASE WHEN isnan(c26) THEN NULL ELSE c26 END) AS filled, count(*) FILTER (WHERE c26 = 0) AS zeros, min(CASE WHEN isnan(c26) THEN NULL ELSE c26 END) AS min_value, max(CASE WHEN isnan(c26) THEN NULL ELSE c26 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c27' AS counter, count(*) AS rows, count(CASE WHEN isnan(c27) THEN NULL ELSE c27 END) AS filled, count(*) FILTER (WHERE c27 = 0) AS zeros, min(CASE WHEN isnan(c27) THEN NULL ELSE c27 END) AS min_value, max(CASE WHEN isnan(c27) THEN NULL ELSE c27 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c28' AS counter, count(*) AS rows, count(CASE WHEN isnan(c28) THEN NULL ELSE c28 END) AS filled, count(*) FILTER (WHERE c28 = 0) AS zeros, min(CASE WHEN isnan(c28) THEN NULL ELSE c28 END) AS min_value, max(CASE WHEN isnan(c28) THEN NULL ELSE c28 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c29' AS counter, count(*) AS rows, count(CASE WHEN isnan(c29) THEN NULL ELSE c29 END) AS filled, count(*) FILTER (WHERE c29 = 0) AS zeros, min(CASE WHEN isnan(c29) THEN NULL ELSE c29 END) AS min_value, max(CASE WHEN isnan(c29) THEN NULL ELSE c29 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c30' AS counter, count(*) AS rows, count(CASE WHEN isnan(c30) THEN NULL ELSE c30 END) AS filled, count(*) FILTER (WHERE c30 = 0) AS zeros, min(CASE WHEN isnan(c30) THEN NULL ELSE c30 END) AS min_value, max(CASE WHEN isnan(c30) THEN NULL ELSE c30 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c31' AS counter, count(*) AS rows, count(CASE WHEN isnan(c31) THEN NULL ELSE c31 END) AS filled, count(*) FILTER (WHERE c31 = 0) AS zeros, min(CASE WHEN isnan(c31) THEN NULL ELSE c31 END) AS min_value, max(CASE WHEN isnan(c31) THEN NULL ELSE c31 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c32' AS counter, count(*) AS rows, count(CASE WHEN isnan(c32) THEN NULL ELSE c32 END) AS filled, count(*) FILTER (WHERE c32 = 0) AS zeros, min(CASE WHEN isnan(c32) THEN NULL ELSE c32 END) AS min_value, max(CASE WHEN isnan(c32) THEN NULL ELSE c32 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c33' AS counter, count(*) AS rows, count(CASE WHEN isnan(c33) THEN NULL ELSE c33 END) AS filled, count(*) FILTER (WHERE c33 = 0) AS zeros, min(CASE WHEN isnan(c33) THEN NULL ELSE c33 END) AS min_value, max(CASE WHEN isnan(c33) THEN NULL ELSE c33 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c34' AS counter, count(*) AS rows, count(CASE WHEN isnan(c34) THEN NULL ELSE c34 END) AS filled, count(*) FILTER (WHERE c34 = 0) AS zeros, min(CASE WHEN isnan(c34) THEN NULL ELSE c34 END) AS min_value, max(CASE WHEN isnan(c34) THEN NULL ELSE c34 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c35' AS counter, count(*) AS rows, count(CASE WHEN isnan(c35) THEN NULL ELSE c35 END) AS filled, count(*) FILTER (WHERE c35 = 0) AS zeros, min(CASE WHEN isnan(c35) THEN NULL ELSE c35 END) AS min_value, max(CASE WHEN isnan(c35) THEN NULL ELSE c35 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c36' AS counter, count(*) AS rows, count(CASE WHEN isnan(c36) THEN NULL ELSE c36 END) AS filled, count(*) FILTER (WHERE c36 = 0) AS zeros, min(CASE WHEN isnan(c36) THEN NULL ELSE c36 END) AS min_value, max(CASE WHEN isnan(c36) THEN NULL ELSE c36 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c37' AS counter, count(*) AS rows, count(CASE WHEN isnan(c37) THEN NULL ELSE c37 END) AS filled, count(*) FILTER (WHERE c37 = 0) AS zeros, min(CASE WHEN isnan(c37) THEN NULL ELSE c37 END) AS min_value, max(CASE WHEN isnan(c37) THEN NULL ELSE c37 END) AS max_value FROM drive_days GROUP BY model
UNION ALL
    SELECT model, 'c38' AS counter, count(*) AS rows, count(CASE WHEN isnan(c38) THEN NULL ELSE c38 END) AS filled, count(*) FILTER (WHERE c38 = 0) AS zeros, min(CASE WHEN isnan(c38) THEN NULL ELSE c38 END) AS min_value, max(CASE WHEN isnan(c38) THEN NULL ELSE c38 END) AS max_value FROM drive_days GROUP BY model
