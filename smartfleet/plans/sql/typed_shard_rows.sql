-- Typed rows of the fixed 39-column layout from shard file lines.
WITH lines AS (
    SELECT split_part(file_name, '/', 1) AS shard, file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM report_lines
    WHERE line_no > 1
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines)
SELECT file_name, line_no,
       make_timestamp(CAST(fs[1] AS BIGINT) * 1000) AS event_time,
       fs[2] AS serial_number, fs[3] AS model,
       CASE WHEN (regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS INTEGER) IS NOT NULL) THEN CAST(fs[4] AS INTEGER) END AS failure,
       CAST(fs[5] AS INTEGER) AS vault_id,
       CASE WHEN regexp_full_match(fs[6], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[6]) AS DOUBLE)) THEN TRY_CAST(trim(fs[6]) AS DOUBLE) END AS c05,
       CASE WHEN regexp_full_match(fs[7], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[7]) AS DOUBLE)) THEN TRY_CAST(trim(fs[7]) AS DOUBLE) END AS c06,
       CASE WHEN regexp_full_match(fs[8], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[8]) AS DOUBLE)) THEN TRY_CAST(trim(fs[8]) AS DOUBLE) END AS c07,
       CASE WHEN regexp_full_match(fs[9], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[9]) AS DOUBLE)) THEN TRY_CAST(trim(fs[9]) AS DOUBLE) END AS c08,
       CASE WHEN regexp_full_match(fs[10], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[10]) AS DOUBLE)) THEN TRY_CAST(trim(fs[10]) AS DOUBLE) END AS c09,
       CASE WHEN regexp_full_match(fs[11], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[11]) AS DOUBLE)) THEN TRY_CAST(trim(fs[11]) AS DOUBLE) END AS c10,
       CASE WHEN regexp_full_match(fs[12], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[12]) AS DOUBLE)) THEN TRY_CAST(trim(fs[12]) AS DOUBLE) END AS c11,
       CASE WHEN regexp_full_match(fs[13], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[13]) AS DOUBLE)) THEN TRY_CAST(trim(fs[13]) AS DOUBLE) END AS c12,
       CASE WHEN regexp_full_match(fs[14], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[14]) AS DOUBLE)) THEN TRY_CAST(trim(fs[14]) AS DOUBLE) END AS c13,
       CASE WHEN regexp_full_match(fs[15], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[15]) AS DOUBLE)) THEN TRY_CAST(trim(fs[15]) AS DOUBLE) END AS c14,
       CASE WHEN regexp_full_match(fs[16], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[16]) AS DOUBLE)) THEN TRY_CAST(trim(fs[16]) AS DOUBLE) END AS c15,
       CASE WHEN regexp_full_match(fs[17], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[17]) AS DOUBLE)) THEN TRY_CAST(trim(fs[17]) AS DOUBLE) END AS c16,
       CASE WHEN regexp_full_match(fs[18], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[18]) AS DOUBLE)) THEN TRY_CAST(trim(fs[18]) AS DOUBLE) END AS c17,
       CASE WHEN regexp_full_match(fs[19], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[19]) AS DOUBLE)) THEN TRY_CAST(trim(fs[19]) AS DOUBLE) END AS c18,
       CASE WHEN regexp_full_match(fs[20], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[20]) AS DOUBLE)) THEN TRY_CAST(trim(fs[20]) AS DOUBLE) END AS c19,
       CASE WHEN regexp_full_match(fs[21], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[21]) AS DOUBLE)) THEN TRY_CAST(trim(fs[21]) AS DOUBLE) END AS c20,
       CASE WHEN regexp_full_match(fs[22], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[22]) AS DOUBLE)) THEN TRY_CAST(trim(fs[22]) AS DOUBLE) END AS c21,
       CASE WHEN regexp_full_match(fs[23], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[23]) AS DOUBLE)) THEN TRY_CAST(trim(fs[23]) AS DOUBLE) END AS c22,
       CASE WHEN regexp_full_match(fs[24], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[24]) AS DOUBLE)) THEN TRY_CAST(trim(fs[24]) AS DOUBLE) END AS c23,
       CASE WHEN regexp_full_match(fs[25], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[25]) AS DOUBLE)) THEN TRY_CAST(trim(fs[25]) AS DOUBLE) END AS c24,
       CASE WHEN regexp_full_match(fs[26], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[26]) AS DOUBLE)) THEN TRY_CAST(trim(fs[26]) AS DOUBLE) END AS temperature,
       CASE WHEN regexp_full_match(fs[27], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[27]) AS DOUBLE)) THEN TRY_CAST(trim(fs[27]) AS DOUBLE) END AS c26,
       CASE WHEN regexp_full_match(fs[28], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[28]) AS DOUBLE)) THEN TRY_CAST(trim(fs[28]) AS DOUBLE) END AS c27,
       CASE WHEN regexp_full_match(fs[29], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[29]) AS DOUBLE)) THEN TRY_CAST(trim(fs[29]) AS DOUBLE) END AS c28,
       CASE WHEN regexp_full_match(fs[30], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[30]) AS DOUBLE)) THEN TRY_CAST(trim(fs[30]) AS DOUBLE) END AS c29,
       CASE WHEN regexp_full_match(fs[31], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[31]) AS DOUBLE)) THEN TRY_CAST(trim(fs[31]) AS DOUBLE) END AS c30,
       CASE WHEN regexp_full_match(fs[32], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[32]) AS DOUBLE)) THEN TRY_CAST(trim(fs[32]) AS DOUBLE) END AS c31,
       CASE WHEN regexp_full_match(fs[33], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[33]) AS DOUBLE)) THEN TRY_CAST(trim(fs[33]) AS DOUBLE) END AS c32,
       CASE WHEN regexp_full_match(fs[34], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[34]) AS DOUBLE)) THEN TRY_CAST(trim(fs[34]) AS DOUBLE) END AS c33,
       CASE WHEN regexp_full_match(fs[35], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[35]) AS DOUBLE)) THEN TRY_CAST(trim(fs[35]) AS DOUBLE) END AS c34,
       CASE WHEN regexp_full_match(fs[36], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[36]) AS DOUBLE)) THEN TRY_CAST(trim(fs[36]) AS DOUBLE) END AS c35,
       CASE WHEN regexp_full_match(fs[37], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[37]) AS DOUBLE)) THEN TRY_CAST(trim(fs[37]) AS DOUBLE) END AS c36,
       CASE WHEN regexp_full_match(fs[38], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[38]) AS DOUBLE)) THEN TRY_CAST(trim(fs[38]) AS DOUBLE) END AS c37,
       CASE WHEN regexp_full_match(fs[39], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[39]) AS DOUBLE)) THEN TRY_CAST(trim(fs[39]) AS DOUBLE) END AS c38
FROM f
WHERE len(fs) = 39 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL)
