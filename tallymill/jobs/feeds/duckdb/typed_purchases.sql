WITH records AS (
    SELECT feed, path, line_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"|[^,]*)', 1)] AS f
    FROM csv_lines
    WHERE line_no > 1 AND line <> ''
),
judged AS (
    SELECT path, line_no, f,
           CASE WHEN len(f) <> 9 THEN 'field_count'
                WHEN (f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL)
                  OR (f[2] IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NULL)
                  OR (f[5] IS NOT NULL AND try_cast(f[5] AS INT) IS NULL)
                  OR NOT regexp_full_match(f[5], '[+-]?[0-9]+')
                  OR (f[6] IS NOT NULL AND try_cast(f[6] AS DECIMAL(12, 2)) IS NULL)
                  OR lower(f[7]) NOT IN ('true', 'false')
                  OR (f[8] IS NOT NULL AND try_cast(f[8] AS DATE) IS NULL) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM records
    WHERE feed = 'purchases'
)
SELECT path, line_no, status, v[1]::BIGINT AS purchase_id, v[2]::BIGINT AS member_id, v[5]::INT AS quantity,
       v[6]::DECIMAL(12, 2) AS amount, v[7]::BOOLEAN AS gift, v[8]::DATE AS purchased_on, v[9] AS memo
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)
