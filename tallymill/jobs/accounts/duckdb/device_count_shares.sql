WITH figures AS (
    SELECT CASE WHEN device_count BETWEEN 1 AND 10 THEN device_count::VARCHAR ELSE '11+' END AS histogram,
           [sum(device_count), sum(device_count) / count(device_count), max(device_count)] AS own,
           (SELECT [sum(device_count), sum(device_count) / count(device_count), max(device_count)]
            FROM accounts) AS whole
    FROM accounts
    GROUP BY histogram
)
SELECT aggregation, histogram, bucket_value, format('{:,.3f}', bucket_value / nullif(total, 0)) AS share
FROM (
    SELECT unnest(['sum', 'avg', 'max']) AS aggregation, histogram, unnest(own) AS bucket_value, unnest(whole) AS total
    FROM figures
)
