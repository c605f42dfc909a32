WITH elements AS (SELECT unnest(impressions) AS element FROM store_events),
codes AS (SELECT (CASE WHEN json_valid(element) THEN element END) ->> '$.franchise' AS franchise FROM elements)
SELECT franchise,
       coalesce(array_to_string(
               regexp_extract_all(regexp_replace(franchise, '\n$', ''), '[A-Z]+[a-z]+|[A-Z]+$'), ' '
           ), '') AS franchise_name,
       count(*) AS impressions
FROM codes
WHERE franchise IS NOT NULL
GROUP BY franchise
