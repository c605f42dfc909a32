WITH elements AS (SELECT event_id, unnest(impressions) AS element FROM store_events),
objects AS (SELECT event_id, CASE WHEN json_valid(element) THEN element END AS j FROM elements)
SELECT event_id,
       j ->> '$.item' AS item,
       j ->> '$.franchise' AS franchise,
       (j ->> '$.price')::DOUBLE AS price,
       (j ->> '$.pos')::BIGINT AS pos,
       j ->> '$.badge' AS badge,
       j ->> '$.shelf.name' AS shelf_name,
       (j ->> '$.shelf.row')::BIGINT AS shelf_row,
       j ->> '$.ad.campaign.code' AS campaign_code,
       CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN json_array_length(j, '$.tags')::INT END AS tag_count
FROM objects
