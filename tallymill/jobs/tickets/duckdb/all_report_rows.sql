SELECT '<ticket://problem/' || id || '> ' || title AS "ID", 'MR' AS "TicketType", title AS "Title",
       created_at::DATE AS "Createdate",
       CASE WHEN lower(state) <> 'analyze' THEN modified_at::DATE END AS "Enddate",
       priority AS "Priority",
       concat_ws(',', nullif(owner[20:-2], ''), nullif(resolved_by[20:-2], '')) AS "Assignee",
       coalesce(event[39:-2], '') AS "Event",
       'TD' AS "Platform", 'Ad-hoc' AS "TypeOfRequest", 'Medium' AS "Complexity", '' AS "Remarks"
FROM tickets
