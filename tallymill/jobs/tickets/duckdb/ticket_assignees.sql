SELECT id, concat_ws(',', nullif(owner[20:-2], ''), nullif(resolved_by[20:-2], '')) AS assignees FROM tickets
