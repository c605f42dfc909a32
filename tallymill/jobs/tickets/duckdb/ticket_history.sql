WITH versions AS (
    SELECT id, modified_at AS valid_from,
           [translate(state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), coalesce(owner[20:-2], ''),
            coalesce(resolved_by[20:-2], ''), coalesce(event[39:-2], '')] AS version
    FROM tickets
    QUALIFY row_number() OVER (
        PARTITION BY id, modified_at
        ORDER BY state DESC, owner DESC NULLS LAST, resolved_by DESC NULLS LAST, event DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *, lag(version) OVER (PARTITION BY id ORDER BY valid_from) AS previous
    FROM versions
    QUALIFY version IS DISTINCT FROM previous
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, version[1] AS state,
       coalesce(previous[1] IN ('verify', 'closed') AND version[1] NOT IN ('verify', 'closed'), false) AS reopened,
       version[4] AS "Event", concat_ws(',', nullif(version[2], ''), nullif(version[3], '')) AS "Assignee"
FROM changes
