SELECT id, coalesce(event[39:-2], '') AS business_group, coalesce(owner[20:-2], '') AS owner_name,
       coalesce(resolved_by[20:-2], '') AS resolver_name
FROM tickets
