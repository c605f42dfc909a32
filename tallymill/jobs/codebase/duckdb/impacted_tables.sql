WITH RECURSIVE pieces AS (
    SELECT [lower(word) FOR word IN regexp_extract_all(piece, '[A-Za-z0-9_.]+')] AS words
    FROM (SELECT unnest(string_split(text, ';')) AS piece FROM script_files WHERE path LIKE '%.sql')
),
statements AS (
    SELECT [words[i + 2] FOR i IN range(1, len(words)) IF words[i] = 'insert' AND words[i + 1] = 'into'][1] AS target,
           [words[i + 1] FOR i IN range(1, len(words)) IF words[i] IN ('from', 'join')] AS sources
    FROM pieces
),
feeds AS (SELECT DISTINCT unnest(sources) AS source, target FROM statements WHERE target IS NOT NULL),
reached (table_name, hops, via) USING KEY (table_name) AS (
    SELECT 'core.segment_dim', 0, NULL::VARCHAR
    UNION ALL
    SELECT target, min(hops) + 1, min(source)
    FROM reached JOIN feeds ON source = table_name
    WHERE target NOT IN (SELECT table_name FROM recurring.reached)
    GROUP BY target
)
FROM reached WHERE hops > 0
