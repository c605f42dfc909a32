WITH files AS (SELECT path, string_split(text, '| CREATE EXTERNAL TABLE')[2:] AS pieces FROM script_files),
blocks AS (
    SELECT path, block_no, split_part(piece, '| ROW FORMAT SERDE', 1) AS block, split_part(block, '`', 2) AS table_name
    FROM (SELECT path, generate_subscripts(pieces, 1) AS block_no, unnest(pieces) AS piece FROM files)
    WHERE contains(piece, '| ROW FORMAT SERDE') AND block LIKE '%`%`%'
),
lines AS (
    SELECT path, block_no, table_name, count(*) OVER (PARTITION BY table_name) AS definitions,
           unnest(regexp_split_to_array(block, '\r\n|\r|\n')[2:]) AS line
    FROM blocks
)
SELECT table_name, split_part(line, '`', 2) AS column_name,
       count(DISTINCT lower(regexp_replace(split_part(line, '`', 3), ' COMMENT .*|[,)]? *\|? *$| ', '', 'g'))) AS types,
       count(DISTINCT (path, block_no)) AS defined_in, definitions
FROM lines
WHERE regexp_matches(line, '^\| +`[^`]+` [A-Za-z]')
GROUP BY table_name, column_name, definitions
HAVING types > 1 OR defined_in < definitions
