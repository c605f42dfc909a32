WITH files AS (SELECT path, string_split(text, '| CREATE EXTERNAL TABLE')[2:] AS pieces FROM script_files),
blocks AS (
    SELECT path, block_no, '| CREATE EXTERNAL TABLE' || split_part(piece, '| ROW FORMAT SERDE', 1) AS block
    FROM (SELECT path, generate_subscripts(pieces, 1)::INT AS block_no, unnest(pieces) AS piece FROM files)
    WHERE contains(piece, '| ROW FORMAT SERDE')
),
lines AS (
    SELECT split_part(block, '`', 2) AS table_name, unnest(regexp_split_to_array(block, '\r\n|\r|\n')[2:]) AS line
    FROM blocks
)
SELECT table_name, split_part(line, '`', 2) AS column_name,
       regexp_extract(split_part(line, '`', 3), '[A-Za-z]+') AS column_type, count(*) AS definitions
FROM lines
WHERE regexp_matches(line, '^\| +`[^`]+` [A-Za-z]')
GROUP BY ALL
