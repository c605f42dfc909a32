WITH files AS (SELECT path, string_split(text, '| CREATE EXTERNAL TABLE')[2:] AS pieces FROM script_files),
blocks AS (
    SELECT path, block_no, '| CREATE EXTERNAL TABLE' || split_part(piece, '| ROW FORMAT SERDE', 1) AS block
    FROM (SELECT path, generate_subscripts(pieces, 1)::INT AS block_no, unnest(pieces) AS piece FROM files)
    WHERE contains(piece, '| ROW FORMAT SERDE')
)
FROM blocks WHERE contains(block, '`segment_key')
