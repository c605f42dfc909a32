WITH files AS (
    SELECT path,
           array_to_string([marker[3] FOR marker IN
               regexp_extract_all(text, '\| CREATE EXTERNAL TABLE|\| ROW FORMAT SERDE')], '') AS initials
    FROM script_files
)
SELECT path,
       len(regexp_extract_all(initials, 'C')) AS starts,
       len(regexp_extract_all(initials, 'R')) AS ends,
       len(regexp_extract_all(initials, 'CR')) AS blocks,
       regexp_full_match(initials, '(CR)+') AS balanced
FROM files
WHERE initials <> ''
