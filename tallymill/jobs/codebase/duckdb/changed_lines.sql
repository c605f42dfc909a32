WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS rule_no,
           split_part(line, '=', 1) AS before_text,
           arg_max(line[strpos(line, '=') + 1:], line_no) AS after_text,
           '(?i)\Q' || before_text || '\E' AS pattern
    FROM replace_rules
    WHERE strpos(line, '=') > 1
    GROUP BY before_text
),
files AS (
    SELECT path, regexp_split_to_array(text, '\r\n|\r|\n') AS lines
    FROM script_files
    WHERE path IN (SELECT path FROM file_manifest)
),
versions AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line, unnest(lines) AS new_line,
           0::BIGINT AS applied
    FROM files
    UNION ALL
    SELECT path, line_no, line, regexp_replace(new_line, pattern, replace(after_text, '\', '\\'), 'g'), rule_no
    FROM versions JOIN rules ON rule_no = applied + 1
)
SELECT path, line_no, line, new_line FROM versions WHERE applied = (SELECT count(*) FROM rules) AND new_line <> line
