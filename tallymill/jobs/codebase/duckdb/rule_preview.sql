WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY min(line_no)) AS rule_no,
           split_part(line, '=', 1) AS before_text,
           arg_max(line[strpos(line, '=') + 1:], line_no) AS after_text,
           '(?i)\Q' || before_text || '\E' AS pattern
    FROM replace_rules
    WHERE strpos(line, '=') > 1
    GROUP BY before_text
),
versions AS (
    SELECT path, 0::BIGINT AS applied, text AS new_text FROM script_files
    UNION ALL
    SELECT path, rule_no, regexp_replace(new_text, pattern, replace(after_text, '\', '\\'), 'g')
    FROM versions JOIN rules ON rule_no = applied + 1
),
listed AS (FROM versions WHERE path IN (SELECT path FROM file_manifest))
SELECT rule_no::INT AS rule_no, before_text AS old_text, after_text AS new_text,
       coalesce(sum(len(regexp_extract_all(listed.new_text, pattern))), 0)::BIGINT AS replacements,
       count(*) FILTER (regexp_matches(listed.new_text, pattern)) AS files
FROM rules LEFT JOIN listed ON applied = rule_no - 1
GROUP BY rule_no, before_text, after_text
