WITH words AS (
    SELECT lower(unnest(regexp_split_to_array(search_term, '[ \t\r\n]'))) AS word FROM store_events
)
SELECT word,
       count(*) AS occurrences,
       regexp_full_match(word, '[a-z]+') AS is_alpha,
       CASE WHEN is_alpha THEN list_sort(string_split(word, '')) = string_split(word, '') END AS is_ordered
FROM words
WHERE word <> ''
GROUP BY word
