SELECT CASE WHEN minutes BETWEEN 0 AND 5 THEN minutes::VARCHAR ELSE '6+' END AS histogram,
       CASE WHEN minutes BETWEEN 0 AND 5 THEN minutes ELSE 7 END AS histogram_sort,
       count(minutes) AS bucket_count
FROM (SELECT floor(play_ms / 60000)::INT AS minutes FROM music_plays)
GROUP BY ALL
ORDER BY histogram_sort
