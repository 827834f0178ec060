-- Distinct clean genre terms of the raw genre list (DuckDB).
SELECT DISTINCT genre
FROM (
    SELECT regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS genre
    FROM (SELECT unnest(string_split(lower(replace(line, '-', ' ')), '/')) AS piece FROM genre_lines)
)
WHERE length(genre) > 0
