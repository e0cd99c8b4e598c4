WITH spellings AS (
    SELECT table_name, column_name, value AS spelling, count(*) AS row_count
    FROM raw_cells
    WHERE regexp_matches(column_name, '^(customer|seller)_(city|state)$') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (
    -- Up to its first 01 byte, a Unicode sort key stands for the base letters.
    PARTITION BY table_name, column_name,
                 regexp_extract(icu_sort_key(trim(spelling), 'en'), '^((?:..)*?)01', 1)
    ORDER BY row_count DESC, spelling)
QUALIFY spelling != usual_spelling
