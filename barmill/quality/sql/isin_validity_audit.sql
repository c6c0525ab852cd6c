WITH spellings AS (
    SELECT
        isin,
        nullif(translate(trim(isin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            AS normal_isin,
        count(*) AS row_count
    FROM lake_bars
    GROUP BY isin
),
expanded AS (
    SELECT
        *,
        reverse(array_to_string(
            [CASE WHEN c >= 'A' THEN (ascii(c) - 55)::VARCHAR ELSE c END FOR c IN string_split(normal_isin, '')], ''
        )) AS digits
    FROM spellings
)
SELECT
    isin, normal_isin,
    CASE
        WHEN normal_isin IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(normal_isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]') THEN 'malformed'
        WHEN list_sum([
            if(i % 2 = 1, ascii(digits[i]) - 48, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(digits[i]) - 47])
            FOR i IN range(1, length(digits) + 1)
        ]) % 10 <> 0 THEN 'bad_check_digit'
        WHEN isin <> normal_isin THEN 'variant'
        ELSE 'valid'
    END AS status,
    row_count
FROM expanded
