-- Each manifest with its entries, and whether it is valid.
SELECT
    file_name,
    entries,
    ifnull(
        json_type(document) = 'OBJECT'
        AND json_type(document, '$.load_date') = 'ARRAY'
        AND len([e FOR e IN entries IF regexp_full_match(e, '\d{4}-(0?[1-9]|1[0-2])') AND e >= '0001']) = len(entries),
        false
    ) AS is_valid
FROM (
    SELECT
        file_name,
        try_cast(json_text AS JSON) AS document,
        json_extract_string(document, '$.load_date[*]') AS entries
    FROM backfill_manifests
)
