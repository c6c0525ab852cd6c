-- Each lake object with the date of the folder that directly holds it.
SELECT
    * EXCLUDE (folder),
    CASE WHEN regexp_full_match(folder, '\d{4}-\d\d-\d\d') AND folder >= '0001' THEN try_cast(folder AS DATE) END
        AS path_date
FROM (SELECT *, string_split(object_path, '/')[-2] AS folder FROM lake_files)
