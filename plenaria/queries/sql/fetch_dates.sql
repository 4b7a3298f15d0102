-- uses: fetches, month_names
-- The date in each fetch's title, and the format in which it is written.
WITH readings AS (
    SELECT
        *,
        regexp_extract(title, '(\d\d)[-/.](\d\d)[-/.](\d{4})', ['d', 'm', 'y']) AS long,
        regexp_extract(title, '(\d\d)[-/.](\d\d)[-/.](\d\d)(?:[^\pL\pN_]|$)', ['d', 'm', 'y'])
            AS short,
        regexp_extract(
            regexp_replace(lower(title), '[\t-\r\x85\pZ]+', ' ', 'g'),
            '(\d\d?) de (janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro'
                || '|novembro|dezembro) de (202[4-6])',
            ['d', 'm', 'y']
        ) AS spelled
    FROM fetches
)
SELECT
    page_id, video_id, fetched_at,
    CASE
        WHEN long.y IN ('2024', '2025', '2026') THEN 1
        WHEN short.y IN ('24', '25', '26') THEN 2
        WHEN spelled.y <> '' THEN 3
    END AS format_no,
    try_cast(
        CASE format_no
            WHEN 1 THEN concat_ws('-', long.y, long.m, long.d)
            WHEN 2 THEN concat_ws('-', '20' || short.y, short.m, short.d)
            WHEN 3 THEN concat_ws('-', spelled.y, month_no, spelled.d)
        END AS DATE
    ) AS title_date
FROM readings
LEFT JOIN month_names ON month_name = spelled.m
