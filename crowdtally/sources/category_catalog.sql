-- The category catalog from the clip listing: one row per top-level
-- directory, its direct entries minus one, and its match priority.
WITH dirs AS (
    SELECT regexp_extract(path, '^([^/]+)/$', 1) AS category
    FROM clip_files
    WHERE regexp_matches(path, '^[^/]+/$')
),
entries AS (
    SELECT regexp_extract(path, '^([^/]+)/[^/]+/?$', 1) AS category, count(*) AS n
    FROM clip_files
    WHERE regexp_matches(path, '^[^/]+/[^/]+/?$')
    GROUP BY 1
)
SELECT d.category,
       CAST(coalesce(e.n, 0) - 1 AS INTEGER) AS n_clips,
       o.priority
FROM dirs d
LEFT JOIN entries e USING (category)
LEFT JOIN category_order o USING (category)
