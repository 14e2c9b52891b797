WITH found AS (
    SELECT DISTINCT subset AS scope, action[1] AS class_id
    FROM clip_index
    WHERE class_id IS NOT NULL AND subset IN ('train', 'val', 'test')
), scoped AS (
    SELECT * FROM found
    UNION ALL
    SELECT 'common', class_id FROM found GROUP BY class_id HAVING count(*) = 3
)
SELECT scope, count(class_id) AS n_classes,
       coalesce(list(class_id ORDER BY class_id) FILTER (class_id IS NOT NULL), []) AS classes
FROM (VALUES ('train'), ('val'), ('test'), ('common')) scopes(scope) LEFT JOIN scoped USING (scope)
GROUP BY scope
