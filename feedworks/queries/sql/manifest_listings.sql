-- The files that each validly named manifest lists.
-- uses: valid_manifests
SELECT DISTINCT manifest_name, folder[2:] || '/' || name AS file_path
FROM (
    SELECT manifest_name, json_extract_string(body, '$.path') AS folder,
           unnest(json_extract_string(body, '$.files[*].name')) AS name
    FROM (SELECT manifest_name, CASE WHEN json_valid(content) THEN content END AS body FROM valid_manifests)
)
WHERE folder IS NOT NULL AND name IS NOT NULL
