-- Distinct result paths: one result per inventory notebook.
WITH notebook_listing AS (
    SELECT scan_root_id, path,
           min(coalesce(lower(nullif(language, '')), 'python')) AS language
    FROM workspace_objects
    WHERE object_type = 'NOTEBOOK'
    GROUP BY scan_root_id, path
),
discovery AS (
    SELECT r.root_id, r.root_path, l.path AS notebook_path,
           string_split(l.path, '/')[-1] AS notebook_name, l.language
    FROM notebook_listing l JOIN scan_roots r ON l.scan_root_id = r.root_id
    WHERE r.enabled
),
candidates AS (
    SELECT notebook_path, min(notebook_name) AS notebook_name, min(language) AS language
    FROM discovery GROUP BY notebook_path
),
classified AS (
    SELECT e.*,
           CASE WHEN payload IS NULL THEN 'export_failed'
                WHEN payload = '' THEN 'empty'
                WHEN NOT (regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0)
                     THEN 'bad_base64'
                WHEN try(decode(from_base64(payload))) IS NULL THEN 'bad_utf8'
                WHEN length(decode(from_base64(payload))) = 0 THEN 'empty'
                ELSE 'ok' END AS status
    FROM notebook_exports e
),
latest AS (
    SELECT * FROM classified
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY exported_at DESC, export_id DESC) = 1
),
judged AS (
    SELECT c.notebook_path, c.notebook_name, c.language,
           CASE WHEN l.export_id IS NULL THEN 'no_export' ELSE l.status END AS outcome,
           CASE WHEN l.status = 'ok' THEN decode(from_base64(l.payload)) END AS code_content,
           l.error
    FROM candidates c LEFT JOIN latest l ON c.notebook_path = l.path
),
inventory AS (
    SELECT sha256(notebook_path) AS notebook_id, notebook_path, notebook_name, language,
           code_content, CAST(length(code_content) AS BIGINT) AS size_bytes,
           TIMESTAMPTZ '2026-07-01 00:00:00+00' AS extracted_at
    FROM judged WHERE outcome = 'ok'
),
errors AS (
    SELECT notebook_path AS path, outcome AS reason,
           CASE WHEN outcome = 'export_failed' THEN error END AS error
    FROM judged WHERE outcome NOT IN ('ok', 'empty')
)
SELECT notebook_path FROM inventory
