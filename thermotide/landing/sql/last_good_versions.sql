-- uses: landed_load_verdicts
SELECT file_id, dataset, object_key, record_count
FROM landed_files JOIN landed_load_verdicts USING (file_id, dataset)
WHERE verdict = 'accepted'
QUALIFY 1 = row_number() OVER (
    PARTITION BY dataset, object_key ORDER BY landed_at DESC, file_id DESC
)
