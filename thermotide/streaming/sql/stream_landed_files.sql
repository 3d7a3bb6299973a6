-- uses: last_good_versions
SELECT dataset, object_key,
    count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) FILTER (verdict <> 'accepted') AS rejected_count,
    max(good.file_id) AS current_file_id,
    coalesce(max(good.record_count), 0) AS staged_count
FROM landed_files
JOIN landed_load_verdicts USING (file_id, dataset)
LEFT JOIN last_good_versions good USING (dataset, object_key)
GROUP BY ALL
