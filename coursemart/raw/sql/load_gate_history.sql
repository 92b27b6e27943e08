SELECT ingest_batch_id, max(audited_at) AS audited_at, count(*) AS audit_rows, count(DISTINCT dataset) AS datasets,
    count(*) FILTER (status = 'FAIL') AS failed, count(*) FILTER (status = 'WARN') AS warnings,
    count(*) FILTER (row_delta = source_data_lines AND row_delta > 0) AS doubled_loads,
    coalesce(sum(rows_rescued), 0)::BIGINT AS rows_rescued, audit_rows = 7 AND datasets = 7 AND failed = 0 AS gate_open
FROM ingest_audit
GROUP BY ingest_batch_id
