-- One run over each layer: its checks, two volume checks per dataset, and its gate.
WITH checked AS (
    SELECT 'raw' AS layer, * FROM raw_checks
    UNION ALL SELECT 'clean', * FROM clean_checks
    UNION ALL SELECT 'clean', * FROM dq_clean_reconciliation
    UNION ALL SELECT 'mart', * FROM mart_checks
), sizes AS (
    SELECT layer, dataset, max(total_count) AS n FROM checked WHERE NOT check_name ^@ 'reconcil' GROUP BY ALL
), results AS (
    FROM checked
    UNION ALL
    SELECT layer, dataset, 'row_count_not_empty', if(n = 0, 'FAIL', 'PASS'), if(n = 0, 1, 0), n, NULL FROM sizes
    UNION ALL
    SELECT layer, dataset, 'volume_stable_vs_previous_run',
        CASE WHEN baseline IS NULL THEN 'INFO' WHEN abs(n - baseline) <= baseline / 10 THEN 'PASS' ELSE 'WARN' END
            AS verdict,
        if(verdict = 'WARN', abs(n - baseline), 0), n, baseline
    FROM sizes LEFT JOIN last_volumes USING (layer, dataset)
)
SELECT *, bool_and(status <> 'FAIL') OVER (PARTITION BY layer) AS gate_open FROM results
