WITH judged AS (
    SELECT *, if(total_count > 0, fail_count / total_count, NULL) AS share,
        if(severity = 'INFO', 'INFO', if(fail_count = 0, 'PASS', NULL)) AS settled
    FROM dq_check_results
    WHERE check_type <> 'VOLUME'
)
SELECT layer, status AS logged_status,
    coalesce(settled, if(share <= threshold_pct, 'WARN', severity)) AS strict_status,
    coalesce(settled, if(share <= threshold_pct, 'PASS', severity)) AS tolerant_status,
    count(*) AS results, max(share) AS max_share
FROM judged
GROUP BY ALL
