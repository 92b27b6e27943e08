WITH compared (dataset, check_name, holds, raw_figure) AS (
    SELECT table_name, 'reconcile_row_count_vs_raw',
        if(table_name = 'student_vle', clean_count < raw_count, clean_count = raw_count), raw_count
    FROM clean_layer_build
    UNION ALL
    SELECT 'student_vle', 'reconciliation_total_clicks',
        sum(n_clicks) = (SELECT sum(sum_click) FROM clean_student_vle), sum(n_clicks)
    FROM read_student_vle
), pairs AS (
    SELECT count(*) AS matched, count(*) FILTER (
        final_result = 'Withdrawn' AND completed_course OR final_result <> 'Withdrawn' AND NOT completed_course
    ) AS at_odds
    FROM clean_student_info JOIN clean_student_registration USING (id_student, code_module, code_presentation)
)
SELECT dataset, check_name, if(holds, 'PASS', 'FAIL') AS status, if(holds, 0, 1)::BIGINT AS fail_count,
    1::BIGINT AS total_count, raw_figure::DOUBLE AS metric_value
FROM compared
UNION ALL
SELECT 'cross_table', 'withdrawal_flag_agrees_with_date', if(at_odds = 0, 'PASS', 'WARN'), at_odds, matched, NULL
FROM pairs
