-- uses: completion_subtotals
PIVOT (
    SELECT report_month, fleet_column, split_part(row_level, '_', 1) AS row_level,
           coalesce(route, 'Итог по колонне') AS route,
           coalesce(strftime(service_date, 'd%d'), 'month_total') AS cell, completion_pct
    FROM completion_subtotals
)
ON cell IN (
    'd01', 'd02', 'd03', 'd04', 'd05', 'd06', 'd07', 'd08', 'd09', 'd10', 'd11',
    'd12', 'd13', 'd14', 'd15', 'd16', 'd17', 'd18', 'd19', 'd20', 'd21', 'd22',
    'd23', 'd24', 'd25', 'd26', 'd27', 'd28', 'd29', 'd30', 'd31', 'month_total'
)
USING max(completion_pct)
