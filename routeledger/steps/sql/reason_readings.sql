-- uses: dated_trips
SELECT raw_reason AS reason, count(*) AS row_count, t.reason AS loss_reason
FROM dated_trips t
GROUP BY raw_reason, t.reason
