-- Every data line of a usable file, with its trip fields and its verdict.
-- uses: judged_files
WITH data_lines AS (
    SELECT file_id, report_day, exported_at, recency, unnest(lines[2:]) || ';' AS line
    FROM judged_files
    WHERE usable
), split AS (
    SELECT *, [
        nullif(if(f LIKE '"%',
                  replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                      || regexp_replace(f, '^"(?:[^"]|"")*"', ''),
                  f), '')
        FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"(?:[^";][^;]*)?|[^";][^;]*|);', 1)
    ] AS fields
    FROM data_lines
    WHERE line != ';'
)
SELECT file_id, report_day AS service_date, exported_at, recency,
       fields[2] AS route, fields[6] AS reason, fields[5] AS direction,
       fields[7] AS planned_start, fields[3] AS duty,
       coalesce(
           regexp_full_match(line, '(("([^"]|"")*"([^";][^;]*)?|[^";][^;]*|);){8}')
           AND regexp_full_match(fields[1], '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
           AND try_strptime(fields[1], '%d.%m.%Y')::DATE = report_day,
           false
       ) AS accepted
FROM split
