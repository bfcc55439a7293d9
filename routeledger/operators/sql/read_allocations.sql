-- Allocations with their labels and duty lists read.
SELECT src_order, route, alloc_date, site, column_label,
       regexp_extract_all(column_label, '[^\t-\r\x{85}\p{Z}]+')[-1] AS fleet_column,
       [d::INT FOR d IN duties IF regexp_full_match(d, ' *[0-9]{1,9} *')] AS duty_numbers
FROM route_allocations
