-- uses: valued_entries
SELECT kind, id, date_event, column_num, site, damage::TEXT::DOUBLE AS damage, imputed, department,
       category
FROM valued_entries
