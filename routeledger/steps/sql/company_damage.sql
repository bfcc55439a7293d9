-- uses: damage_by_category
SELECT * EXCLUDE (row_level, site) FROM damage_by_category WHERE row_level = 'company'
