-- uses: trips_with_allocation
SELECT * FROM trips_with_allocation WHERE site IN ('Витебский', 'Горская', 'Зеленогорск')
