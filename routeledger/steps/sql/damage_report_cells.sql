-- uses: valued_entries
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS date_event
    FROM (SELECT DISTINCT date_trunc('month', date_event)::DATE AS first_day FROM valued_entries)
), scoped AS (
    SELECT unnest(['ALL', 'Витебский', 'Горская', 'Зеленогорск']) AS scope, date_event FROM days
)
SELECT *, unnest(['Отсутствие водителя', 'Ремзона', 'ОЭ', 'Другое', 'ОЭДО']) AS category FROM scoped
