-- uses: bank_holidays
SELECT title AS event_title,
       try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS event_start_date,
       try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS event_end_date,
       venue AS event_location, latitude AS event_latitude, longitude AS event_longitude
FROM city_events WHERE event_start_date IS NOT NULL AND title || end_date || venue || latitude || longitude IS NOT NULL
UNION ALL
SELECT title, holiday_date, holiday_date, 'City-wide', 'City-wide', 'City-wide' FROM bank_holidays
