-- uses: place_zones
SELECT * EXCLUDE (event_end_date, event_location, place)
FROM event_calendar JOIN place_zones ON place = [event_latitude, event_longitude]
