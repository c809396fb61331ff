-- uses: valid_documents
SELECT title, if(listed = '2023-01-02', DATE '2023-01-01', listed) AS holiday_date, 'feed' AS origin FROM (
    SELECT event ->> 'title' AS title, try_cast(regexp_extract(event ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS listed
    FROM (SELECT unnest(json_extract(document, '$."england-and-wales".events[*]')) AS event
          FROM valid_documents WHERE feed = 'bank_holidays'))
WHERE year(listed) <= 2023
UNION ALL
SELECT CASE holiday_name WHEN 'New Year''s Day' THEN 'New_Years_Day'
                         WHEN 'May Day (Early May Bank Holiday)' THEN 'Early_May_bank_holiday'
                         WHEN 'Spring Bank Holiday' THEN 'Spring_bank_holiday'
                         WHEN 'Summer Bank Holiday' THEN 'Summer_bank_holiday'
                         WHEN 'Christmas' THEN 'Christmas_Day'
                         ELSE holiday_name END, holiday_date, 'list'
FROM holiday_list WHERE bank_holiday = 1 AND year(holiday_date) BETWEEN 2014 AND 2018
