WITH entries AS (
    SELECT poll_id, polled_at, generate_subscripts(page, 1)::INT - 1 AS place, unnest(page) AS entry
    FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS page FROM station_polls)
), counted AS (
    SELECT *, list_transform(
        ['TerminalName', 'NbBikes', 'NbEmptyDocks', 'NbStandardBikes', 'NbEBikes', 'NbDocks'],
        lambda wanted: try_cast(regexp_extract(
            list_filter(properties, lambda property: (property ->> 'key') = wanted)[-1] ->> 'value',
            '^\d{1,9}$') AS INT)) AS counts
    FROM (SELECT *, json_extract(entry, '$.additionalProperties[*]') AS properties
          FROM entries WHERE json_type(entry) = 'OBJECT')
)
SELECT poll_id, polled_at, place, entry ->> 'commonName' AS station_name,
       try_cast((entry -> 'lat')::VARCHAR AS DOUBLE) AS lat, try_cast((entry -> 'lon')::VARCHAR AS DOUBLE) AS lon,
       counts[1]::BIGINT AS s_id, counts[2] AS bikes, counts[3] AS empty_docks, counts[4] AS standard_bikes,
       counts[5] AS e_bikes, counts[6] AS installed_docks, bikes + empty_docks AS docks
FROM counted
