-- uses: station_roles, name_keys
SELECT station_name, station,
       coalesce(array_to_string(list_transform(
           regexp_extract_all(replace(replace(station, '__', ', '), '_', ' '), '\p{L}+|\P{L}'),
           lambda word: upper(word[1]) || word[2:]), ''), '') AS title,
       count(*) OVER (PARTITION BY station) AS n_spellings
FROM station_roles JOIN name_keys ON name = station_name
