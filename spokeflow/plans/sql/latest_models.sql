SELECT split_part(string_split(file_path, '-')[-1], '.', 1) AS station, file_path, updated_at,
       count(*) OVER (PARTITION BY station) AS n_versions
FROM model_files WHERE file_path LIKE 'models/%'
QUALIFY row_number() OVER (PARTITION BY station ORDER BY updated_at DESC, file_path DESC) = 1
