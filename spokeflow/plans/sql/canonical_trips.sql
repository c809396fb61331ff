-- uses: readable_lines
SELECT * FROM readable_lines WHERE start_date IS NOT NULL
