-- Each data record of each file, as a list of unquoted fields.
-- uses: csv_files
SELECT file_id, dataset, slot, is_current,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM csv_files,
     unnest(regexp_extract_all(csv_text, '(?:[^"\r\n]|"[^"]*")+')[2:]) lines(line)
