-- uses: csv_files, csv_records
SELECT file_id, f.dataset, count(r.fields) AS data_rows,
       count(*) FILTER (r.wrong_width) AS wrong_width,
       count(*) FILTER (r.missing_time) AS missing_time,
       count(*) FILTER (r.bad_time) AS bad_time,
       count(*) FILTER (r.bad_number) AS bad_number,
       count(*) FILTER (r.wrong_width OR r.missing_time OR r.bad_time OR r.bad_number) = 0
           AS accepted
FROM csv_files f LEFT JOIN csv_records r USING (file_id)
GROUP BY file_id, f.dataset
