WITH wide AS (
    SELECT 'staged_availability' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) AS 'filled \0', count(DISTINCT COLUMNS(*)) AS 'distinct \0'
    FROM staged_availability
    UNION ALL BY NAME
    SELECT 'staged_temperature' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) AS 'filled \0', count(DISTINCT COLUMNS(*)) AS 'distinct \0'
    FROM staged_temperature
    UNION ALL BY NAME
    SELECT 'staged_rainfall' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) AS 'filled \0', count(DISTINCT COLUMNS(*)) AS 'distinct \0'
    FROM staged_rainfall
    UNION ALL BY NAME
    SELECT 'staged_carparks' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) AS 'filled \0', count(DISTINCT COLUMNS(*)) AS 'distinct \0'
    FROM staged_carparks
    UNION ALL BY NAME
    SELECT 'staged_stations' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) AS 'filled \0', count(DISTINCT COLUMNS(*)) AS 'distinct \0'
    FROM staged_stations
)
SELECT table_name, split_part(counted, ' ', 2) AS column_name, row_count,
       max(number) FILTER (counted LIKE 'filled %') AS non_null_count,
       max(number) FILTER (counted LIKE 'distinct %') AS distinct_count, row_count > 0 AS has_rows
FROM (UNPIVOT wide ON COLUMNS('^(filled|distinct) ') INTO NAME counted VALUE number)
GROUP BY table_name, column_name, row_count
