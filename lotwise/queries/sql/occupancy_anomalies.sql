-- uses: points
SELECT carpark_id, date_time, occupancy, median(occupancy) OVER peers AS typical,
       greatest(1.4826 * mad(occupancy) OVER peers, 0.02) AS spread,
       count(*) OVER peers >= 12 AND round(abs(occupancy - typical) / spread, 6) > 3.5 AS anomalous
FROM points
WINDOW peers AS (PARTITION BY carpark_id, hour(date_time), isodow(date_time) > 5)
