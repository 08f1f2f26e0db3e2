-- The fact rows inside the calendar, with its columns.
SELECT * FROM fact_orders JOIN dim_date USING (id_temps)
