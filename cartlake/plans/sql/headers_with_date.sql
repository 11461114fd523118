SELECT * FROM ($order_headers) LEFT JOIN ($order_calendar) USING (order_date)
