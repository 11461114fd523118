SELECT * FROM ($order_headers) JOIN ($order_lines) USING (order_id)
