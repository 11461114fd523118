SELECT COLUMNS('date|day_of_week|month|year') AS 'order_\0' FROM ($silver_dates)
