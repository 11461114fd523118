-- The columns of each table's drops, and how each is tested: as a long, an int, a double, a date or not at all.
SELECT table_name, string_split(names, ',') AS names, string_split(kinds, ',') AS kinds
FROM (VALUES
    ('customers', 'customer_id,customer_name,email,join_date', 'long,text,text,date'),
    ('products', 'product_id,product_name,category,price', 'long,text,text,double'),
    ('dates', 'date_id,date,day_of_week,month,year', 'long,date,text,text,int'),
    ('orders', 'order_id,order_date,customer_id,total_amount', 'long,date,long,double'),
    ('order_items', 'order_item_id,order_id,product_id,quantity,price', 'long,long,long,int,double'),
    ('payments', 'payment_id,order_id,payment_date,payment_amount', 'long,long,date,double')
) AS t (table_name, names, kinds)
