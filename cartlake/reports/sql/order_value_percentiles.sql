SELECT month_start, buyer_kind, len(totals) AS order_count,
       totals[(25 * order_count + 99) // 100] AS p25, totals[(50 * order_count + 99) // 100] AS p50,
       totals[(75 * order_count + 99) // 100] AS p75, totals[(90 * order_count + 99) // 100] AS p90,
       totals[(99 * order_count + 99) // 100] AS p99, totals[-1] AS max_amount
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, if(customer_id = 0, 'guest', 'known') AS buyer_kind,
           list_sort(list(total_amount)) AS totals
    FROM ($silver_orders) WHERE order_date IS NOT NULL GROUP BY ALL
)
