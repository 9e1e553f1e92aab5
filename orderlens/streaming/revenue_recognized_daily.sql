-- Order revenue booked on the UTC day of the first Delivered event and of the first Returned event.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
     e AS (SELECT DISTINCT ev.* FROM order_status_events ev JOIN o ON ev.order_id = o.order_id),
     i AS (SELECT DISTINCT * FROM order_items),
     rev AS (SELECT order_id, COALESCE(SUM(quantity * unit_price), 0) AS revenue FROM i GROUP BY order_id),
     f AS (SELECT order_id, status, event_time,
                  ROW_NUMBER() OVER (PARTITION BY order_id, status ORDER BY event_time, event_id) AS rn
           FROM e WHERE status IN ('Delivered', 'Returned')),
     b AS (SELECT f.status,
                  CAST(make_timestamp((epoch_us(f.event_time) // 86400000000) * 86400000000) AS DATE) AS day,
                  COALESCE(rev.revenue, 0) AS revenue
           FROM f LEFT JOIN rev ON f.order_id = rev.order_id
           WHERE f.rn = 1)
SELECT day,
       CAST(COUNT(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS orders_delivered,
       CAST(COUNT(*) FILTER (WHERE status = 'Returned') AS BIGINT) AS orders_returned,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(38,2)) AS revenue_delivered,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE status = 'Returned'), 0) AS DECIMAL(38,2)) AS revenue_returned
FROM b
GROUP BY day
ORDER BY day
