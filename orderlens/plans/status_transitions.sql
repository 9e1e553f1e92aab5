-- Moves between statuses in the feed, per (previous status, new status).
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE status IS NOT NULL),
     s AS (SELECT order_id,
                  LAG(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS from_status,
                  status AS to_status
           FROM e)
SELECT from_status, to_status,
       CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM s
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
