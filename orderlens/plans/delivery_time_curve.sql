WITH events AS (
    SELECT DISTINCT * FROM order_status_events
), shipped AS (
    SELECT order_id, min(event_time) AS shipped FROM events WHERE status = 'Shipped' GROUP BY order_id
), ends AS (
    SELECT e.order_id, min(e.event_time) AS ended, arg_min(e.status, (e.event_time, e.status <> 'Delivered')) AS status
    FROM events e JOIN shipped s ON e.order_id = s.order_id AND e.event_time >= s.shipped
    WHERE e.status IN ('Delivered', 'Cancelled', 'Returned')
    GROUP BY e.order_id
), watched AS (
    SELECT
        strftime(shipped, '%Y-%m') AS month,
        CAST(floor((epoch_us(coalesce(ended, (SELECT max(event_time) FROM events))) - epoch_us(shipped)) / 86400000000) AS INTEGER) AS days,
        coalesce(status = 'Delivered', FALSE) AS delivered
    FROM shipped LEFT JOIN ends USING (order_id)
), counts AS (
    SELECT month, days, count(*) FILTER (WHERE delivered) AS delivered,
           CAST(sum(count(*)) OVER (PARTITION BY month ORDER BY days DESC) AS BIGINT) AS at_risk
    FROM watched GROUP BY month, days
)
SELECT month, days, at_risk, delivered,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY month ORDER BY days) AS delivered_share
FROM counts
WHERE delivered > 0
