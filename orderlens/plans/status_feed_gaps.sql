-- Events that break the delivery lifecycle Shipped -> Delivered -> Returned
-- (a cancellation ends an undelivered order): steps skipped or taken backwards.
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE status IS NOT NULL),
     s AS (SELECT order_id, event_id, event_time, status,
                  LAG(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS from_status
           FROM e),
     p AS (SELECT *,
                  CASE WHEN from_status IS NULL THEN 0 WHEN from_status = 'Shipped' THEN 1
                       WHEN from_status = 'Delivered' THEN 2 WHEN from_status = 'Returned' THEN 3 END AS before_pos,
                  CASE WHEN status = 'Shipped' THEN 1 WHEN status = 'Delivered' THEN 2
                       WHEN status = 'Returned' THEN 3 END AS after_pos
           FROM s),
     g AS (SELECT *,
                  (after_pos > before_pos + 1) IS TRUE AS skipped,
                  ((after_pos < before_pos) IS TRUE
                   OR (status = 'Cancelled' AND before_pos >= 2) IS TRUE
                   OR (after_pos IS NOT NULL AND from_status = 'Cancelled')) AS backwards
           FROM p)
SELECT order_id, event_id, event_time, from_status, status AS to_status,
       CASE WHEN skipped THEN 'skipped' ELSE 'backwards' END AS gap,
       CASE WHEN skipped THEN
            array_to_string(list_slice(['Shipped', 'Delivered', 'Returned'], before_pos + 1, after_pos - 1), ', ')
       END AS missing_steps
FROM g
WHERE skipped OR backwards
ORDER BY order_id, event_time, event_id
