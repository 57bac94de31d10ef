-- Status values outside the fourteen-literal vocabulary.
SELECT status, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_events
WHERE status NOT IN ('PendingAssignment', 'Accepted', 'HeadingforPickup', 'ArrivedatPickup', 'PickedUp',
  'OutforDelivery', 'ArrivedatDoorStep', 'Delivered', 'Dropped', 'DelayedatPickup', 'DeliveryFailed',
  'ReturningtoStore', 'Returned', 'Cancelled')
GROUP BY status
