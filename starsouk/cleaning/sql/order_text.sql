-- The order feed with null text as ''.
SELECT line_no, received_at, coalesce(COLUMNS(* EXCLUDE (line_no, received_at)), '')
FROM raw_orders
