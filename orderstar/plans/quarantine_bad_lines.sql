SELECT * EXCLUDE (parsed_order_date, parsed_shipping_date, bad_order, bad_shipping) FROM flagged WHERE reason IS NOT NULL
