-- use: orders
SELECT * FROM attributed_orders
