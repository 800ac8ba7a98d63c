  SELECT 'farmers' AS table_name, 'customer_id' AS column_name, count(customer_id) AS n_values, quantile_cont(length(customer_id), 0.9) AS p90_length FROM farmers
UNION ALL
  SELECT 'farmers' AS table_name, 'division_name' AS column_name, count(division_name) AS n_values, quantile_cont(length(division_name), 0.9) AS p90_length FROM farmers
UNION ALL
  SELECT 'farmers' AS table_name, 'district_name' AS column_name, count(district_name) AS n_values, quantile_cont(length(district_name), 0.9) AS p90_length FROM farmers
UNION ALL
  SELECT 'farmers' AS table_name, 'crop_type' AS column_name, count(crop_type) AS n_values, quantile_cont(length(crop_type), 0.9) AS p90_length FROM farmers
UNION ALL
  SELECT 'farmers' AS table_name, 'acquisition_channel' AS column_name, count(acquisition_channel) AS n_values, quantile_cont(length(acquisition_channel), 0.9) AS p90_length FROM farmers
UNION ALL
  SELECT 'device_orders' AS table_name, 'order_id' AS column_name, count(order_id) AS n_values, quantile_cont(length(order_id), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'date' AS column_name, count(date) AS n_values, quantile_cont(length(date), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'customer_id' AS column_name, count(customer_id) AS n_values, quantile_cont(length(customer_id), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'division_id' AS column_name, count(division_id) AS n_values, quantile_cont(length(division_id), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'division_name' AS column_name, count(division_name) AS n_values, quantile_cont(length(division_name), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'district_name' AS column_name, count(district_name) AS n_values, quantile_cont(length(district_name), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'product_id' AS column_name, count(product_id) AS n_values, quantile_cont(length(product_id), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'device_model' AS column_name, count(device_model) AS n_values, quantile_cont(length(device_model), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'channel' AS column_name, count(channel) AS n_values, quantile_cont(length(channel), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'device_orders' AS table_name, 'payment_method' AS column_name, count(payment_method) AS n_values, quantile_cont(length(payment_method), 0.9) AS p90_length FROM device_orders
UNION ALL
  SELECT 'traffic_export' AS table_name, 'division_id' AS column_name, count(division_id) AS n_values, quantile_cont(length(division_id), 0.9) AS p90_length FROM traffic_export
UNION ALL
  SELECT 'traffic_export' AS table_name, 'division_name' AS column_name, count(division_name) AS n_values, quantile_cont(length(division_name), 0.9) AS p90_length FROM traffic_export
UNION ALL
  SELECT 'traffic_export' AS table_name, 'channel' AS column_name, count(channel) AS n_values, quantile_cont(length(channel), 0.9) AS p90_length FROM traffic_export
UNION ALL
  SELECT 'traffic_export' AS table_name, 'device_category' AS column_name, count(device_category) AS n_values, quantile_cont(length(device_category), 0.9) AS p90_length FROM traffic_export
UNION ALL
  SELECT 'traffic_export' AS table_name, 'conversions' AS column_name, count(conversions) AS n_values, quantile_cont(length(conversions), 0.9) AS p90_length FROM traffic_export
UNION ALL
  SELECT 'help_tickets' AS table_name, 'ticket_id' AS column_name, count(ticket_id) AS n_values, quantile_cont(length(ticket_id), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'customer_id' AS column_name, count(customer_id) AS n_values, quantile_cont(length(customer_id), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'division_id' AS column_name, count(division_id) AS n_values, quantile_cont(length(division_id), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'division_name' AS column_name, count(division_name) AS n_values, quantile_cont(length(division_name), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'category' AS column_name, count(category) AS n_values, quantile_cont(length(category), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'channel' AS column_name, count(channel) AS n_values, quantile_cont(length(channel), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'help_tickets' AS table_name, 'status' AS column_name, count(status) AS n_values, quantile_cont(length(status), 0.9) AS p90_length FROM help_tickets
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'area' AS column_name, count(area) AS n_values, quantile_cont(length(area), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'stakeholder' AS column_name, count(stakeholder) AS n_values, quantile_cont(length(stakeholder), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'current_state_gap' AS column_name, count(current_state_gap) AS n_values, quantile_cont(length(current_state_gap), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'recommended_solution' AS column_name, count(recommended_solution) AS n_values, quantile_cont(length(recommended_solution), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'priority' AS column_name, count(priority) AS n_values, quantile_cont(length(priority), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'status' AS column_name, count(status) AS n_values, quantile_cont(length(status), 0.9) AS p90_length FROM stakeholder_log
UNION ALL
  SELECT 'stakeholder_log' AS table_name, 'expected_impact' AS column_name, count(expected_impact) AS n_values, quantile_cont(length(expected_impact), 0.9) AS p90_length FROM stakeholder_log
